-- The landing files of the open archive and the closed circuits together; the
-- blocks that follow read them under the name of the open archive's table.
SELECT source_path, landed_at, payload FROM main.match_files
UNION ALL SELECT source_path, landed_at, payload FROM main.circuit_files
