-- uses: documents
-- One accepted document per match id: the one with the smallest source path.
SELECT * FROM (
    SELECT d.*, row_number() OVER (PARTITION BY match_id ORDER BY source_path COLLATE "binary") AS copy_no
    FROM documents AS d
    WHERE d.reject_player IS NULL
) WHERE copy_no = 1
