-- uses: landed_json
SELECT source_path, reject_player AS reject_reason FROM landed_json WHERE reject_player IS NOT NULL
