-- uses: player_rows
SELECT queue_id, count(*) AS games FROM player_rows GROUP BY queue_id ORDER BY games DESC, queue_id
