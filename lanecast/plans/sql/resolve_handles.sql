WITH kept AS (
    SELECT line_id, line FROM handle_lines
    WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> '' AND NOT starts_with(regexp_replace(line, '^\s+', ''), '#')
), parts AS (
    SELECT line_id,
        CASE WHEN strpos(line, '#') > 0 THEN substr(line, 1, strpos(line, '#') - 1) ELSE line END AS name_part,
        CASE WHEN strpos(line, '#') > 0 THEN substr(line, strpos(line, '#') + 1) ELSE line END AS tag_part
    FROM kept
), handles AS (
    SELECT line_id,
        regexp_replace(name_part, '^[ \t]+|[ \t]+$', '', 'g') AS game_name,
        regexp_replace(tag_part, '^[ \t]+|[ \t]+$', '', 'g') AS tag_line
    FROM parts
), known AS (
    SELECT game_name, tag_line, min(puuid) AS puuid FROM accounts GROUP BY game_name, tag_line
)
SELECT h.line_id, h.game_name, h.tag_line, k.puuid, k.puuid IS NOT NULL AS resolved
FROM handles AS h
LEFT JOIN known AS k ON k.game_name = h.game_name AND k.tag_line = h.tag_line
