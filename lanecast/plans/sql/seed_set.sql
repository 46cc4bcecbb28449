SELECT DISTINCT puuid FROM (
    SELECT regexp_replace(regexp_replace(line, '#[\s\S]*$', ''), '^\s+|\s+$', '', 'g') AS puuid FROM seed_lines
) WHERE puuid <> ''
