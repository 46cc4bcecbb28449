-- uses: documents
-- One row per teams element with an integer teamId in documents team-level
-- extraction accepts, with draft, totals, rates and objectives.
WITH team_elems AS (
    SELECT d.source_path, d.match_id, d.payload, d.creation_or_null, d.duration_or_null, d.queue_or_null, d.version_or_null,
        CAST(e.key AS INTEGER) AS team_pos, e.value AS t,
        TRY_CAST(json_extract_string(e.value, '$.teamId') AS BIGINT) AS tid
    FROM documents AS d,
        json_each(CASE WHEN d.reject_team IS NULL THEN d.payload ELSE '{"info":{"teams":[]}}' END, '$.info.teams') AS e
    WHERE d.reject_team IS NULL AND json_type(e.value, '$.teamId') IN ('BIGINT', 'UBIGINT')
), members AS (
    SELECT d.source_path, CAST(e.key AS INTEGER) AS pos, e.value AS p,
        CASE WHEN json_type(e.value, '$.teamId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.teamId') AS BIGINT) END AS tid,
        upper(CASE WHEN json_type(e.value, '$.teamPosition') = 'VARCHAR' THEN json_extract_string(e.value, '$.teamPosition') END) AS tpos,
        CASE WHEN json_type(e.value, '$.championId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.championId') AS INTEGER) END AS champ,
        coalesce(CASE WHEN json_type(e.value, '$.kills') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.kills') AS INTEGER) END, 0)::BIGINT AS m_kills,
        coalesce(CASE WHEN json_type(e.value, '$.deaths') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.deaths') AS INTEGER) END, 0)::BIGINT AS m_deaths,
        coalesce(CASE WHEN json_type(e.value, '$.assists') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.assists') AS INTEGER) END, 0)::BIGINT AS m_assists,
        coalesce(CASE WHEN json_type(e.value, '$.goldEarned') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.goldEarned') AS INTEGER) END, 0)::BIGINT AS m_goldEarned,
        coalesce(CASE WHEN json_type(e.value, '$.totalDamageDealtToChampions') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.totalDamageDealtToChampions') AS INTEGER) END, 0)::BIGINT AS m_totalDamageDealtToChampions,
        coalesce(CASE WHEN json_type(e.value, '$.visionScore') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.visionScore') AS INTEGER) END, 0)::BIGINT AS m_visionScore,
        coalesce(CASE WHEN json_type(e.value, '$.totalMinionsKilled') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.totalMinionsKilled') AS INTEGER) END, 0)::BIGINT AS m_totalMinionsKilled,
        coalesce(CASE WHEN json_type(e.value, '$.neutralMinionsKilled') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.neutralMinionsKilled') AS INTEGER) END, 0)::BIGINT AS m_neutralMinionsKilled
    FROM documents AS d,
        json_each(CASE WHEN d.reject_team IS NULL THEN d.payload ELSE '{"info":{"participants":[]}}' END, '$.info.participants') AS e
    WHERE d.reject_team IS NULL
), per_team AS (
    SELECT te.source_path, te.team_pos,
        (list(m.champ ORDER BY m.pos) FILTER (WHERE m.tpos = 'TOP'))[1] AS top_champion_id,
        (list(m.champ ORDER BY m.pos) FILTER (WHERE m.tpos = 'JUNGLE'))[1] AS jungle_champion_id,
        (list(m.champ ORDER BY m.pos) FILTER (WHERE m.tpos = 'MIDDLE'))[1] AS middle_champion_id,
        (list(m.champ ORDER BY m.pos) FILTER (WHERE m.tpos = 'BOTTOM'))[1] AS bottom_champion_id,
        (list(m.champ ORDER BY m.pos) FILTER (WHERE m.tpos = 'UTILITY'))[1] AS utility_champion_id,
        coalesce(sum(m.m_kills), 0) AS s_kills,
        coalesce(sum(m.m_deaths), 0) AS s_deaths,
        coalesce(sum(m.m_assists), 0) AS s_assists,
        coalesce(sum(m.m_goldEarned), 0) AS s_goldEarned,
        coalesce(sum(m.m_totalDamageDealtToChampions), 0) AS s_totalDamageDealtToChampions,
        coalesce(sum(m.m_visionScore), 0) AS s_visionScore,
        coalesce(sum(m.m_totalMinionsKilled + m.m_neutralMinionsKilled), 0) AS s_cs
    FROM team_elems AS te
    LEFT JOIN members AS m ON m.source_path = te.source_path AND m.tid = te.tid
    GROUP BY te.source_path, te.team_pos
), totals AS (
    SELECT te.*, pt.top_champion_id, pt.jungle_champion_id, pt.middle_champion_id, pt.bottom_champion_id, pt.utility_champion_id,
        coalesce(TRY_CAST(pt.s_kills AS INTEGER), 0) AS team_kills,
        coalesce(TRY_CAST(pt.s_deaths AS INTEGER), 0) AS team_deaths,
        coalesce(TRY_CAST(pt.s_assists AS INTEGER), 0) AS team_assists,
        pt.s_goldEarned::BIGINT AS team_gold_earned,
        pt.s_totalDamageDealtToChampions::BIGINT AS team_damage_to_champions,
        pt.s_visionScore::BIGINT AS team_vision_score,
        coalesce(TRY_CAST(pt.s_cs AS INTEGER), 0) AS team_cs_total,
        coalesce(te.duration_or_null, 0) AS dur
    FROM team_elems AS te
    JOIN per_team AS pt ON pt.source_path = te.source_path AND pt.team_pos = te.team_pos
)
SELECT
    match_id,
    coalesce(CASE WHEN json_type(payload, '$.metadata.platformId') = 'VARCHAR' THEN json_extract_string(payload, '$.metadata.platformId') END, CASE WHEN json_type(payload, '$.info.platformId') = 'VARCHAR' THEN json_extract_string(payload, '$.info.platformId') END) AS platform_id,
    coalesce(queue_or_null, 0) AS queue_id,
    coalesce(version_or_null, '') AS game_version,
    coalesce(creation_or_null, 0) AS game_creation,
    dur AS game_duration,
    coalesce(TRY_CAST(tid AS SMALLINT), 0) AS team_id,
    CASE WHEN tid = 100 THEN 'blue' ELSE 'red' END AS team_side,
    CASE WHEN json_type(t, '$.win') = 'BOOLEAN' AND json_extract_string(t, '$.win') = 'true' THEN 1 ELSE 0 END AS team_win,
    top_champion_id,
    jungle_champion_id,
    middle_champion_id,
    bottom_champion_id,
    utility_champion_id,
    team_kills,
    team_deaths,
    team_assists,
    team_gold_earned,
    team_damage_to_champions,
    team_vision_score,
    team_cs_total,
    CASE WHEN dur > 0 THEN team_gold_earned::DOUBLE / (dur::DOUBLE / 60.0) END AS team_gold_per_min,
    CASE WHEN dur > 0 THEN team_damage_to_champions::DOUBLE / (dur::DOUBLE / 60.0) END AS team_damage_per_min,
    CASE WHEN dur > 0 THEN team_vision_score::DOUBLE / (dur::DOUBLE / 60.0) END AS team_vision_score_per_min,
    CASE WHEN dur > 0 THEN team_cs_total::DOUBLE / (dur::DOUBLE / 60.0) END AS team_cs_per_min,
    coalesce(CASE WHEN json_type(t, '$.objectives.tower.kills') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(t, '$.objectives.tower.kills') AS INTEGER) END, 0) AS team_towers_destroyed,
    coalesce(CASE WHEN json_type(t, '$.objectives.inhibitor.kills') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(t, '$.objectives.inhibitor.kills') AS INTEGER) END, 0) AS team_inhibitors_destroyed,
    coalesce(CASE WHEN json_type(t, '$.objectives.dragon.kills') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(t, '$.objectives.dragon.kills') AS INTEGER) END, 0) AS team_dragons,
    coalesce(CASE WHEN json_type(t, '$.objectives.baron.kills') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(t, '$.objectives.baron.kills') AS INTEGER) END, 0) AS team_barons,
    coalesce(CASE WHEN json_type(t, '$.objectives.riftHerald.kills') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(t, '$.objectives.riftHerald.kills') AS INTEGER) END, 0) AS team_heralds,
    CASE WHEN json_type(t, '$.objectives.tower.plates') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(t, '$.objectives.tower.plates') AS INTEGER) END AS team_plates,
    CASE WHEN json_type(t, '$.objectives.champion.first') = 'BOOLEAN' THEN json_extract_string(t, '$.objectives.champion.first') = 'true' END AS first_blood,
    CASE WHEN json_type(t, '$.objectives.tower.first') = 'BOOLEAN' THEN json_extract_string(t, '$.objectives.tower.first') = 'true' END AS first_tower,
    CASE WHEN json_type(t, '$.objectives.inhibitor.first') = 'BOOLEAN' THEN json_extract_string(t, '$.objectives.inhibitor.first') = 'true' END AS first_inhibitor,
    CASE WHEN json_type(t, '$.objectives.baron.first') = 'BOOLEAN' THEN json_extract_string(t, '$.objectives.baron.first') = 'true' END AS first_baron,
    CASE WHEN json_type(t, '$.objectives.dragon.first') = 'BOOLEAN' THEN json_extract_string(t, '$.objectives.dragon.first') = 'true' END AS first_dragon,
    CASE WHEN json_type(t, '$.objectives.riftHerald.first') = 'BOOLEAN' THEN json_extract_string(t, '$.objectives.riftHerald.first') = 'true' END AS first_herald
FROM totals
