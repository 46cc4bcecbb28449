-- uses: documents
-- One row per participant of every document player-level extraction accepts,
-- with the participant's array position and the four optional lane-advantage
-- metrics; defaults as the player table has them.
SELECT
    d.match_id,
    coalesce(d.creation_or_null, 0) AS game_creation,
    coalesce(d.duration_or_null, 0) AS game_duration,
    coalesce(d.queue_or_null, 0) AS queue_id,
    coalesce(d.version_or_null, '') AS game_version,
    coalesce(CASE WHEN json_type(e.value, '$.teamId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.teamId') AS INTEGER) END, 0) AS team_id,
    coalesce(CASE WHEN json_type(e.value, '$.puuid') = 'VARCHAR' THEN json_extract_string(e.value, '$.puuid') END, '') AS puuid,
    coalesce(CASE WHEN json_type(e.value, '$.championId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.championId') AS INTEGER) END, 0) AS champion_id,
    coalesce(CASE WHEN json_type(e.value, '$.championName') = 'VARCHAR' THEN json_extract_string(e.value, '$.championName') END, '') AS champion_name,
    coalesce(nullif(coalesce(CASE WHEN json_type(e.value, '$.teamPosition') = 'VARCHAR' THEN json_extract_string(e.value, '$.teamPosition') END, NULL), ''), coalesce(CASE WHEN json_type(e.value, '$.individualPosition') = 'VARCHAR' THEN json_extract_string(e.value, '$.individualPosition') END, NULL), '') AS role,
    coalesce(CASE WHEN json_type(e.value, '$.win') = 'BOOLEAN' THEN json_extract_string(e.value, '$.win') = 'true' END, false) AS win,
    coalesce(CASE WHEN json_type(e.value, '$.kills') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.kills') AS INTEGER) END, 0) AS kills,
    coalesce(CASE WHEN json_type(e.value, '$.deaths') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.deaths') AS INTEGER) END, 0) AS deaths,
    coalesce(CASE WHEN json_type(e.value, '$.assists') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.assists') AS INTEGER) END, 0) AS assists,
    coalesce(CASE WHEN json_type(e.value, '$.champLevel') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.champLevel') AS INTEGER) END, 0) AS champ_level,
    coalesce(CASE WHEN json_type(e.value, '$.goldEarned') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.goldEarned') AS INTEGER) END, 0) AS gold_earned,
    coalesce(CASE WHEN json_type(e.value, '$.goldSpent') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.goldSpent') AS INTEGER) END, 0) AS gold_spent,
    coalesce(CASE WHEN json_type(e.value, '$.totalMinionsKilled') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.totalMinionsKilled') AS INTEGER) END, 0) AS total_minions_killed,
    coalesce(CASE WHEN json_type(e.value, '$.neutralMinionsKilled') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.neutralMinionsKilled') AS INTEGER) END, 0) AS neutral_minions_killed,
    coalesce(TRY_CAST(coalesce(CASE WHEN json_type(e.value, '$.totalMinionsKilled') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.totalMinionsKilled') AS INTEGER) END, 0)::BIGINT + coalesce(CASE WHEN json_type(e.value, '$.neutralMinionsKilled') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.neutralMinionsKilled') AS INTEGER) END, 0)::BIGINT AS INTEGER), 0) AS total_cs,
    coalesce(CASE WHEN json_type(e.value, '$.totalDamageDealtToChampions') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.totalDamageDealtToChampions') AS INTEGER) END, 0) AS damage_to_champions,
    coalesce(CASE WHEN json_type(e.value, '$.damageDealtToObjectives') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.damageDealtToObjectives') AS INTEGER) END, 0) AS damage_to_objectives,
    coalesce(CASE WHEN json_type(e.value, '$.damageDealtToTurrets') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.damageDealtToTurrets') AS INTEGER) END, 0) AS damage_to_turrets,
    coalesce(CASE WHEN json_type(e.value, '$.turretTakedowns') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.turretTakedowns') AS INTEGER) END, 0) AS turret_takedowns,
    coalesce(CASE WHEN json_type(e.value, '$.inhibitorTakedowns') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.inhibitorTakedowns') AS INTEGER) END, 0) AS inhibitor_takedowns,
    coalesce(CASE WHEN json_type(e.value, '$.visionScore') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.visionScore') AS INTEGER) END, 0) AS vision_score,
    coalesce(CASE WHEN json_type(e.value, '$.wardsPlaced') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.wardsPlaced') AS INTEGER) END, 0) AS wards_placed,
    coalesce(CASE WHEN json_type(e.value, '$.wardsKilled') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.wardsKilled') AS INTEGER) END, 0) AS wards_killed,
    coalesce(CASE WHEN json_type(e.value, '$.visionWardsBoughtInGame') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e.value, '$.visionWardsBoughtInGame') AS INTEGER) END, 0) AS control_wards_placed,
    CASE WHEN json_type(e.value, '$.challenges.damagePerMinute') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract(e.value, '$.challenges.damagePerMinute')::VARCHAR AS DOUBLE) END AS damage_per_min,
    CASE WHEN json_type(e.value, '$.challenges.goldPerMinute') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract(e.value, '$.challenges.goldPerMinute')::VARCHAR AS DOUBLE) END AS gold_per_min,
    CASE WHEN json_type(e.value, '$.challenges.teamDamagePercentage') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract(e.value, '$.challenges.teamDamagePercentage')::VARCHAR AS DOUBLE) END AS team_damage_percentage,
    CASE WHEN json_type(e.value, '$.challenges.killParticipation') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract(e.value, '$.challenges.killParticipation')::VARCHAR AS DOUBLE) END AS kill_participation,
    CASE WHEN json_type(e.value, '$.challenges.kda') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract(e.value, '$.challenges.kda')::VARCHAR AS DOUBLE) END AS kda,
    CASE WHEN json_type(e.value, '$.challenges.visionScorePerMinute') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract(e.value, '$.challenges.visionScorePerMinute')::VARCHAR AS DOUBLE) END AS vision_score_per_min,
    CASE WHEN json_type(e.value, '$.challenges.laneMinionsFirst10Minutes') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract(e.value, '$.challenges.laneMinionsFirst10Minutes')::VARCHAR AS DOUBLE) END AS lane_minions_first10,
    CASE WHEN json_type(e.value, '$.challenges.jungleCsBefore10Minutes') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract(e.value, '$.challenges.jungleCsBefore10Minutes')::VARCHAR AS DOUBLE) END AS jungle_cs_before10,
    d.source_path,
    CAST(e.key AS INTEGER) AS participant_pos,
    CASE WHEN json_type(e.value, '$.challenges.earlyLaningPhaseGoldExpAdvantage') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract(e.value, '$.challenges.earlyLaningPhaseGoldExpAdvantage')::VARCHAR AS DOUBLE) END AS early_gold_xp_adv,
    CASE WHEN json_type(e.value, '$.challenges.laningPhaseGoldExpAdvantage') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract(e.value, '$.challenges.laningPhaseGoldExpAdvantage')::VARCHAR AS DOUBLE) END AS laning_gold_xp_adv,
    CASE WHEN json_type(e.value, '$.challenges.maxCsAdvantageOnLaneOpponent') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract(e.value, '$.challenges.maxCsAdvantageOnLaneOpponent')::VARCHAR AS DOUBLE) END AS max_cs_adv_lane,
    CASE WHEN json_type(e.value, '$.challenges.visionScoreAdvantageLaneOpponent') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract(e.value, '$.challenges.visionScoreAdvantageLaneOpponent')::VARCHAR AS DOUBLE) END AS vision_score_adv_lane
FROM documents AS d,
    json_each(CASE WHEN d.reject_player IS NULL THEN d.payload ELSE '{"info":{"participants":[]}}' END, '$.info.participants') AS e
WHERE d.reject_player IS NULL
