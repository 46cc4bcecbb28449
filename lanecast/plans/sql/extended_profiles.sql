-- uses: player_rows
-- What a player is known for in a role, from the newest ten ranked games (dense
-- rank, ties kept): the champion played most (ties by name), the KDA of all
-- these games together, and mean differences to every lane opponent.
WITH base AS (
    SELECT *, dense_rank() OVER (PARTITION BY puuid, role ORDER BY game_creation DESC) AS recency
    FROM player_rows WHERE queue_id = 420 AND role IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY')
), champions AS (
    SELECT puuid, role, champion_name, count(*) AS n,
        row_number() OVER (PARTITION BY puuid, role ORDER BY count(*) DESC, champion_name COLLATE "binary") AS place
    FROM base WHERE recency <= 10 GROUP BY puuid, role, champion_name
), form AS (
    SELECT puuid, role, count(*) FILTER (recency <= 10) AS games_used, count(*) AS games_available,
        avg(CASE WHEN win THEN 1.0 ELSE 0.0 END) FILTER (recency <= 10)::DOUBLE AS win_rate,
        (sum(kills + assists) FILTER (recency <= 10))::DOUBLE / greatest(1, sum(deaths) FILTER (recency <= 10)) AS kda,
        avg(early_gold_xp_adv) FILTER (recency <= 10) AS early_lead
    FROM base GROUP BY puuid, role
), leads AS (
    SELECT a.puuid, a.role,
        avg(a.gold_earned::BIGINT - b.gold_earned)::DOUBLE AS gold_lead,
        avg(a.total_cs::BIGINT - b.total_cs)::DOUBLE AS cs_lead,
        avg(a.vision_score::BIGINT - b.vision_score)::DOUBLE AS vision_lead
    FROM base AS a
    LEFT JOIN base AS b
        ON b.match_id = a.match_id AND b.role = a.role AND b.team_id = CASE WHEN a.team_id = 100 THEN 200 ELSE 100 END
    WHERE a.recency <= 10
    GROUP BY a.puuid, a.role
)
SELECT f.puuid, f.role, f.games_available, f.games_used, c.champion_name AS main_champion,
    c.n / f.games_used AS main_champion_share, f.win_rate, f.kda, l.gold_lead, l.cs_lead, l.vision_lead, f.early_lead
FROM form AS f
JOIN champions AS c ON c.puuid = f.puuid AND c.role = f.role AND c.place = 1
JOIN leads AS l ON l.puuid = f.puuid AND l.role = f.role
WHERE f.games_used >= 5
