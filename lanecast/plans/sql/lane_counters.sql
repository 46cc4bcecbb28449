-- uses: player_rows
-- Every champion against every other it met in its lane, and how much better
-- or worse than usual it did there.
WITH base AS (
    SELECT * FROM player_rows WHERE queue_id = 420 AND role IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY')
), pairs AS (
    SELECT a.role, a.champion_id, b.champion_id AS opp_champion_id, CASE WHEN a.win THEN 1 ELSE 0 END AS won
    FROM base AS a
    JOIN base AS b ON b.match_id = a.match_id AND b.role = a.role AND b.team_id = CASE WHEN a.team_id = 100 THEN 200 ELSE 100 END
)
SELECT p.role, p.champion_id, p.opp_champion_id, count(*) AS games, sum(p.won)::BIGINT AS wins,
    avg(p.won)::DOUBLE AS win_rate, (avg(p.won) - any_value(u.usual))::DOUBLE AS advantage
FROM pairs AS p
JOIN (SELECT role, champion_id, avg(won) AS usual FROM pairs GROUP BY role, champion_id) AS u
    ON u.role = p.role AND u.champion_id = p.champion_id
GROUP BY p.role, p.champion_id, p.opp_champion_id
