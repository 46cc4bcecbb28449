-- uses: player_rows, resolve_handles, solo_tiers
-- Named players with their main role and champion, and their means there
-- against all games in that role by players of the same tier.
WITH named AS (
    SELECT puuid, min(struct_pack(game_name, tag_line)) AS account FROM resolve_handles WHERE resolved GROUP BY puuid
), games AS (
    SELECT p.*, t.tier, list_position(['TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY'], p.role) AS place
    FROM player_rows AS p LEFT JOIN solo_tiers AS t ON t.puuid = p.puuid
    WHERE p.queue_id = 420 AND p.role IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY')
), roles AS (
    SELECT puuid, role, avg(gold_per_min) AS gold, avg(damage_per_min) AS damage, avg(vision_score_per_min) AS vision,
        row_number() OVER (PARTITION BY puuid ORDER BY count(*) DESC, any_value(place)) AS nth
    FROM games GROUP BY puuid, role
), champions AS (
    SELECT puuid, role, champion_name, row_number() OVER (PARTITION BY puuid, role ORDER BY count(*) DESC, champion_name COLLATE "binary") AS nth
    FROM games GROUP BY puuid, role, champion_name
), totals AS (
    SELECT puuid, count(*) AS games, avg(CASE WHEN win THEN 1.0 ELSE 0.0 END)::DOUBLE AS win_rate, max(game_creation) AS last_played FROM games GROUP BY puuid
), peers AS (
    SELECT tier, role, avg(gold_per_min) AS gold, avg(damage_per_min) AS damage, avg(vision_score_per_min) AS vision FROM games GROUP BY tier, role
)
SELECT n.puuid, n.account.game_name AS game_name, n.account.tag_line AS tag_line, t.tier, coalesce(s.games, 0) AS games, s.win_rate, s.last_played,
    r.role AS main_role, c.champion_name AS main_champion,
    r.gold / nullif(p.gold, 0) AS gold_ratio, r.damage / nullif(p.damage, 0) AS damage_ratio, r.vision / nullif(p.vision, 0) AS vision_ratio
FROM named AS n
LEFT JOIN solo_tiers AS t ON t.puuid = n.puuid
LEFT JOIN totals AS s ON s.puuid = n.puuid
LEFT JOIN roles AS r ON r.puuid = n.puuid AND r.nth = 1
LEFT JOIN champions AS c ON c.puuid = n.puuid AND c.role = r.role AND c.nth = 1
LEFT JOIN peers AS p ON p.role = r.role AND p.tier IS NOT DISTINCT FROM t.tier
