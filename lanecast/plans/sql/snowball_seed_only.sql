-- uses: explore_steps
SELECT match_id, puuid FROM explore_steps WHERE kind = 'selected' AND hop = 1
