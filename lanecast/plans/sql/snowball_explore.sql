-- uses: explore_steps
SELECT match_id, hop, puuid FROM explore_steps WHERE kind = 'selected'
