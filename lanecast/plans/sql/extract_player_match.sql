-- uses: player_rows
SELECT * EXCLUDE (source_path, participant_pos, early_gold_xp_adv, laning_gold_xp_adv, max_cs_adv_lane, vision_score_adv_lane) FROM player_rows
