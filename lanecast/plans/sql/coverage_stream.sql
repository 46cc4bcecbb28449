-- uses: ranked_share, profile_depth
SELECT r.matches, r.ranked, r.ranked_share, p.profiles, p.with_10 FROM ranked_share AS r, profile_depth AS p
