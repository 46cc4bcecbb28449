"""Domain constants shared by the jobs."""

from __future__ import annotations

# Lane roles in their canonical order, as the match documents spell them.
ROLES = ("TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY")

# Queue id of ranked solo games, the queue every training table is built from.
RANKED_QUEUE = 420

# Team ids of the two sides.
BLUE_TEAM = 100
RED_TEAM = 200

DAY_MS = 86_400_000

# Ladder tiers, lowest first.
TIERS = ("IRON", "BRONZE", "SILVER", "GOLD", "PLATINUM", "EMERALD", "DIAMOND", "MASTER", "GRANDMASTER", "CHALLENGER")
SOLO_QUEUE_TYPE = "RANKED_SOLO_5x5"
