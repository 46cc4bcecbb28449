"""Feature tables for the win models, and the match-wise holdout split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.constants import ROLES
from lanecast.functions.scalars import side_blue
from lanecast.operators.lobby import DELTA_COLUMNS, PROFILE_STATS, with_profile_deltas
from lanecast.operators.profiles import ranked_only

DRAFT_COLUMNS = tuple(f"{r.lower()}_champion_id" for r in ROLES)
POSTGAME_COLUMNS = (
    "team_kills", "team_deaths", "team_assists", "team_gold_earned", "team_gold_per_min",
    "team_damage_to_champions", "team_damage_per_min", "team_vision_score", "team_vision_score_per_min",
    "team_cs_total", "team_cs_per_min", "team_towers_destroyed", "team_inhibitors_destroyed",
    "team_dragons", "team_barons", "team_heralds",
)
ALLY_CHAMPIONS = tuple(f"ally_{r.lower()}_champion_id" for r in ROLES)
ENEMY_CHAMPIONS = tuple(f"enemy_{r.lower()}_champion_id" for r in ROLES)
ALLY_PROFILE = tuple(f"ally_{r.lower()}_{stat}" for r in ROLES for stat, _ in PROFILE_STATS)
ENEMY_PROFILE = tuple(f"enemy_{r.lower()}_{stat}" for r in ROLES for stat, _ in PROFILE_STATS)

LOBBY_MODES = {
    "champs": ("side_blue", *ALLY_CHAMPIONS, *ENEMY_CHAMPIONS),
    "profiles": ("side_blue", *ALLY_PROFILE, *ENEMY_PROFILE),
    "full": ("side_blue", *ALLY_CHAMPIONS, *ENEMY_CHAMPIONS, *ALLY_PROFILE, *ENEMY_PROFILE, *DELTA_COLUMNS),
}


def complete_cases(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Rows without NULL or NaN in ``columns``; a missing column is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    cond = F.lit(True)
    for c, t in df.select(*columns).dtypes:
        ok = F.col(c).isNotNull()
        if t in ("double", "float"):
            ok = ok & ~F.isnan(F.col(c))
        cond = cond & ok
    return df.filter(cond)


def team_features(team_outcome: DataFrame, draft_only: bool = True) -> DataFrame:
    """Side and draft (6 features), optionally with 16 post-game totals (22).

    Rows with a NULL side, label or champion are dropped; NULL post-game rates
    become -1.0.  Columns: ``match_id, team_id``, the features, ``label``.
    """
    teams = complete_cases(ranked_only(team_outcome), ["team_side", "team_win", *DRAFT_COLUMNS])
    cols = [
        F.col("match_id"),
        F.col("team_id").cast("int").alias("team_id"),
        side_blue(F.col("team_side")).alias("side_blue"),
        *[F.col(c).cast("double").alias(c) for c in DRAFT_COLUMNS],
    ]
    if not draft_only:
        cols += [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in POSTGAME_COLUMNS]
    return teams.select(*cols, F.col("team_win").cast("double").alias("label"))


def feature_names(df: DataFrame) -> list[str]:
    """Feature columns of a feature table: all but the keys and the label."""
    return [c for c in df.columns if c not in ("match_id", "team_id", "label")]


def lobby_draft_features(lobby: DataFrame) -> DataFrame:
    """Side and ten champion ids (11 features) with the win label."""
    rows = complete_cases(ranked_only(lobby), ["team_side", "team_win", *ALLY_CHAMPIONS, *ENEMY_CHAMPIONS])
    return rows.select(
        "match_id",
        F.col("team_id").cast("int").alias("team_id"),
        side_blue(F.col("team_side")).alias("side_blue"),
        *[F.col(c).cast("double").alias(c) for c in (*ALLY_CHAMPIONS, *ENEMY_CHAMPIONS)],
        F.col("team_win").cast("double").alias("label"),
    )


def lobby_features(profiled: DataFrame, mode: str = "full") -> DataFrame:
    """Profiled lobby features for one ablation set: ``champs`` (11), ``profiles`` (51) or ``full`` (86).

    Rows with a NULL or NaN in any feature or the label are dropped.
    """
    if mode not in LOBBY_MODES:
        raise ValueError(f"unknown feature mode {mode!r}; use one of {sorted(LOBBY_MODES)}")
    rows = with_profile_deltas(ranked_only(profiled)).withColumn("side_blue", side_blue(F.col("team_side")))
    names = LOBBY_MODES[mode]
    selected = rows.select(
        "match_id",
        F.col("team_id").cast("int").alias("team_id"),
        *[F.col(c).cast("double").alias(c) for c in names],
        F.col("team_win").cast("double").alias("label"),
    )
    return complete_cases(selected, [*names, "label"])


def test_flag(key, test_size: float = 0.2, seed: int = 42):
    """True for about ``test_size`` of keys, from the MD5 of ``'<seed>:<key>'``.

    The first 8 hex digits read as an unsigned number are compared with
    ``test_size * 2**32``; the same key always lands on the same side.
    """
    threshold = int(test_size * 2**32)
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") < threshold


def group_split(df: DataFrame, group: str = "match_id", test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """``df`` with ``is_test``: every row of one group lands on the same side."""
    return df.withColumn("is_test", test_flag(F.col(group), test_size, seed))
