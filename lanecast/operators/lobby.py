"""Lobby tables: both line-ups of a ranked team by role, with optional profiles.

A lobby row is one ranked team with its five allies and five enemies by role,
labelled with the team's win.  Everything is keyed by match: rosters are one
aggregate on ``(match_id, team_id)``, the enemy is an equi-join on the
opposite team id, and profiles attach through a single join of the slots in
long form instead of ten separate joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.constants import ROLES
from lanecast.functions.scalars import opposite_team
from lanecast.operators.profiles import ranked_only

SIDES = ("ally", "enemy")
PROFILE_STATS = (
    ("recent_games", "games_used"),
    ("recent_winrate", "recent_winrate"),
    ("recent_gold_per_min", "recent_avg_gold_per_min"),
    ("recent_damage_per_min", "recent_avg_damage_per_min"),
    ("recent_vision_per_min", "recent_avg_vision_score_per_min"),
)


def _slot_columns(side: str) -> list[str]:
    cols = []
    for r in ROLES:
        cols += [f"{side}_{r.lower()}_champion_id", f"{side}_{r.lower()}_puuid"]
    return cols


LOBBY_COLUMNS = (
    "match_id", "queue_id", "team_id", "team_side", "team_win", *_slot_columns("ally"), *_slot_columns("enemy"),
)

PROFILE_COLUMNS = tuple(
    f"{side}_{r.lower()}_{stat}" for r in ROLES for side in SIDES for stat, _ in PROFILE_STATS
)


def team_rosters(players: DataFrame) -> DataFrame:
    """Per ranked ``(match_id, team_id)``: champion and player of each role.

    Each role takes the first row with exactly that role, by position in the
    document (then source path), both values from that row.  ``players``
    needs ``participant_pos`` and ``source_path``.
    """
    ranked = ranked_only(players)
    order = F.struct("participant_pos", "source_path")
    aggs = []
    for r in ROLES:
        pick = F.min_by(F.struct("champion_id", "puuid"), F.when(F.col("role") == r, order))
        aggs.append(pick.alias(r.lower()))
    rosters = ranked.groupBy("match_id", "team_id").agg(*aggs)
    flat = [F.col("match_id"), F.col("team_id")]
    for r in ROLES:
        flat += [F.col(f"{r.lower()}.champion_id").alias(f"ally_{r.lower()}_champion_id"),
                 F.col(f"{r.lower()}.puuid").alias(f"ally_{r.lower()}_puuid")]
    return rosters.select(*flat)


def lobby_outcome(players: DataFrame, teams: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per ranked team row that has a roster, with both line-ups.

    ``teams`` is the team table (or its ranked outcome form); ``players``
    the player rows with positions.  A match stored twice repeats its rows.
    ``extra`` names columns of ``teams`` to carry along, after the others.

    Everything keys on the match.  Player rows are shuffled once by
    ``match_id``; the rosters of each team and the list of a match's rosters
    are then built without another shuffle, and the labels meet that list
    in one join on ``match_id``.  The list holds one roster per team id of
    the match, so it stays small however large the archive.
    """
    rosters = team_rosters(ranked_only(players).repartition("match_id"))
    slots = _slot_columns("ally")
    per_match = rosters.groupBy("match_id").agg(F.collect_list(F.struct("team_id", *slots)).alias("_rosters"))
    labels = ranked_only(teams).select(
        "match_id", "queue_id", F.col("team_id").cast("int").alias("team_id"), "team_side", "team_win", *extra
    )
    joined = labels.join(per_match, "match_id", "inner")

    def roster_of(team_id) -> F.Column:
        return F.get(F.filter("_rosters", lambda r: r["team_id"] == team_id), 0)

    own = roster_of(F.col("team_id"))
    enemy = roster_of(opposite_team(F.col("team_id")))
    out = joined.select("*", own.alias("_own"), enemy.alias("_enemy")).filter(F.col("_own").isNotNull())
    return out.select(
        "match_id", "queue_id", "team_id", "team_side", "team_win",
        *[F.col("_own")[c].alias(c) for c in slots],
        *[F.col("_enemy")[c].alias(c.replace("ally_", "enemy_", 1)) for c in slots],
        *extra,
    )


def with_profiles(lobby: DataFrame, profiles: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Attach each slot's profile for its player in that slot's role.

    The ten slots of every lobby row go into long form and meet the profiles
    in one join on ``(puuid, role)``; a pivot brings them back to one row per
    ``(match_id, team_id)``, which joins back to the lobby rows (duplicated
    rows of a match stored twice get the same values).  Missing profiles give
    NULLs.  ``also`` names columns of both inputs that must be equal too, such
    as the time for which a profile holds.
    """
    slots = []
    for side in SIDES:
        for r in ROLES:
            slots.append(F.struct(F.lit(f"{side}_{r.lower()}").alias("slot"), F.lit(r).alias("role"),
                                  F.col(f"{side}_{r.lower()}_puuid").alias("puuid")))
    long = lobby.select("match_id", "team_id", *also, F.explode(F.array(*slots)).alias("s")).select(
        "match_id", "team_id", *also, "s.slot", "s.role", "s.puuid"
    ).filter(F.col("puuid").isNotNull())
    prof = profiles.select("puuid", "role", *also, *[F.col(src).alias(stat) for stat, src in PROFILE_STATS])
    attached = long.join(prof, ["puuid", "role", *also], "inner")
    cells = attached.groupBy("match_id", "team_id", *also).agg(
        *[
            F.max(F.when(F.col("slot") == f"{side}_{r.lower()}", F.col(stat))).alias(f"{side}_{r.lower()}_{stat}")
            for r in ROLES
            for side in SIDES
            for stat, _ in PROFILE_STATS
        ]
    )
    out = lobby.join(cells, ["match_id", "team_id", *also], "left")
    return out.select(*LOBBY_COLUMNS, *also, *PROFILE_COLUMNS)


DELTA_STATS = (
    ("games", "recent_games"),
    ("winrate", "recent_winrate"),
    ("gold_per_min", "recent_gold_per_min"),
    ("damage_per_min", "recent_damage_per_min"),
    ("vision_per_min", "recent_vision_per_min"),
)

DELTA_COLUMNS = tuple(f"{r.lower()}_diff_{name}" for r in ROLES for name, _ in DELTA_STATS)


def with_profile_deltas(profiled: DataFrame) -> DataFrame:
    """Add ``{role}_diff_{stat}`` = ally minus enemy recent statistic, as doubles."""
    return profiled.withColumns(
        {
            f"{r.lower()}_diff_{name}": F.col(f"ally_{r.lower()}_{stat}").cast("double")
            - F.col(f"enemy_{r.lower()}_{stat}").cast("double")
            for r in ROLES
            for name, stat in DELTA_STATS
        }
    )


def profile_deltas(profiled: DataFrame) -> DataFrame:
    """Lobby keys, label and the 25 ally-minus-enemy differences."""
    return with_profile_deltas(profiled).select("match_id", "team_id", "team_win", *DELTA_COLUMNS)
