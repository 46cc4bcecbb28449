"""Data-quality checks and training-coverage reports.

Each check returns a small report DataFrame instead of printing.  A status
column says ``OK`` or ``WARN``.  All checks are aggregates, so they run in one
or two shuffles of small partial results however large the tables are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanecast.constants import ROLES
from lanecast.operators.lobby import SIDES
from lanecast.operators.profiles import ranked_only

HISTORY_MARK = "recent_"


def _status(bad) -> F.Column:
    return F.when(bad, F.lit("WARN")).otherwise(F.lit("OK"))


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Per named table: rows, number of columns and the column names joined by ','."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).alias("column_count"),
            F.lit(",".join(df.columns)).alias("columns"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique_key(df: DataFrame, keys: tuple[str, ...] = ("puuid", "role")) -> DataFrame:
    """Rows, distinct keys, duplicates and a status; a NULL key counts as a value."""
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*keys)).alias("distinct_keys"))
    dup = F.col("rows") - F.col("distinct_keys")
    return agg.select("rows", "distinct_keys", dup.alias("duplicates"), _status(dup != 0).alias("status"))


def check_history(profiles: DataFrame, history_size: int = 10, min_matches: int = 5, column: str = "games_used") -> DataFrame:
    """Describe ``games_used`` and flag values outside the history bounds.

    Quartile q is the sorted value at index ``round((n - 1) * q)``, halves to
    even.  It is read off a histogram of the values, which stays small however
    many profiles there are, so no full sort is needed.
    """
    hist = profiles.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    valued = hist.filter(F.col("v").isNotNull())
    whole = Window.partitionBy(F.lit(0))
    upto = Window.partitionBy(F.lit(0)).orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nulls = hist.filter(F.col("v").isNull()).select(F.col("c").alias("nulls"))
    cum = valued.select("v", "c", F.sum("c").over(upto).alias("cum"), F.sum("c").over(whole).alias("n"))

    def quartile(q: float) -> F.Column:
        idx = F.bround((F.col("n") - 1) * F.lit(q), 0)
        return F.min(F.when(F.col("cum") > idx, F.col("v"))).cast("bigint")

    n = F.coalesce(F.sum("c"), F.lit(0)).cast("bigint")
    v = F.col("v").cast("double")
    s1 = F.sum(v * F.col("c"))
    s2 = F.sum(v * v * F.col("c"))
    var = (s2 - s1 * s1 / n) / (n - 1)
    desc = cum.agg(
        n.alias("count"),
        (s1 / n).alias("mean"),
        F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("std"),
        F.min("v").cast("bigint").alias("min"),
        quartile(0.25).alias("q25"),
        quartile(0.5).alias("q50"),
        quartile(0.75).alias("q75"),
        F.max("v").cast("bigint").alias("max"),
    )
    null_count = nulls.agg(F.coalesce(F.sum("nulls"), F.lit(0)).cast("bigint").alias("null_count"))
    # Both sides are single-row aggregates; pairing them is an equi-join on a constant key.
    report = desc.withColumn("_k", F.lit(0)).join(null_count.withColumn("_k", F.lit(0)), "_k").drop("_k")
    over = F.coalesce(F.col("max") > history_size, F.lit(False))
    under = F.coalesce(F.col("min") < min_matches, F.lit(False))
    return report.select(
        "count", "null_count", "mean", "std", "min", "q25", "q50", "q75", "max",
        over.alias("over_history"), under.alias("under_minimum"), _status(over | under).alias("status"),
    )


def null_counts(df: DataFrame, columns: list[str], k: int = 10) -> DataFrame:
    """NULL count of each listed column, worst ``k`` first (NaN is not NULL)."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, nulls bigint")
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = agg.unpivot([], columns, "column_name", "nulls")
    return long.select("column_name", F.col("nulls").cast("bigint")).orderBy(F.desc("nulls"), "column_name").limit(k)


def numeric_null_counts(profiles: DataFrame, k: int = 10, skip: tuple[str, ...] = ("games_used",)) -> DataFrame:
    """NULLs per numeric profile column except ``skip``, worst ``k`` first."""
    numeric = ("tinyint", "smallint", "int", "bigint", "float", "double")
    cols = [c for c, t in profiles.dtypes if (t in numeric or t.startswith("decimal")) and c not in skip]
    return null_counts(profiles, cols, k)


def champion_null_counts(lobby: DataFrame, k: int = 10) -> DataFrame:
    """NULLs per ``*_champion_id`` column of the lobby table, worst ``k`` first."""
    return null_counts(lobby, [c for c in lobby.columns if c.endswith("_champion_id")], k)


def rows_per_match(df: DataFrame) -> DataFrame:
    """Histogram: how many matches have each number of rows."""
    per = df.groupBy("match_id").agg(F.count(F.lit(1)).alias("rows_per_match"))
    return per.groupBy("rows_per_match").agg(F.count(F.lit(1)).alias("matches")).orderBy("rows_per_match")


def team_anomalies(teams: DataFrame) -> DataFrame:
    """Matches whose team rows are not exactly two rows of two distinct teams."""
    per = teams.groupBy("match_id").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("team_id").alias("teams"))
    return per.filter((F.col("rows") != 2) | (F.col("teams") != 2))


def single_winner_check(teams: DataFrame) -> DataFrame:
    """Ranked matches whose team rows do not show exactly one winner."""
    per = ranked_only(teams).groupBy("match_id").agg(F.coalesce(F.sum("team_win"), F.lit(0)).cast("bigint").alias("winners"))
    return per.filter(F.col("winners") != 1)


def history_columns(lobby: DataFrame) -> list[str]:
    """Lobby columns holding recent-form history values."""
    return [c for c in lobby.columns if HISTORY_MARK in c]


def missing_history(lobby: DataFrame) -> DataFrame:
    """Rows lacking any history value, their share, and a warning without history columns."""
    cols = history_columns(lobby)
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    agg = lobby.agg(F.count(F.lit(1)).alias("rows"), F.count_if(any_null).alias("rows_missing"))
    return agg.select(
        "rows",
        F.lit(len(cols)).alias("history_columns"),
        "rows_missing",
        F.try_divide(F.col("rows_missing").cast("double"), F.col("rows")).alias("share_missing"),
        F.lit("WARN" if not cols else "OK").alias("status"),
    )


def lobby_coverage(lobby: DataFrame) -> DataFrame:
    """Rows, history columns, complete rows, their share and complete matches."""
    cols = history_columns(lobby)
    complete = F.lit(bool(cols))
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    agg = lobby.agg(F.count(F.lit(1)).alias("rows"), F.count_if(complete).alias("complete_rows"))
    return agg.select(
        "rows",
        F.lit(len(cols)).alias("history_columns"),
        "complete_rows",
        F.try_divide(F.col("complete_rows").cast("double"), F.col("rows")).alias("complete_share"),
        F.floor(F.col("complete_rows") / 2).cast("bigint").alias("complete_matches"),
    )


def training_readiness(lobby: DataFrame, viable: int = 100_000, good: int = 200_000) -> DataFrame:
    """Grade complete lobby rows: EXCELLENT, VIABLE or INSUFFICIENT, with the gap to the next level."""
    cov = lobby_coverage(lobby)
    rows = F.col("complete_rows")
    level = F.when(rows >= good, "EXCELLENT").when(rows >= viable, "VIABLE").otherwise("INSUFFICIENT")
    gap = F.when(rows >= good, F.lit(0)).when(rows >= viable, F.lit(good) - rows).otherwise(F.lit(viable) - rows)
    return cov.select(
        "complete_rows", level.alias("level"), gap.cast("bigint").alias("rows_to_next_level"),
        F.lit(viable).cast("bigint").alias("viable_target"), F.lit(good).cast("bigint").alias("good_target"),
    )


def ranked_share(match_table: DataFrame, queue_id: int = 420) -> DataFrame:
    """Stored matches, ranked matches and the ranked share."""
    agg = match_table.agg(F.count(F.lit(1)).alias("matches"), F.count_if(F.col("queue_id") == queue_id).alias("ranked"))
    return agg.select("matches", "ranked", F.try_divide(F.col("ranked").cast("double"), F.col("matches")).alias("ranked_share"))


def profile_depth(profiles: DataFrame) -> DataFrame:
    """Profiles and the count and share with at least 5, 10 and 20 games used."""
    g = F.col("games_used")
    agg = profiles.agg(
        F.count(F.lit(1)).alias("profiles"),
        *[F.count_if(g >= n).alias(f"with_{n}") for n in (5, 10, 20)],
    )
    shares = [F.try_divide(F.col(f"with_{n}").cast("double"), F.col("profiles")).alias(f"share_{n}") for n in (5, 10, 20)]
    return agg.select("profiles", "with_5", "with_10", "with_20", *shares)


def collection_projection(match_table: DataFrame, profiles: DataFrame, lobby: DataFrame,
                          viable: int = 100_000, good: int = 200_000) -> DataFrame:
    """What is still to collect until the lobby table holds enough complete rows.

    Each stored match has so far given ``complete_rows / matches`` complete
    rows and brought ``profiles / matches`` profiles.  At these rates,
    ``matches_to_viable`` and ``matches_to_good`` are the further matches
    needed for each target, and ``profiles_to_viable`` and
    ``profiles_to_good`` the profiles that come with them, rounded up.  A
    target already reached needs 0; without any complete row an open target is
    NULL.
    """
    counts = [
        match_table.agg(F.count(F.lit(1)).alias("matches")),
        profiles.agg(F.count(F.lit(1)).alias("profiles")),
        lobby_coverage(lobby).select("complete_rows"),
    ]
    # Three single-row results paired on a constant key.
    matches, stored, complete = (c.withColumn("_k", F.lit(0)) for c in counts)
    row = matches.join(stored, "_k").join(complete, "_k").drop("_k")
    found = []
    for name, target in (("viable", viable), ("good", good)):
        missing = F.greatest(F.lit(target) - F.col("complete_rows"), F.lit(0))
        share = F.try_divide(missing.cast("double"), F.col("complete_rows"))
        for what in ("matches", "profiles"):
            found.append(F.when(missing == 0, 0).otherwise(F.ceil(share * F.col(what))).cast("bigint").alias(f"{what}_to_{name}"))
    return row.select("matches", "profiles", "complete_rows", *found)


def collection_targets(profiled: DataFrame, players: DataFrame, min_matches: int = 5) -> DataFrame:
    """Whose histories to fetch next so that the most lobby rows become complete.

    A slot of the profiled lobby table is open while its player lacks a
    profile in that role.  Per such player and role: their ranked ``games`` so
    far, ``games_missing`` to ``min_matches``, the ``open_rows`` they stand in,
    and ``rows_completed``: those that lack nobody else.  A player in two
    slots of a row counts once there.
    """
    slots = [
        F.when(F.col(f"{side}_{r.lower()}_recent_games").isNull(), F.struct(F.coalesce(f"{side}_{r.lower()}_puuid", F.lit("")).alias("puuid"), F.lit(r).alias("role")))
        for side in SIDES
        for r in ROLES
    ]
    waiting = F.array_distinct(F.array_compact(F.array(*slots)))
    # Unnamed slots keep a row open, but nobody's history can fill them.
    wanted = profiled.select(F.explode(waiting).alias("w"), (F.size(waiting) == 1).alias("alone")).filter("w.puuid <> ''")
    rows = wanted.groupBy("w.puuid", "w.role").agg(F.count(F.lit(1)).alias("open_rows"), F.count_if("alone").alias("rows_completed"))
    games = ranked_only(players).groupBy("puuid", "role").agg(F.count(F.lit(1)).alias("games"))
    return rows.join(games, ["puuid", "role"]).select(
        "puuid", "role", "games", (F.lit(min_matches) - F.col("games")).cast("bigint").alias("games_missing"), "open_rows", "rows_completed"
    )


def table_fullness(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct matches (NULL without match ids) and rows without a NULL in any column."""
    parts = []
    for name, table in tables.items():
        matches = F.count_distinct("match_id") if "match_id" in table.columns else F.lit(None).cast("bigint")
        full = F.forall(F.array(*[F.col(c).isNotNull() for c in table.columns]), lambda known: known)
        parts.append(table.agg(F.count(F.lit(1)).alias("rows"), matches.alias("matches"), F.count_if(full).alias("complete_rows")).select(F.lit(name).alias("table_name"), "*"))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report
