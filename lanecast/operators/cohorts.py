"""Cohort sampling: walk the player-match graph outwards from seed players.

A crawler would visit players one by one through a web API.  Over a stored
archive the same question - which recent ranked matches do the seeds and the
players around them play - becomes a breadth-first walk, one hop at a time:

1. the frontier starts as the seeds that pass the tier gate; all seeds count
   as seen;
2. each frontier player lists their latest N stored matches; seen matches and
   matches failing the filters drop out; each player keeps at most a quota;
   a match picked by several players is credited to the smallest player id;
3. those matches become seen; the ones passing the role focus are kept, up to
   a total quota;
4. their unseen participants, each once, become seen; those passing the tier
   gate (and, in focus mode, the first five new players of each match) form
   the next frontier;
5. the seen sets are checkpointed and the loop stops on an empty frontier, a
   full total quota or the hop limit.

Every step is a join, an aggregate or a window; nothing is collected.  The
per-player listing is computed once for all players with a newest-N window
that Spark limits on the map side, so one very active player does not load a
single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanecast.constants import DAY_MS, RANKED_QUEUE, SOLO_QUEUE_TYPE
from lanecast.operators.archive import unseen

DEFAULT_TIERS = ("GOLD", "PLATINUM", "EMERALD")


def resolve_handles(handles: DataFrame, accounts: DataFrame) -> DataFrame:
    """Typed handles ``(line_id, game_name, tag_line)`` with the account's ``puuid`` and ``resolved``.

    Names and tags match exactly (case and code points).  Should two accounts
    share a handle, the smallest id is taken, so each line gives one row.
    """
    known = accounts.groupBy("game_name", "tag_line").agg(F.min("puuid").alias("puuid"))
    out = handles.join(known, ["game_name", "tag_line"], "left")
    return out.select("line_id", "game_name", "tag_line", "puuid", F.col("puuid").isNotNull().alias("resolved"))


def solo_tiers(entries: DataFrame, queue_type: str = SOLO_QUEUE_TYPE) -> DataFrame:
    """Per player: upper-cased tier of their first solo ladder entry, or NULL.

    "First" is the smallest ``entry_pos``.  A player looked up twice can have
    two entries at the same position; the newest lookup (``fetched_at``) is
    the service's current answer and wins, then the alphabetically first tier;
    an entry without one comes last.
    """
    solo = F.col("queue_type") == queue_type
    newest = (-F.unix_micros("fetched_at")).alias("newest")
    order = F.when(solo, F.struct("entry_pos", newest, F.col("tier").isNull().alias("unknown"), F.upper("tier").alias("t")))
    return entries.groupBy("puuid").agg(F.min_by(F.upper("tier"), order).alias("tier"))


def with_solo_tier(players: DataFrame, entries: DataFrame) -> DataFrame:
    """``players`` with a ``tier`` column (NULL for unknown or unranked players)."""
    return players.join(solo_tiers(entries), "puuid", "left")


def tier_passes(tier: Column, tiers: tuple[str, ...] | None) -> Column:
    """Unranked players always pass; ranked ones only with a listed tier."""
    if tiers is None:
        return F.lit(True)
    return tier.isNull() | F.upper(tier).isin(*[t.upper() for t in tiers])


def tier_gate(players: DataFrame, entries: DataFrame, tiers: tuple[str, ...] | None = DEFAULT_TIERS) -> DataFrame:
    """Each player with their solo tier and whether they pass the gate."""
    tiered = with_solo_tier(players.select("puuid"), entries)
    return tiered.select("puuid", "tier", tier_passes(F.col("tier"), tiers).alias("passes"))


def latest_matches(edges: DataFrame, count: int = 20) -> DataFrame:
    """For every player, their ``count`` newest matches as ``(puuid, rank, match_id, game_creation)``.

    Newest first with missing times last, then by match id.  A player listed
    twice in one match counts that match once: equal matches share a dense
    rank, so the map-side group limit still applies and the repeats are
    dropped after the cut.
    """
    w = Window.partitionBy("puuid").orderBy(F.desc_nulls_last("game_creation"), F.asc("match_id"))
    ranked = edges.select("puuid", "match_id", "game_creation").withColumn("rank", F.dense_rank().over(w))
    top = ranked.filter(F.col("rank") <= count).dropDuplicates(["puuid", "match_id"])
    return top.select("puuid", F.col("rank").cast("int").alias("rank"), "match_id", "game_creation")


def latest_match_ids(edges: DataFrame, players: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` newest match ids of each listed player."""
    return latest_matches(edges.join(players.select("puuid").distinct(), "puuid", "left_semi"), count)


def recent_matches(matches: DataFrame, as_of_ms: int, max_age_days: int = 90) -> DataFrame:
    """Matches created at most ``max_age_days`` before ``as_of_ms``; a missing time passes."""
    cutoff = as_of_ms - max_age_days * DAY_MS
    return matches.filter(F.coalesce(F.col("game_creation") >= cutoff, F.lit(True)))


def recent_ranked_matches(archive: DataFrame, as_of_ms: int, max_age_days: int = 90, queue_id: int = RANKED_QUEUE) -> DataFrame:
    """Archive rows that are ranked (a missing queue fails) and recent."""
    ranked = archive.filter(F.col("queue_id") == queue_id)
    return recent_matches(ranked, as_of_ms, max_age_days)


def focus_role(participant: Column) -> Column:
    """A participant's role for focus tests: ``teamPosition`` when it is a string, else ``individualPosition``, upper-cased."""
    return F.upper(F.coalesce(participant["teamPosition"], participant["individualPosition"]))


def role_focus(matches: DataFrame, roles: tuple[str, ...] | None) -> DataFrame:
    """Matches with some participant in one of ``roles``; None keeps all, an empty set none."""
    if roles is None:
        return matches
    wanted = [r.upper() for r in roles]
    if not wanted:
        return matches.limit(0)
    return matches.filter(F.exists("info.participants", lambda p: focus_role(p).isin(*wanted)))


@dataclass
class Sample:
    """Result of a cohort walk.

    ``matches``: kept matches ``(match_id, hop, puuid)`` with the credited
    player; ``players``: visited frontier players ``(puuid, hop)``;
    ``progress``: per-hop running totals.
    """

    matches: DataFrame
    players: DataFrame
    progress: DataFrame


def _checkpoint(df: DataFrame) -> DataFrame:
    # Reliable checkpoint into the shared folder: cuts the growing lineage of
    # the walk and survives the loss of executors.
    return df.checkpoint(eager=True)


def snowball(
    archive: DataFrame,
    edges: DataFrame,
    seeds: DataFrame,
    max_hops: int = 3,
    mode: str = "explore",
    max_matches_per_player: int = 100,
    max_matches_total: int | None = None,
    roles: tuple[str, ...] | None = None,
    tiers: tuple[str, ...] | None = DEFAULT_TIERS,
    entries: DataFrame | None = None,
    as_of_ms: int | None = None,
    max_age_days: int = 90,
    ranked_queue: int | None = RANKED_QUEUE,
    listing_size: int = 100,
) -> Sample:
    """Walk outwards from ``seeds`` hop by hop; see the module notes.

    ``archive``: one row per match with ``match_id``, ``game_creation``,
    ``queue_id`` and the typed ``info`` (for the role focus).  ``edges``:
    participation edges ``(match_id, pos, puuid, game_creation)``.
    ``mode`` is ``explore``, ``focus`` (at most five new players followed per
    match) or ``seed-only`` (one hop, nobody followed); it ignores case and an
    unknown mode means explore.  ``as_of_ms=None`` or ``ranked_queue=None``
    switch the recency or queue filter off; ``tiers=None`` the tier gate.
    """
    spark = archive.sparkSession
    mode = (mode or "explore").lower()
    if mode not in ("explore", "focus", "seed-only"):
        mode = "explore"
    hops = 1 if mode == "seed-only" else max_hops

    eligible = archive
    if ranked_queue is not None:
        eligible = eligible.filter(F.col("queue_id") == ranked_queue)
    if as_of_ms is not None:
        eligible = recent_matches(eligible, as_of_ms, max_age_days)
    eligible_ids = eligible.select("match_id")
    focus_ids = role_focus(archive, roles).select("match_id") if roles is not None else None

    tier_of = solo_tiers(entries) if (entries is not None and tiers is not None) else None

    def gate(players: DataFrame) -> DataFrame:
        if tier_of is None:
            return players
        tiered = players.join(tier_of, "puuid", "left")
        return tiered.filter(tier_passes(F.col("tier"), tiers)).drop("tier")

    listing = _checkpoint(latest_matches(edges, listing_size))
    pair_edges = edges.groupBy("puuid", "match_id").agg(F.min("pos").alias("pos"))

    seeds = seeds.select("puuid").distinct()
    # Every hop stores its new pieces (selected matches, newly met players, the
    # next frontier) with a reliable checkpoint; the seen sets are unions of
    # stored pieces, so their lineage stays a few steps long however many hops
    # the walk takes.
    frontier = _checkpoint(gate(seeds))
    met_parts = [_checkpoint(seeds.withColumn("hop", F.lit(0)))]
    selected_parts: list[DataFrame] = []
    kept_parts: list[DataFrame] = []
    visited_parts: list[DataFrame] = []
    listed_parts: list[DataFrame] = []
    progress_rows = []
    kept_total = 0

    for hop in range(1, hops + 1):
        frontier_count = frontier.count()
        if frontier_count == 0:
            break
        if max_matches_total is not None and kept_total >= max_matches_total:
            break
        visited_parts.append(frontier.select("puuid", F.lit(hop).alias("hop")))
        listed = listing.join(frontier, "puuid", "left_semi")
        listed_parts.append(listed.select("match_id", F.lit(hop).alias("hop")).distinct())
        cand = listed
        if selected_parts:
            cand = unseen(cand, _union(selected_parts), "match_id")
        cand = cand.join(eligible_ids, "match_id", "left_semi")
        quota = Window.partitionBy("puuid").orderBy("rank")
        picked = cand.withColumn("pick", F.row_number().over(quota)).filter(F.col("pick") <= max_matches_per_player)
        credited = picked.groupBy("match_id").agg(
            F.min_by(F.struct("puuid", "pick"), F.col("puuid")).alias("c")
        ).select("match_id", F.col("c.puuid").alias("puuid"), F.col("c.pick").alias("pick"))
        selected = _checkpoint(credited.withColumn("hop", F.lit(hop)))
        selected_parts.append(selected.select("match_id", "hop", "puuid"))

        kept = selected if focus_ids is None else selected.join(focus_ids, "match_id", "left_semi")
        if max_matches_total is not None:
            kept = _checkpoint(kept.orderBy("hop", "puuid", "pick").limit(max_matches_total - kept_total))
            kept_total += kept.count()
        kept_parts.append(kept.select("match_id", "hop", "puuid"))

        # Unseen participants of every selected match, each once at its first (match_id, pos).
        # Reduced to one row per player (combined on the map side) before the
        # seen test, so a player in a large share of matches is one row there.
        met = pair_edges.join(selected.select("match_id"), "match_id", "left_semi")
        first = met.groupBy("puuid").agg(F.min(F.struct("match_id", "pos")).alias("at"))
        first = unseen(first, _union(met_parts), "puuid")
        new_players = _checkpoint(first.select("puuid", F.col("at.match_id").alias("match_id"), F.col("at.pos").alias("pos")))
        met_parts.append(new_players.select("puuid", F.lit(hop).alias("hop")))
        if mode == "seed-only":
            frontier = spark.createDataFrame([], "puuid string")
        else:
            nxt = gate(new_players)
            if mode == "focus":
                per_match = Window.partitionBy("match_id").orderBy("pos")
                nxt = nxt.withColumn("_n", F.row_number().over(per_match)).filter(F.col("_n") <= 5)
            frontier = _checkpoint(nxt.select("puuid"))
        progress_rows.append((hop, frontier_count))

    empty_matches = spark.createDataFrame([], "match_id string, hop int, puuid string")
    kept_all = _union(kept_parts) if kept_parts else empty_matches
    visited = _union(visited_parts) if visited_parts else spark.createDataFrame([], "puuid string, hop int")
    listed_all = _union(listed_parts) if listed_parts else spark.createDataFrame([], "match_id string, hop int")
    progress = _progress(spark, progress_rows, listed_all, kept_all, _union(met_parts))
    return Sample(matches=kept_all, players=visited, progress=progress)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _progress(spark, rows, listed: DataFrame, kept: DataFrame, seen_players: DataFrame) -> DataFrame:
    """Per-hop running totals of a walk, from the per-hop sets it recorded."""
    hops = spark.createDataFrame(rows, "hop int, frontier bigint")

    upto = Window.partitionBy(F.lit(0)).orderBy("hop").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    # Hop 0 holds what was known before the walk (the seeds as seen players).
    last = max((r[0] for r in rows), default=0)
    all_hops = spark.createDataFrame([(h,) for h in range(0, last + 1)], "hop int")

    def running(df: DataFrame, key: str, name: str) -> DataFrame:
        # First hop at which each key appears, counted per hop, then summed up
        # to each hop over the few rows of the per-hop result.
        first = df.groupBy(key).agg(F.min("hop").alias("hop"))
        per = first.groupBy("hop").agg(F.count(F.lit(1)).alias("n"))
        joined = all_hops.join(per, "hop", "left")
        return joined.select("hop", F.sum(F.coalesce(F.col("n"), F.lit(0))).over(upto).cast("bigint").alias(name))

    out = hops
    for df, key, name in ((listed, "match_id", "examined"), (kept, "match_id", "kept"), (seen_players, "puuid", "seen_players")):
        out = out.join(running(df, key, name), "hop", "left")
    return out.select("hop", "examined", "kept", "frontier", "seen_players").orderBy("hop")


def sample_coverage(sample: Sample) -> DataFrame:
    """Visited players, how many were credited with at least 5, 10 and 20 matches, and shares."""
    credits = sample.matches.groupBy("puuid").agg(F.count(F.lit(1)).alias("credits"))
    players = sample.players.select("puuid").distinct().join(credits, "puuid", "left")
    c = F.coalesce(F.col("credits"), F.lit(0))
    agg = players.agg(
        F.count(F.lit(1)).alias("players"),
        *[F.count_if(c >= n).alias(f"with_{n}") for n in (5, 10, 20)],
        F.avg(c.cast("double")).alias("mean_matches"),
    )
    kept = sample.matches.agg(F.count(F.lit(1)).alias("matches")).withColumn("_k", F.lit(0))
    # Both sides are single-row aggregates, paired on a constant key.
    row = agg.withColumn("_k", F.lit(0)).join(kept, "_k").drop("_k")
    shares = [F.try_divide(F.col(f"with_{n}").cast("double"), F.col("players")).alias(f"share_{n}") for n in (5, 10, 20)]
    return row.select("players", "with_5", "with_10", "with_20", *shares, "mean_matches", "matches")
