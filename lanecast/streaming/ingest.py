"""Streaming ingestion of arriving match files, and live coverage figures.

Both jobs read a landing table of files (``source_path, landed_at, payload``)
as a file stream and handle each micro-batch in ``foreachBatch``:

* every batch writes its rows with its batch id and a fresh attempt id, then
  appends a commit row; readers only see committed attempts, so a batch that
  is replayed after a crash is neither lost nor counted twice, and nothing is
  ever deleted;
* what earlier batches received is keyed streaming state (match ids for
  ingestion; match ids and per-player recent times for coverage), kept in
  the checkpoint, so a batch never rescans the archive.  Keys are dealt by
  hash over a fixed number of groups, and a batch updates only the groups of
  the keys it brings: one Python call per key would take most of the time of
  a large batch.  With the RocksDB state store the state lives on
  local disk rather than on the heap.  State is never expired: a watermark on
  game time would be wrong here, because valid matches land weeks late or
  without a time.
"""

from __future__ import annotations

import uuid
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanecast.constants import DAY_MS, RANKED_QUEUE
from lanecast.functions.scalars import fit_int
from lanecast.operators.cohorts import focus_role, recent_matches, role_focus
from lanecast.operators.extract import player_match
from lanecast.operators.profiles import ranked_only, valid_roles_only
from lanecast.sources.matches import parse_matches, player_level

LANDING_SCHEMA = "source_path string, landed_at timestamp, payload string"
# Groups that the keys of a stream's state are dealt over.
STATE_GROUPS = 16_384
INGESTED_COLUMNS = ("match_id", "source_path", "game_creation", "payload")


def _group(keys: list[str], groups: int) -> Column:
    """The state group of a key."""
    return F.pmod(F.xxhash64(*keys), F.lit(groups)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def landing_location(spark: SparkSession, tables_dir: str, table: str = "match_files.parquet") -> tuple[str, str | None]:
    """Where a stream finds the files of landing table ``table`` in ``tables_dir``.

    A table stored as a folder of part files is streamed from that folder; a
    table stored as a single file is picked out of ``tables_dir`` by name.
    Returns ``(folder, file_glob)``.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{table}")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return hpath.toString(), None
    return tables_dir, table


def _committed(spark: SparkSession, out_dir: str) -> DataFrame | None:
    path = f"{out_dir}/commits"
    if not _exists(spark, path):
        return None
    return spark.read.parquet(path)


def committed_rows(spark: SparkSession, out_dir: str, table: str) -> DataFrame | None:
    """Rows of ``table`` under ``out_dir`` written by committed batch attempts."""
    commits = _committed(spark, out_dir)
    path = f"{out_dir}/{table}"
    if commits is None or not _exists(spark, path):
        return None
    rows = spark.read.parquet(path)
    return rows.join(commits.select("batch_id", "attempt"), ["batch_id", "attempt"], "left_semi")


def _already_done(spark: SparkSession, out_dir: str, batch_id: int) -> bool:
    commits = _committed(spark, out_dir)
    return commits is not None and not commits.filter(F.col("batch_id") == batch_id).isEmpty()


def _commit(spark: SparkSession, out_dir: str, batch_id: int, attempt: str) -> None:
    row = spark.createDataFrame([(int(batch_id), attempt)], "batch_id bigint, attempt string")
    row.write.mode("append").parquet(f"{out_dir}/commits")


def _append(df: DataFrame, out_dir: str, table: str, batch_id: int, attempt: str) -> None:
    tagged = df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")).withColumn("attempt", F.lit(attempt))
    tagged.write.mode("append").parquet(f"{out_dir}/{table}")


def _landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None,
                    file_glob: str | None) -> DataFrame:
    # Files are picked up oldest first, so batches follow arrival order.
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(landing_dir)


def ingest_batch(batch: DataFrame, seen: DataFrame | None, as_of_ms: int, max_age_days: int = 90,
                 queue_id: int = RANKED_QUEUE, roles: tuple[str, ...] | None = None) -> tuple[DataFrame, DataFrame]:
    """One batch of arriving files: ``(considered ids, kept matches)``.

    Valid documents only; per match id the earliest landed file (then the
    smallest path) is considered; ids seen in earlier batches drop out.
    """
    docs = player_level(parse_matches(batch))
    first = docs.groupBy("match_id").agg(
        F.min_by(F.struct("source_path", "landed_at", "info", "payload"), F.struct("landed_at", "source_path")).alias("d")
    ).select("match_id", "d.*")
    if seen is not None:
        # Look up only this batch's ids in the seen table, then drop them.
        ids = first.select("match_id")
        already = seen.select("match_id").join(ids, "match_id", "left_semi")
        first = first.join(already, "match_id", "left_anti")
    considered = first.select("match_id")
    kept = first.withColumn("game_creation", F.col("info.gameCreation"))
    kept = kept.filter(F.col("info.queueId") == queue_id)
    kept = recent_matches(kept, as_of_ms, max_age_days)
    kept = role_focus(kept, roles)
    return considered, kept.select(*INGESTED_COLUMNS)


INGEST_STATE = "match_ids array<string>"
INGEST_ROWS = "match_id string, source_path string, game_creation string, payload string, keep boolean"


def ingest_candidates(parsed: DataFrame, as_of_ms: int, max_age_days: int = 90, queue_id: int = RANKED_QUEUE,
                      roles: tuple[str, ...] | None = None) -> DataFrame:
    """Accepted documents with ``keep``: ranked, recent (a missing time passes) and, with ``roles``, in focus.

    Only those to keep carry their payload.
    Stateless, so it runs on a stream; :func:`ingest_batch` states the same
    rules as filters over a static batch.
    """
    info = F.col("info")
    cutoff = as_of_ms - max_age_days * DAY_MS
    keep = (info["queueId"] == queue_id) & F.coalesce(info["gameCreation"] >= cutoff, F.lit(True))
    if roles is not None:
        wanted = [r.upper() for r in roles]
        focus = F.exists("info.participants", lambda p: focus_role(p).isin(*wanted)) if wanted else F.lit(False)
        keep = keep & F.coalesce(focus, F.lit(False))
    return player_level(parsed).select(
        "match_id", "source_path", "landed_at", info["gameCreation"].alias("game_creation"), F.when(keep, F.col("payload")).alias("payload"),
        F.coalesce(keep, F.lit(False)).alias("keep"),
    )


def ingest_fold(key, chunks, state):
    """For one match id: the first copy ever received passes on, later ones drop out.

    Within one batch the earliest landed copy (then the smallest path) is the
    one received first.  State keeps only that copy's landing time and path.
    """
    import pandas as pd

    if state.exists:
        for _ in chunks:
            pass
        return
    best = None
    for chunk in chunks:
        top = chunk.sort_values(["landed_at", "source_path"], kind="mergesort").head(1)
        if best is None or (top["landed_at"].iat[0], top["source_path"].iat[0]) < (best["landed_at"].iat[0], best["source_path"].iat[0]):
            best = top
    state.update((best["landed_at"].iat[0].to_pydatetime(), best["source_path"].iat[0]))
    yield pd.DataFrame({
        "match_id": [key[0]],
        "source_path": [best["source_path"].iat[0]],
        "game_creation": pd.array([best["game_creation"].iat[0]], dtype="Int64"),
        "payload": [best["payload"].iat[0]],
        "keep": [bool(best["keep"].iat[0])],
    })


def ingest_group_fold(key, chunks, state):
    """:func:`ingest_fold` for a group of match ids at once; state is the list of ids received."""
    import pandas as pd

    ids = list(state.get[0]) if state.exists else []
    seen, firsts = set(ids), {}
    for chunk in chunks:
        for row in zip(*[chunk[c] for c in ("landed_at", "source_path", "match_id", "game_creation", "payload", "keep")]):
            match_id = row[2]
            if match_id not in seen and (match_id not in firsts or row[:2] < firsts[match_id][:2]):
                firsts[match_id] = row
    if firsts:
        state.update((ids + list(firsts),))
        _, paths, match_ids, times, payloads, keep = zip(*firsts.values())
        yield pd.DataFrame({"match_id": match_ids, "source_path": paths, "game_creation": times, "payload": payloads, "keep": keep})


def ingest_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, as_of_ms: int,
                  max_age_days: int = 90, roles: tuple[str, ...] | None = None, available_now: bool = True,
                  max_files_per_trigger: int | None = None, processing_time: str | None = None,
                  file_glob: str | None = None, state_partitions: int | None = None,
                  state_groups: int = STATE_GROUPS) -> StreamingQuery:
    """Start the ingestion stream over the Parquet files of ``landing_dir``.

    Accepted documents are shuffled by match id into keyed streaming state,
    which remembers every id received, so a batch touches only the groups of
    its own ids.  Considered ids go to
    ``out_dir/seen`` and kept matches to ``out_dir/matches``; ``file_glob``
    limits which files of the folder belong to the landing table.  Read the
    result with :func:`ingested_matches`.  Restarting with the same
    ``checkpoint_dir`` and ``out_dir`` resumes without duplicates.
    ``state_partitions`` and ``state_groups`` are as in :func:`coverage_stream`.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    parsed = parse_matches(_landing_stream(spark, landing_dir, max_files_per_trigger, file_glob))
    candidates = ingest_candidates(parsed, as_of_ms, max_age_days, roles=roles)
    # Creation times pass as text: in pandas, a missing one would turn its whole column into floats.
    candidates = candidates.withColumns({"game_creation": F.col("game_creation").cast("string"), "group": _group(["match_id"], state_groups)})
    firsts = candidates.groupBy("group").applyInPandasWithState(
        ingest_group_fold, INGEST_ROWS, INGEST_STATE, "append", GroupStateTimeout.NoTimeout
    ).withColumn("game_creation", F.col("game_creation").cast("bigint"))

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if _already_done(session, out_dir, batch_id):
            # Still run the state update, so the state of this batch exists.
            batch.write.format("noop").mode("overwrite").save()
            return
        attempt = uuid.uuid4().hex
        batch.persist()
        try:
            _append(batch.select("match_id"), out_dir, "seen", batch_id, attempt)
            _append(batch.filter("keep").select(*INGESTED_COLUMNS), out_dir, "matches", batch_id, attempt)
        finally:
            batch.unpersist()
        _commit(session, out_dir, batch_id, attempt)

    writer = firsts.writeStream.foreachBatch(process).outputMode("append")
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return _start(spark, writer, state_partitions)


def _start(spark: SparkSession, writer, state_partitions: int | None) -> StreamingQuery:
    """Start ``writer``, with ``state_partitions`` shuffle partitions when given."""
    if state_partitions is None:
        return writer.start()
    # The query takes a copy of the settings when it starts.
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def ingested_matches(spark: SparkSession, out_dir: str) -> DataFrame:
    """Committed matches of an ingestion stream."""
    rows = committed_rows(spark, out_dir, "matches")
    if rows is None:
        return spark.createDataFrame([], "match_id string, source_path string, game_creation bigint, payload string")
    return rows.select(*INGESTED_COLUMNS)


SNAPSHOT_COLUMNS = ("matches", "ranked", "ranked_share", "profiles", "with_10")

# State of a group of keys of the coverage stream.  Match ids keep the path of
# the copy that counts and whether it is ranked; (player, role) pairs keep their
# newest distinct creation times with row counts, at most one history's worth.
COVERAGE_STATE = (
    "k1 array<string>, k2 array<string>, path array<string>, ranked array<boolean>, times array<array<bigint>>, counts array<array<bigint>>"
)
COVERAGE_DELTAS = "d_matches bigint, d_ranked bigint, d_profiles bigint, d_with_10 bigint"


def coverage_updates(parsed: DataFrame, queue_id: int = RANKED_QUEUE) -> DataFrame:
    """The keyed rows that move coverage figures, from parsed documents.

    ``kind = 'm'``: one row per accepted document, keyed by match id, with its
    path and whether its queue is ranked.  ``kind = 'p'``: one row per ranked
    participant with a lane role, keyed by ``(puuid, role)``, with its game
    creation time.  Stateless, so it runs on a stream.
    """
    docs = player_level(parsed).select(
        F.lit("m").alias("kind"),
        F.col("match_id").alias("k1"),
        F.lit("").alias("k2"),
        F.col("source_path").alias("path"),
        (fit_int(F.col("info.queueId")) == queue_id).alias("ranked"),
        F.lit(None).cast("bigint").alias("t"),
    )
    rows = valid_roles_only(ranked_only(player_match(parsed), queue_id)).select(
        F.lit("p").alias("kind"),
        F.col("puuid").alias("k1"),
        F.col("role").alias("k2"),
        F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("boolean").alias("ranked"),
        F.col("game_creation").alias("t"),
    )
    return docs.unionByName(rows)


def _history_games(times: dict[int, int], history_size: int) -> int:
    """Rows within dense recency rank ``history_size``, from per-time counts."""
    return sum(times[t] for t in sorted(times, reverse=True)[:history_size])


def _add_games(times: dict[int, int], new: dict[int, int], history_size: int, min_matches: int, deep: int) -> tuple[dict[int, int], int, int]:
    """The newest times after ``new`` ones came, and the changes to the profiles and to the deep ones."""
    old_games = _history_games(times, history_size)
    merged = dict(times)
    for t, n in new.items():
        merged[t] = merged.get(t, 0) + n
    kept = {t: merged[t] for t in sorted(merged, reverse=True)[:history_size]}
    games, deep = sum(kept.values()), max(deep, min_matches)
    return kept, int(games >= min_matches) - int(old_games >= min_matches), int(games >= deep) - int(old_games >= deep)


def coverage_fold(history_size: int = 10, min_matches: int = 5, deep: int = 10):
    """The state update of the coverage stream for one key.

    For a match id, the copy with the smallest path counts (as in the batch
    archive); a smaller path arriving later can flip the ranked count.  For a
    ``(puuid, role)``, only the newest ``history_size`` distinct creation
    times can ever fall inside the recency window, so older times are dropped
    from state and state stays bounded per key however many games a player
    has.  Emits one row of changes to the four counts when any is non-zero.
    """
    import pandas as pd

    def fold(key, chunks, state):
        kind = key[0]
        if kind == "m":
            path, ranked = None, None
            for chunk in chunks:
                i = chunk["path"].values.argmin()
                if path is None or chunk["path"].iat[i] < path:
                    path, ranked = chunk["path"].iat[i], bool(chunk["ranked"].iat[i])
            if state.exists:
                old_path, old_ranked = state.get[0], state.get[1]
                if path >= old_path:
                    return
                d = (0, int(ranked) - int(old_ranked), 0, 0)
            else:
                d = (1, int(ranked), 0, 0)
            state.update((path, ranked, None, None))
        else:
            times = dict(zip(state.get[2], state.get[3])) if state.exists else {}
            new = Counter(int(t) for chunk in chunks for t in chunk["t"])
            kept, profiles, with_deep = _add_games(times, new, history_size, min_matches, deep)
            state.update((None, None, list(kept), list(kept.values())))
            d = (0, 0, profiles, with_deep)
        if any(d):
            yield pd.DataFrame([d], columns=["d_matches", "d_ranked", "d_profiles", "d_with_10"])

    return fold


def coverage_group_fold(history_size: int = 10, min_matches: int = 5, deep: int = 10):
    """:func:`coverage_fold` for a group of keys of one kind at once; emits the sum of their changes."""
    import pandas as pd

    def matches(chunks, state):
        counted = dict(zip(state.get[0], zip(state.get[2], state.get[3]))) if state.exists else {}
        found = ranked_change = 0
        for chunk in chunks:
            for match_id, path, ranked in zip(chunk["k1"], chunk["path"], chunk["ranked"]):
                old = counted.get(match_id)
                if old is None or path < old[0]:
                    found += old is None
                    ranked_change += bool(ranked) - (old is not None and old[1])
                    counted[match_id] = path, bool(ranked)
        paths, flags = zip(*counted.values())
        state.update((list(counted), None, list(paths), list(flags), None, None))
        return found, ranked_change, 0, 0

    def players(chunks, state):
        histories = {}
        if state.exists:
            k1, k2, _, _, times, counts = state.get
            histories = {key: dict(zip(t, n)) for key, t, n in zip(zip(k1, k2), times, counts)}
        new: dict[tuple[str, str], dict[int, int]] = {}
        for chunk in chunks:
            for (puuid, role, t), n in Counter(zip(chunk["k1"], chunk["k2"], chunk["t"].astype("int64"))).items():
                games = new.setdefault((puuid, role), {})
                games[int(t)] = games.get(int(t), 0) + n
        profiles = with_deep = 0
        for key, games in new.items():
            histories[key], more, more_deep = _add_games(histories.get(key, {}), games, history_size, min_matches, deep)
            profiles, with_deep = profiles + more, with_deep + more_deep
        k1, k2 = zip(*histories)
        state.update((list(k1), list(k2), None, None, [list(h) for h in histories.values()], [list(h.values()) for h in histories.values()]))
        return 0, 0, profiles, with_deep

    def fold(key, chunks, state):
        d = (matches if key[0] == "m" else players)(chunks, state)
        if any(d):
            yield pd.DataFrame([d], columns=["d_matches", "d_ranked", "d_profiles", "d_with_10"])

    return fold


def _last_snapshot(spark: SparkSession, out_dir: str, before: int) -> tuple[int, int, int, int]:
    """Counts of the newest committed snapshot before batch ``before``, zeros if none."""
    snaps = committed_rows(spark, out_dir, "snapshots")
    if snaps is None:
        return 0, 0, 0, 0
    last = snaps.filter(F.col("batch_id") < before).orderBy(F.desc("batch_id")).limit(1).collect()
    if not last:
        return 0, 0, 0, 0
    r = last[0]
    return r["matches"], r["ranked"], r["profiles"], r["with_10"]


def coverage_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                    available_now: bool = True, max_files_per_trigger: int | None = None,
                    processing_time: str | None = "5 minutes", file_glob: str | None = None,
                    state_partitions: int | None = None, state_groups: int = STATE_GROUPS) -> StreamingQuery:
    """Start the coverage stream: after each batch, append one snapshot row.

    Each snapshot holds the coverage figures over everything received so far
    (distinct matches, ranked matches and their share, player profiles and
    those with ten games).  They are kept incrementally: a batch is parsed
    once, its rows are shuffled by match id or ``(puuid, role)`` into keyed
    streaming state, and only the groups of the keys it touches are updated.
    State lives in the checkpoint; for large archives choose the RocksDB state store
    (``spark.sql.streaming.stateStore.providerClass``).

    ``state_partitions`` sets how many partitions hold the state, when the
    checkpoint is new; a restarted stream keeps the number it began with.
    Batch jobs over a large archive want tens of thousands of shuffle
    partitions, but every micro-batch runs one task per state partition, so a
    stream usually wants far fewer.  By default the session's
    ``spark.sql.shuffle.partitions`` applies.

    ``state_groups`` is the number of groups that the keys are dealt over; it
    must stay the same for a checkpoint.  Each group takes one Python call in
    a batch that touches it, which reads and writes all keys of the group.
    Raise it if small batches are to be quick over a very large archive.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    parsed = parse_matches(_landing_stream(spark, landing_dir, max_files_per_trigger, file_glob), keep_payload=False)
    updates = coverage_updates(parsed).withColumn("group", _group(["k1", "k2"], state_groups))
    deltas = updates.groupBy("kind", "group").applyInPandasWithState(
        coverage_group_fold(), COVERAGE_DELTAS, COVERAGE_STATE, "update", GroupStateTimeout.NoTimeout
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Always run the state update, so the state of this batch exists even
        # when its snapshot was committed before a restart.
        sums = batch.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in batch.columns]).collect()[0]
        if _already_done(session, out_dir, batch_id):
            return
        attempt = uuid.uuid4().hex
        m, r, p, w = _last_snapshot(session, out_dir, batch_id)
        m, r, p, w = m + sums["d_matches"], r + sums["d_ranked"], p + sums["d_profiles"], w + sums["d_with_10"]
        share = r / m if m else None
        snap = session.createDataFrame([(m, r, share, p, w)], "matches bigint, ranked bigint, ranked_share double, profiles bigint, with_10 bigint")
        _append(snap, out_dir, "snapshots", batch_id, attempt)
        _commit(session, out_dir, batch_id, attempt)

    writer = deltas.writeStream.foreachBatch(process).outputMode("update")
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return _start(spark, writer, state_partitions)


def coverage_snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    """Committed snapshot rows of a coverage stream, with their batch ids."""
    rows = committed_rows(spark, out_dir, "snapshots")
    if rows is None:
        return spark.createDataFrame([], "batch_id bigint, matches bigint, ranked bigint, ranked_share double, profiles bigint, with_10 bigint")
    return rows.select("batch_id", *SNAPSHOT_COLUMNS)
