"""Streaming ingestion and coverage: several batches, restarts, replayed batches."""

import os
import shutil
import tempfile
import time

import duckdb
import pyarrow.parquet as pq
import pytest

from lanecast.plans.expected_sql import expected_sql
from lanecast.session import ROCKSDB_STATE_STORE
from lanecast.streaming import ingest as ST
from tests.conftest import data_dir

AS_OF_MS = 1_798_761_600_000


def _landing_parts(folder: str, parts: int) -> list[str]:
    """The landing table split by arrival time into ``parts`` Parquet files, oldest first."""
    table = pq.read_table(f"{folder}/match_files.parquet").sort_by("landed_at")
    out = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{out}/part-{i}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _expected(name: str, folder: str):
    con = duckdb.connect()
    for t in ("match_files", "seed_lines", "handle_lines", "accounts", "league_entries"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(expected_sql(name)).fetchall()


def _arrive(path: str, landing: str) -> None:
    """One file lands in the folder (file streams pick files up oldest first)."""
    time.sleep(0.05)
    shutil.copy(path, landing)


def _run_ingest(spark, landing: str, out: str, checkpoint: str) -> None:
    query = ST.ingest_stream(spark, landing, out, checkpoint, AS_OF_MS, max_files_per_trigger=1)
    query.awaitTermination()


def test_ingest_over_batches_with_restart(spark):
    folder = data_dir("sf0.01")
    paths = _landing_parts(folder, 3)
    landing = tempfile.mkdtemp(prefix="arrivals-", dir="/tmp")
    scratch = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    out, checkpoint = f"{scratch}/out", f"{scratch}/checkpoint"

    # First run sees the first arrival file only.
    _arrive(paths[0], landing)
    _run_ingest(spark, landing, out, checkpoint)
    first = ST.committed_rows(spark, out, "seen").count()

    # A crashed attempt of a later batch leaves rows without a commit row.
    later = spark.read.parquet(paths[2]).limit(3)
    ST._append(later.selectExpr("source_path AS match_id", "source_path", "0L AS game_creation", "payload"),
               out, "matches", 99, "crashed-attempt")

    # The remaining files arrive; the restarted stream resumes from its checkpoint.
    _arrive(paths[1], landing)
    _arrive(paths[2], landing)
    _run_ingest(spark, landing, out, checkpoint)

    got = sorted(tuple(r) for r in ST.ingested_matches(spark, out).collect())
    want = sorted(_expected("ingest_stream", folder))
    assert first > 0
    assert len({r[0] for r in got}) == len(got)
    assert got == want


def test_coverage_final_snapshot_equals_batch_reports(spark):
    folder = data_dir("sf0.01")
    paths = _landing_parts(folder, 2)
    landing = tempfile.mkdtemp(prefix="arrivals-", dir="/tmp")
    for path in paths:
        _arrive(path, landing)
    scratch = tempfile.mkdtemp(prefix="coverage-", dir="/tmp")
    query = ST.coverage_stream(spark, landing, f"{scratch}/out", f"{scratch}/checkpoint", max_files_per_trigger=1)
    query.awaitTermination()
    snaps = ST.coverage_snapshots(spark, f"{scratch}/out").orderBy("batch_id").collect()
    assert len(snaps) == 2
    final = tuple(snaps[-1])[1:]
    want = _expected("coverage_stream", folder)[0]
    assert final[:2] == want[:2] and abs(final[2] - want[2]) < 1e-12 and final[3:] == want[3:]


@pytest.mark.parametrize("store, state_partitions", [(None, None), (ROCKSDB_STATE_STORE, 3)])
def test_coverage_snapshots_follow_arrivals_across_a_restart(spark, store, state_partitions):
    # Files arrive largest path first, so a later copy of a match can take the
    # place of the one counted before; a restart falls between the arrivals.
    table = pq.read_table(f"{data_dir('odd')}/match_files.parquet").sort_by([("source_path", "descending")])
    parts_dir = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    size = -(-table.num_rows // 4)
    paths = []
    for i in range(4):
        path = f"{parts_dir}/part-{i}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    landing = tempfile.mkdtemp(prefix="arrivals-", dir="/tmp")
    scratch = tempfile.mkdtemp(prefix="coverage-", dir="/tmp")
    out, checkpoint = f"{scratch}/out", f"{scratch}/checkpoint"

    key = "spark.sql.streaming.stateStore.providerClass"
    if store:
        spark.conf.set(key, store)
    try:
        for path in paths[:2]:
            _arrive(path, landing)
        ST.coverage_stream(spark, landing, out, checkpoint, max_files_per_trigger=1,
                           state_partitions=state_partitions).awaitTermination()
        for path in paths[2:]:
            _arrive(path, landing)
        ST.coverage_stream(spark, landing, out, checkpoint, max_files_per_trigger=1,
                           state_partitions=state_partitions).awaitTermination()
    finally:
        if store:
            spark.conf.unset(key)

    snaps = [tuple(r)[1:] for r in ST.coverage_snapshots(spark, out).orderBy("batch_id").collect()]
    assert len(snaps) == 4
    if state_partitions:
        assert len([d for d in os.listdir(f"{checkpoint}/state/0") if d.isdigit()]) == state_partitions
    con = duckdb.connect()
    for i, got in enumerate(snaps):
        files = ", ".join(f"'{p}'" for p in paths[: i + 1])
        con.execute(f"CREATE OR REPLACE VIEW match_files AS SELECT * FROM read_parquet([{files}])")
        want = con.sql(expected_sql("coverage_stream")).fetchall()[0]
        assert got[:2] == want[:2] and got[3:] == want[3:]
        assert (got[2] is None) == (want[2] is None) and (got[2] is None or abs(got[2] - want[2]) < 1e-12)


def _state_rows(query) -> int:
    query.awaitTermination()
    return max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress)


def test_coverage_keeps_its_state_in_few_groups(spark):
    folder = data_dir("sf0.01")
    scratch = tempfile.mkdtemp(prefix="groups-", dir="/tmp")
    out = f"{scratch}/out"
    # Matches and players are kept apart.
    assert _state_rows(ST.coverage_stream(spark, folder, out, f"{scratch}/state", file_glob="match_files.parquet", state_groups=3)) == 6
    got, want = tuple(ST.coverage_snapshots(spark, out).first())[1:], _expected("coverage_stream", folder)[0]
    assert got[:2] == want[:2] and got[3:] == want[3:]


def test_ingestion_keeps_its_state_in_few_groups(spark):
    folder = data_dir("sf0.01")
    scratch = tempfile.mkdtemp(prefix="groups-", dir="/tmp")
    out = f"{scratch}/out"
    assert _state_rows(ST.ingest_stream(spark, folder, out, f"{scratch}/state", AS_OF_MS, file_glob="match_files.parquet", state_groups=3)) == 3
    assert sorted(tuple(r) for r in ST.ingested_matches(spark, out).collect()) == sorted(_expected("ingest_stream", folder))


class _State:
    """Stand-in for Spark's group state in direct tests of the fold."""

    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def _fold_rows(fold, key, state, frame):
    out = list(fold(key, iter([frame]), state))
    return tuple(out[0].iloc[0]) if out else (0, 0, 0, 0)


def test_coverage_fold_counts_the_smallest_path_and_bounds_history():
    import pandas as pd

    fold = ST.coverage_fold(history_size=3, min_matches=2, deep=3)
    match = _State()
    assert _fold_rows(fold, ("m", "M1", ""), match, pd.DataFrame({"path": ["b", "c"], "ranked": [False, True]})) == (1, 0, 0, 0)
    # A smaller path arriving later replaces the counted copy and its queue.
    assert _fold_rows(fold, ("m", "M1", ""), match, pd.DataFrame({"path": ["a"], "ranked": [True]})) == (0, 1, 0, 0)
    assert _fold_rows(fold, ("m", "M1", ""), match, pd.DataFrame({"path": ["z"], "ranked": [False]})) == (0, 0, 0, 0)

    player = _State()
    assert _fold_rows(fold, ("p", "P", "TOP"), player, pd.DataFrame({"t": [5]})) == (0, 0, 0, 0)
    assert _fold_rows(fold, ("p", "P", "TOP"), player, pd.DataFrame({"t": [5]})) == (0, 0, 1, 0)
    # Tied times share a rank: times 9, 8 and 5 (twice) make four games in three ranks.
    assert _fold_rows(fold, ("p", "P", "TOP"), player, pd.DataFrame({"t": [9, 8]})) == (0, 0, 0, 1)
    # A newer time pushes the tied pair out of the window: 10, 9, 8 is three games.
    assert _fold_rows(fold, ("p", "P", "TOP"), player, pd.DataFrame({"t": [10, 1]})) == (0, 0, 0, 0)
    assert list(player.value[2]) == [10, 9, 8]


def test_ingest_fold_passes_the_first_copy_once():
    import pandas as pd

    def copies(rows):
        return pd.DataFrame(rows, columns=["landed_at", "source_path", "game_creation", "payload", "keep"])

    t1, t2 = pd.Timestamp("2026-01-02"), pd.Timestamp("2026-01-01")
    state = _State()
    out = list(ST.ingest_fold(("M1",), iter([copies([(t1, "a", 5, "x", True), (t2, "c", 5, "y", False), (t2, "b", 5, "z", True)])]), state))
    assert len(out) == 1
    assert out[0].iloc[0][["source_path", "payload", "keep"]].tolist() == ["b", "z", True]
    # A copy arriving in a later batch, even an earlier landed one, is dropped.
    assert list(ST.ingest_fold(("M1",), iter([copies([(t2, "a", 5, "w", True)])]), state)) == []


def test_stream_keep_rule_matches_the_batch_filters(spark):
    from lanecast.sources.matches import parse_matches

    batch = spark.read.parquet(f"{data_dir('odd')}/match_files.parquet")
    parsed = parse_matches(batch)
    for roles in (None, ("utility", "Jungle"), ()):
        _, kept = ST.ingest_batch(batch, None, AS_OF_MS, roles=roles)
        want = sorted((r["match_id"], r["source_path"]) for r in kept.collect())
        cand = ST.ingest_candidates(parsed, AS_OF_MS, roles=roles).toPandas()
        firsts = cand.sort_values(["landed_at", "source_path"]).groupby("match_id").head(1)
        got = sorted(zip(firsts.loc[firsts["keep"], "match_id"], firsts.loc[firsts["keep"], "source_path"]))
        assert got == want
        if roles == ():
            assert not want
        else:
            assert want


def _profile_flags(times, history_size, min_matches, deep):
    """Brute force: rows within dense rank ``history_size``, newest first, and the two thresholds."""
    newest = sorted(set(times), reverse=True)[:history_size]
    games = sum(1 for t in times if t in newest)
    return int(games >= min_matches), int(games >= max(deep, min_matches))


def test_coverage_fold_history_equals_a_full_recount():
    import pandas as pd
    from hypothesis import given, settings
    from hypothesis import strategies as st

    batches_of_times = st.lists(st.lists(st.integers(0, 30), max_size=12), min_size=1, max_size=6)

    @settings(max_examples=200, deadline=None)
    @given(batches_of_times, st.integers(1, 6), st.integers(1, 8), st.integers(1, 12))
    def check(batches, history_size, min_matches, deep):
        fold = ST.coverage_fold(history_size=history_size, min_matches=min_matches, deep=deep)
        state = _State()
        seen: list[int] = []
        profiles = with_deep = 0
        for batch in batches:
            if not batch:
                continue
            out = _fold_rows(fold, ("p", "P", "MIDDLE"), state, pd.DataFrame({"t": batch}))
            profiles, with_deep = profiles + out[2], with_deep + out[3]
            seen += batch
            assert (profiles, with_deep) == _profile_flags(seen, history_size, min_matches, deep)
            assert len(state.value[2]) <= history_size

    check()
