"""The match store and the parse-once tables while files keep landing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lanecast.plans import jobs, store as stores
from lanecast.plans.store import MatchStore
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def files(spark):
    return spark.read.parquet(f"{data_dir('sf0.01')}/match_files.parquet").orderBy("landed_at").limit(60).cache()


def rows(table):
    return sorted(map(str, table.drop("version").collect()))


def test_refresh_in_parts_equals_one_refresh(spark, files, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    whole, parts = MatchStore(spark, f"{folder}/whole", 8), MatchStore(spark, f"{folder}/parts", 8)
    assert parts.version() == 0 and parts.table("player").count() == 0
    whole.refresh(files)
    middle = sorted(r.landed_at for r in files.select("landed_at").collect())[50]
    assert parts.refresh(files.filter(F.col("landed_at") <= middle)) == 1
    before = {name: rows(parts.table(name)) for name in ("copies", "player", "team", "files")}

    # A crash before the version is written leaves the store as it was.
    with monkeypatch.context() as patch:
        patch.setattr(stores, "team_match", lambda documents: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            parts.refresh(files)
    assert before == {name: rows(parts.table(name)) for name in before}

    seen = []
    with monkeypatch.context() as patch:
        patch.setattr(stores, "parse_matches", lambda new, **k: seen.append(new.count()) or jobs.parse_matches(new, **k))
        assert parts.refresh(files) == 2
        # Nothing new: nothing parsed and nothing changed.
        assert parts.refresh(files) == 2
    assert seen == [files.filter(F.col("landed_at") > middle).count()]
    for name in before:
        assert rows(parts.table(name)) == rows(whole.table(name)), name


def test_refresh_leaves_untouched_buckets(spark, files):
    store = MatchStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store", 64)
    store.refresh(files)
    first = store._current()[1]
    one = files.filter("source_path like 'archive/%.json'").limit(1).withColumn("landed_at", F.lit("2027-01-05").cast("timestamp"))
    store.refresh(one)
    second = store._current()[1]
    assert sum(first["player"].get(b) != f for b, f in second["player"].items()) == 1
    again = store.table("copies").filter("version = 2").collect()
    assert len(again) == 1 and again[0].landed_at.year == 2027


def test_only_new_landing_files_are_parsed(spark, files, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = f"{folder}/match_files.parquet"
    files.limit(50).write.parquet(path)
    parsed = []
    whole = jobs.parse_matches
    monkeypatch.setattr(jobs, "parse_matches", lambda new: parsed.append(new.count()) or whole(new))
    before = jobs.player_overview(spark, folder).first()
    assert jobs.raw_overview(spark, folder).count() == 1 and parsed == [50]
    late = files.exceptAll(files.limit(50)).limit(3)
    late.write.mode("append").parquet(path)
    after = jobs.player_overview(spark, folder).first()
    assert parsed == [50, 3] and after.rows > before.rows
    assert after.rows == whole(spark.read.parquet(path)).filter("reject_player is null").select(F.explode("info.participants")).count()
    # A file that is gone can't be taken out of what was parsed, so all are parsed anew.
    os.rename(path, f"{folder}/old")
    files.limit(20).write.parquet(path)
    jobs.player_overview(spark, folder)
    assert parsed == [50, 3, 20]


def test_documents_of_a_refresh_are_not_shuffled(spark, files, monkeypatch):
    plans = []

    def watched(documents):
        plans.append(documents._jdf.queryExecution().executedPlan().toString())
        return jobs.X.player_match(documents)

    monkeypatch.setattr(stores, "player_match", watched)
    store = MatchStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store", 4)
    # The same matches again under other paths: each is stored once, from the smaller path.
    copied = files.unionByName(files.withColumn("source_path", F.regexp_replace("source_path", r"\.json$", "-copy.json")))
    store.refresh(copied)
    assert plans and "hashpartitioning(match_id" not in plans[0] and "SortMergeJoin" not in plans[0]
    alone = MatchStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store", 4)
    alone.refresh(files)
    assert rows(store.table("player")) == rows(alone.table("player")) and store.table("player").count() > 0
