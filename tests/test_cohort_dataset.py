"""Tables built from a sampled cohort, and stored profiles that grow with the files."""

import tempfile

from pyspark.sql import functions as F

from lanecast.plans import jobs
from lanecast.plans.store import ProfileStore
from tests.conftest import data_dir


def test_cohort_tables_equal_jobs_over_its_files_alone(spark):
    folder = data_dir("sf0.001")
    report = {r.table_name: r for r in jobs.cohort_dataset(spark, folder).collect()}
    cohort = jobs.snowball_explore(spark, folder).select("match_id")
    paths = jobs.archive_matches(spark, folder).join(cohort, "match_id", "left_semi").select("source_path")
    alone = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{folder}/match_files.parquet").join(paths, "source_path", "left_semi").write.parquet(f"{alone}/match_files.parquet")
    for name, row in report.items():
        table = getattr(jobs, name)(spark, alone)
        rows = table.collect()
        assert (row.rows, row.complete_rows) == (len(rows), sum(all(v is not None for v in r) for r in rows)), name
        assert row.matches == (len({r.match_id for r in rows}) if "match_id" in table.columns else None), name
    assert len(report) == 5 and 0 < report["extract_player_match"].matches <= cohort.count()


def test_stored_profiles_stay_without_new_files(spark):
    files = spark.read.parquet(f"{data_dir('sf0.001')}/circuit_files.parquet")
    store = ProfileStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/profiles", buckets=4)
    assert store.profiles().count() == 0
    first = store.refresh(files.where("landed_at < '2026-10-01'"))
    last = store.refresh(files)
    before = store.profiles(since=first).orderBy("puuid", "role").collect()
    assert last == first + 1 and store.refresh(files) == last
    assert store.profiles(since=first).orderBy("puuid", "role").collect() == before
    # No more than ten times are kept, whatever came before them.
    assert store.table("form").groupBy("puuid", "role").agg(F.count_distinct("game_creation").alias("n")).agg(F.max("n")).first()[0] <= 10
