"""Ladder tiers with ties, and option lists as people type them."""

from pyspark.sql import functions as F

from lanecast.functions.scalars import option_set
from lanecast.operators.cohorts import solo_tiers


def test_unknown_tiers_come_last_in_a_tie(spark):
    rows = [("a", 0, "RANKED_SOLO_5x5", tier, day) for tier, day in ((None, 2), ("gold", 2), ("Silver", 2), ("IRON", 1))]
    rows += [("b", 0, "RANKED_SOLO_5x5", None, 3), ("b", 0, "RANKED_SOLO_5x5", "GOLD", 1), ("b", 1, "RANKED_SOLO_5x5", "GOLD", 4), ("c", 0, "CHERRY", "GOLD", 1)]
    entries = spark.createDataFrame(rows, "puuid string, entry_pos int, queue_type string, tier string, day int")
    entries = entries.withColumn("fetched_at", F.make_timestamp(F.lit(2026), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0)))
    assert {r.puuid: r.tier for r in solo_tiers(entries).collect()} == {"a": "GOLD", "b": None, "c": None}


def test_option_lists(spark):
    found = spark.range(1).select(option_set(F.lit(" jungle, Utility,,JUNGLE ")).alias("roles")).first().roles
    assert sorted(found) == ["JUNGLE", "UTILITY"]
