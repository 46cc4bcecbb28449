"""The archive keeps one copy per match, and moves only documents that have several."""

from lanecast.operators.archive import distinct_matches


def test_documents_stored_once_are_not_shuffled(spark):
    rows = [("M1", "b", "x"), ("M1", "a", "y"), ("M2", "c", "z"), ("M3", "d", "u"), ("M3", "d", "u")]
    docs = spark.createDataFrame(rows, "match_id string, source_path string, payload string").selectExpr("*", "cast(null as string) AS reject_player")
    kept = distinct_matches(docs)
    assert sorted((r.match_id, r.source_path, r.payload) for r in kept.collect()) == [("M1", "a", "y"), ("M2", "c", "z"), ("M3", "d", "u")]
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "Aggregate" not in plan
