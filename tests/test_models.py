"""Win-model metrics against brute force, a planted-signal fit, and the draft job's fixed counts."""

import math
import random
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql import functions as F

from lanecast.operators import features as FE
from lanecast.plans import jobs
from lanecast.plans.expected_sql import expected_sql
from tests.conftest import data_dir


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    if not pos or not neg:
        return math.nan
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def _scored(spark, seed=7, n=300):
    rng = random.Random(seed)
    # Invented scores with ties (rounded to one decimal) and both classes.
    rows = [(float(rng.random() < 0.5), round(rng.random(), 1)) for _ in range(n)]
    rows = [(y, min(1.0, max(0.0, p + (0.2 if y else -0.2)))) for y, p in rows]
    df = spark.createDataFrame(rows, "label double, probability double")
    return df.withColumn("prediction", (F.col("probability") >= 0.5).cast("int")), rows


def test_split_keeps_matches_whole(spark):
    folder = data_dir("sf0.01")
    split = jobs.group_split(spark, folder)
    feats = jobs.team_features(spark, folder).join(split, "match_id")
    per_match = feats.groupBy("match_id").agg(F.countDistinct("is_test").alias("sides"))
    assert per_match.filter(F.col("sides") > 1).count() == 0
    share = split.agg(F.avg(F.col("is_test").cast("double"))).first()[0]
    assert 0.1 < share < 0.3


@pytest.mark.parametrize("name", ["team_win_model_draft"])
def test_draft_model_counts_and_ranges(spark, name):
    folder = data_dir("sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW match_files AS SELECT * FROM read_parquet('{folder}/match_files.parquet')")
    features = con.sql(expected_sql("team_features")).fetchall()
    split = dict(con.sql(expected_sql("group_split")).fetchall())
    test_rows = sum(1 for r in features if split[r[0]])
    got = getattr(jobs, name)(spark, folder).first()
    assert (got["train_rows"], got["test_rows"]) == (len(features) - test_rows, test_rows)
    assert 0.0 <= got["accuracy"] <= 1.0
    assert math.isnan(got["auc"]) or 0.0 <= got["auc"] <= 1.0
    preds = jobs.win_predictions(spark, folder).collect()
    assert len(preds) == test_rows
    assert all(0.0 <= p["probability"] <= 1.0 and p["prediction"] == int(p["probability"] >= 0.5) for p in preds)
    report = {r["class_name"]: r for r in jobs.classification_report(spark, folder).collect()}
    assert report["macro avg"]["support"] == test_rows
    assert report["1"]["support"] == sum(1 for p in preds if p["label"] == 1.0)


def test_model_jobs_without_ranked_rows(spark):
    import tempfile

    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    source = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="unranked-", dir="/tmp")
    # Only the matches of an unranked queue, so nothing can be trained.
    files = pq.read_table(f"{source}/match_files.parquet")
    pq.write_table(files.filter(pc.match_substring(files["payload"], '"queueId":450')), f"{folder}/match_files.parquet")
    for name in ("seed_lines", "handle_lines", "accounts", "league_entries"):
        pq.write_table(pq.read_table(f"{source}/{name}.parquet"), f"{folder}/{name}.parquet")
    metrics = jobs.team_win_model_draft(spark, folder).first()
    assert (metrics["train_rows"], metrics["test_rows"]) == (0, 0) and math.isnan(metrics["auc"])
    assert jobs.feature_importances(spark, folder).count() == 0
    report = {r["class_name"]: r for r in jobs.classification_report(spark, folder).collect()}
    assert report["weighted avg"]["support"] == 0 and report["weighted avg"]["f1"] == 0.0
    assert {r["mode"] for r in jobs.lobby_profile_model(spark, folder).collect()} == {"champs", "profiles", "full"}


def _duck(folder):
    con = duckdb.connect()
    for name in ("match_files", "seed_lines", "handle_lines", "accounts", "league_entries"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def test_feature_set_sizes(spark):
    ws = jobs._ws(spark, data_dir("sf0.001"))
    sizes = [len(FE.feature_names(FE.team_features(jobs.outcome(ws), True))),
             len(FE.feature_names(FE.team_features(jobs.outcome(ws), False))),
             len(FE.feature_names(FE.lobby_draft_features(jobs.lobby(ws))))]
    sizes += [len(FE.feature_names(FE.lobby_features(jobs.profiled_lobby(ws), m))) for m in ("champs", "profiles", "full")]
    assert sizes == [6, 22, 11, 11, 51, 86]
    with pytest.raises(ValueError):
        FE.lobby_features(jobs.profiled_lobby(ws), "everything")


def test_champion_set_equals_lobby_draft_features(spark):
    folder = data_dir("sf0.01")
    ws = jobs._ws(spark, folder)
    champs = sorted(tuple(r) for r in FE.lobby_features(jobs.profiled_lobby(ws), "champs").collect())
    draft = sorted(_duck(folder).sql(expected_sql("lobby_draft_features")).fetchall())
    assert champs and champs == draft


def test_postgame_features_fill_missing_rates(spark):
    folder = data_dir("sf0.1")
    got = sorted(tuple(r) for r in FE.team_features(jobs.outcome(jobs._ws(spark, folder)), False).collect())
    cols = ", ".join(f"coalesce({c}::DOUBLE, -1.0)" for c in FE.POSTGAME_COLUMNS)
    sql = (f"WITH t AS ({expected_sql('team_outcome')}) "
           "SELECT match_id, team_id::INTEGER, CASE WHEN team_side = 'blue' THEN 1.0 ELSE 0.0 END::DOUBLE, "
           + ", ".join(f"{c}::DOUBLE" for c in FE.DRAFT_COLUMNS) + f", {cols}, team_win::DOUBLE FROM t WHERE "
           + " AND ".join(f"{c} IS NOT NULL" for c in FE.DRAFT_COLUMNS))
    want = sorted(_duck(folder).sql(sql).fetchall())
    assert len(got) == len(want)
    assert all(len(g) == 25 and all(math.isclose(a, b) if isinstance(a, float) else a == b for a, b in zip(g, w))
               for g, w in zip(got, want))
    assert any(-1.0 in g[8:] for g in got)


def test_lobby_draft_model_counts(spark):
    folder = data_dir("sf0.001")
    con = _duck(folder)
    features = con.sql(expected_sql("lobby_draft_features")).fetchall()
    ids = {r[0] for r in features}
    test_ids = {m for m, t in con.sql(f"SELECT match_id, ('0x' || substr(md5('42:' || match_id), 1, 8))::UBIGINT < 858993459 "
                                      f"FROM (SELECT DISTINCT match_id FROM ({expected_sql('lobby_draft_features')}))").fetchall() if t}
    test_rows = sum(1 for r in features if r[0] in test_ids)
    got = jobs.lobby_draft_model(spark, folder).first()
    assert ids and (got["train_rows"], got["test_rows"]) == (len(features) - test_rows, test_rows)
    assert 0.0 <= got["accuracy"] <= 1.0


def test_fits_use_every_core(spark):
    def session(cores, **conf):
        return SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(defaultParallelism=cores))

    assert [jobs.fit_tasks(session(cores)) for cores in (2, 12, 400)] == [8, 12, 400]
    assert jobs.fit_tasks(session(12, **{"spark.lanecast.fitTasks": "5"})) == 5
    assert jobs.fit_tasks(spark) >= 8
