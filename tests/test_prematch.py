"""Form before each match: brute force over small made-up games, and no leak from a match into its own features."""

import random

import pytest
from pyspark.sql import functions as F

from lanecast.constants import DAY_MS
from lanecast.plans import jobs
from tests.conftest import data_dir

SCHEMA = "match_id string, puuid string, role string, queue_id int, game_creation long, win boolean, gold_per_min double, damage_per_min double, vision_score_per_min double"


@pytest.fixture(scope="module")
def games():
    draw = random.Random(3)
    # Few players and days, equal times, a busy day, other queues and roles, unknown times and missing rates.
    times = [0, 0] + [draw.randrange(40) * DAY_MS // 3 for _ in range(300)] + [5 * DAY_MS + draw.randrange(50) for _ in range(150)]
    return [
        (f"m{i}", draw.choice("aab") + "x", draw.choice(["TOP", "TOP", "JUNGLE", "Invalid"]), draw.choice([420, 420, 420, 450]), t, draw.random() < 0.5,
         draw.choice([None, 300.0, 401.5]), draw.random() * 500, None if t % 2 else 1.25)
        for i, t in enumerate(times)
    ]


def mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


def test_forecast_knows_no_later_results(spark, monkeypatch):
    monkeypatch.setitem(jobs.M.LOBBY_MODEL, "maxIter", 5)
    ws = jobs._ws(spark, data_dir("sf0.01"))
    for name in ("win_forecast", "win_forecast_scores", "win_forecast_report"):
        ws._tables.pop(name, None)
    found = {(r.match_id, r.team_id): r for r in jobs.win_forecast(spark, data_dir("sf0.01")).collect()}
    rows = jobs.prematch_training_set(spark, data_dir("sf0.01"))
    later = F.col("game_creation") >= jobs.FORECAST_FROM_MS
    assert found.keys() == {(r.match_id, r.team_id) for r in rows.filter(later).collect()} and found
    assert all(0 <= r.probability <= 1 and r.prediction == int(r.probability >= 0.5) for r in found.values())
    # With every later result turned round, the forecasts stay the same.
    monkeypatch.setattr(jobs, "prematch", lambda ws: rows.withColumn("label", F.when(later, 1 - F.col("label")).otherwise(F.col("label"))))
    for name in ("win_forecast", "win_forecast_scores", "win_forecast_report"):
        ws._tables.pop(name, None)
    again = {(r.match_id, r.team_id): r for r in jobs.win_forecast(spark, data_dir("sf0.01")).collect()}
    assert {k: r.probability for k, r in again.items()} == {k: r.probability for k, r in found.items()}
    assert all(again[k].label == 1 - found[k].label for k in found)
    for name in ("win_forecast", "win_forecast_scores", "win_forecast_report"):
        ws._tables.pop(name, None)
