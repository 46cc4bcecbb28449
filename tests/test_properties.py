"""Properties over generated match documents (all made up for the tests)."""

import datetime as dt
import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lanecast.operators import extract as X
from lanecast.operators import lobby as L
from lanecast.sources.matches import parse_matches

ROLES = ("TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY", "", "top", "Invalid")
COUNTER = st.one_of(st.integers(0, 40), st.just("7"), st.just(7.5), st.none(), st.just(3_000_000_000))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@st.composite
def participant(draw, team_ids):
    p = {
        "puuid": draw(st.sampled_from(["a", "b", "c", "d", "e", "f", "", "g"])),
        "championId": draw(st.integers(1, 30)),
        "teamPosition": draw(st.sampled_from(ROLES)),
        "win": draw(st.booleans()),
    }
    if draw(st.integers(0, 9)):
        p["teamId"] = draw(st.sampled_from(team_ids))
    for key in ("kills", "deaths", "assists", "goldEarned", "totalMinionsKilled", "neutralMinionsKilled",
                "totalDamageDealtToChampions", "visionScore"):
        value = draw(COUNTER)
        if value is not None or draw(st.booleans()):
            p[key] = value
    return p


@st.composite
def match(draw, n):
    team_ids = draw(st.sampled_from([(100, 200), (100, 300), (100, 200, 100)]))
    players = draw(st.lists(participant(list(team_ids) + [7]), min_size=0, max_size=12))
    teams = [{"teamId": t, "win": draw(st.booleans())} for t in dict.fromkeys(team_ids)]
    return {
        "metadata": {"matchId": f"M{n}", "participants": [p["puuid"] for p in players]},
        "info": {"gameCreation": 1_790_000_000_000 + n, "gameDuration": draw(st.sampled_from([0, 600, 1800])),
                 "queueId": 420, "participants": players, "teams": teams},
    }


def _land(spark, docs):
    rows = [(f"a/M{i}.json", dt.datetime(2026, 12, 1), json.dumps(d)) for i, d in enumerate(docs)]
    return parse_matches(spark.createDataFrame(rows, "source_path string, landed_at timestamp, payload string"))


@SETTINGS
@given(st.lists(st.integers(0, 10**6), min_size=1, max_size=6).flatmap(
    lambda ids: st.tuples(*[match(i) for i in range(len(ids))])))
def test_team_totals_are_sums_of_member_rows(spark, docs):
    m = _land(spark, docs).cache()
    players = X.player_match(m).collect()
    for team in X.team_match(m).collect():
        members = [p for p in players if p["match_id"] == team["match_id"] and p["team_id"] == team["team_id"]]
        assert team["team_kills"] == sum(p["kills"] for p in members)
        assert team["team_gold_earned"] == sum(p["gold_earned"] for p in members)
        assert team["team_cs_total"] == sum(p["total_cs"] for p in members)
        assert team["team_vision_score"] == sum(p["vision_score"] for p in members)


@SETTINGS
@given(st.lists(st.integers(0, 10**6), min_size=1, max_size=6).flatmap(
    lambda ids: st.tuples(*[match(i) for i in range(len(ids))])))
def test_lobby_rows_mirror_each_other(spark, docs):
    m = _land(spark, docs).cache()
    lobby = L.lobby_outcome(X.player_match(m, with_position=True), X.team_match(m)).collect()
    rows = {(r["match_id"], r["team_id"]): r for r in lobby}
    for (match_id, team_id), r in rows.items():
        enemy = rows.get((match_id, 200 if team_id == 100 else 100))
        if enemy is None or (200 if enemy["team_id"] == 100 else 100) != team_id:
            continue
        for role in ("top", "jungle", "middle", "bottom", "utility"):
            assert r[f"enemy_{role}_puuid"] == enemy[f"ally_{role}_puuid"]
            assert r[f"enemy_{role}_champion_id"] == enemy[f"ally_{role}_champion_id"]


@SETTINGS
@given(st.lists(st.integers(0, 10**6), min_size=1, max_size=6).flatmap(
    lambda ids: st.tuples(*[match(i) for i in range(len(ids))])))
def test_results_do_not_depend_on_partitioning(spark, docs):
    rows = [(f"a/M{i}.json", dt.datetime(2026, 12, 1), json.dumps(d)) for i, d in enumerate(docs)]
    files = spark.createDataFrame(rows, "source_path string, landed_at timestamp, payload string")
    one = Counter(tuple(r) for r in X.team_match(parse_matches(files.coalesce(1))).collect())
    many = Counter(tuple(r) for r in X.team_match(parse_matches(files.repartition(5))).collect())
    assert one == many
