"""Hand-built match documents, each a clean ranked match with one thing changed.

All documents, players and ids here are made up for the tests.
"""

import copy
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lanecast.operators import cohorts as C
from lanecast.operators import extract as X
from lanecast.operators import lobby as L
from lanecast.operators import quality as Q
from lanecast.sources import matches as documents
from lanecast.sources.matches import parse_matches, rejects

ROLES = ("TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY")
CREATED = 1_790_000_000_000
LANDED = dt.datetime(2026, 12, 1)


def clean_match(match_id="NA1_1", created=CREATED, duration=1800, blue_win=True, prefix="p"):
    """Ten players, 1,800 s, blue wins; every blue player earns 12,000 gold."""
    players = []
    for tid in (100, 200):
        for i, role in enumerate(ROLES):
            players.append({
                "puuid": f"{prefix}{tid}{i}", "championId": tid + i, "championName": f"Champ{tid + i}",
                "teamId": tid, "teamPosition": role, "individualPosition": role, "win": (tid == 100) == blue_win,
                "kills": 3, "deaths": 2, "assists": 5, "champLevel": 15, "goldEarned": 12000 if tid == 100 else 9000,
                "goldSpent": 8000, "totalMinionsKilled": 150, "neutralMinionsKilled": 10,
                "totalDamageDealtToChampions": 15000, "damageDealtToObjectives": 2000, "damageDealtToTurrets": 1000,
                "turretTakedowns": 1, "inhibitorTakedowns": 0, "visionScore": 20, "wardsPlaced": 8, "wardsKilled": 2,
                "visionWardsBoughtInGame": 1,
                "challenges": {"damagePerMinute": 500.0, "goldPerMinute": 400.5, "teamDamagePercentage": 0.2,
                               "killParticipation": 0.5, "kda": 4.0, "visionScorePerMinute": 0.7,
                               "laneMinionsFirst10Minutes": 60, "jungleCsBefore10Minutes": 0},
            })
    teams = [
        {"teamId": tid, "win": (tid == 100) == blue_win, "bans": [],
         "objectives": {"baron": {"first": tid == 100, "kills": 1 if tid == 100 else 0},
                        "champion": {"first": tid == 100, "kills": 15},
                        "dragon": {"first": tid == 200, "kills": 2},
                        "inhibitor": {"first": tid == 100, "kills": 1},
                        "riftHerald": {"first": tid == 100, "kills": 1},
                        "tower": {"first": tid == 100, "kills": 7, "plates": 3}}}
        for tid in (100, 200)
    ]
    return {
        "metadata": {"dataVersion": "2", "matchId": match_id, "participants": [p["puuid"] for p in players]},
        "info": {"gameCreation": created, "gameDuration": duration, "gameEndTimestamp": created + duration * 1000,
                 "gameId": 1, "gameMode": "CLASSIC", "gameVersion": "26.12.1", "mapId": 11, "platformId": "NA1",
                 "queueId": 420, "participants": players, "teams": teams},
    }


def land(spark, docs):
    """A landing DataFrame from ``(path, document or text)`` pairs."""
    rows = [(path, LANDED, doc if isinstance(doc, str) else json.dumps(doc)) for path, doc in docs]
    return parse_matches(spark.createDataFrame(rows, "source_path string, landed_at timestamp, payload string"))


def changed(change, **kwargs):
    doc = copy.deepcopy(clean_match(**kwargs))
    change(doc)
    return doc


def test_clean_match(spark):
    m = land(spark, [("archive/NA1/2026-09/NA1_1.json", clean_match())])
    players = X.player_match(m, with_position=True)
    teams = X.team_match(m)
    assert players.count() == 10 and teams.count() == 2
    blue = teams.filter("team_id = 100").first()
    assert blue["team_gold_per_min"] == 2000.0 and blue["team_gold_earned"] == 60000 and blue["team_win"] == 1
    assert blue["top_champion_id"] == 100 and blue["team_plates"] == 3 and blue["first_blood"] is True
    lobby = L.lobby_outcome(players, teams).collect()
    assert len(lobby) == 2
    row = next(r for r in lobby if r["team_id"] == 100)
    assert row["ally_top_puuid"] == "p1000" and row["enemy_top_puuid"] == "p2000"


def test_broken_files_are_rejected_with_reasons(spark):
    text = json.dumps(clean_match())
    m = land(spark, [
        ("a/truncated.json", text[:500]),
        ("a/empty.json", "  \n"),
        ("a/array.json", "[" + text + "]"),
        ("a/trailing.json", text + " extra"),
        ("a/bom.json", "﻿" + text),
        ("a/no_meta.json", json.dumps({"info": clean_match()["info"]})),
        ("a/no_parts.json", changed(lambda d: d["info"].pop("participants"))),
        ("a/half.json.part", text),
    ])
    got = dict(rejects(m).collect())
    assert got == {
        "a/truncated.json": "not_json", "a/empty.json": "empty", "a/array.json": "not_object",
        "a/trailing.json": "not_json", "a/bom.json": "not_json", "a/no_meta.json": "no_metadata",
        "a/no_parts.json": "no_participants",
    }
    assert X.player_match(m).count() == 0


def test_match_id_falls_back_to_file_name(spark):
    m = land(spark, [("a/X_9.json", changed(lambda d: d["metadata"].pop("matchId")))])
    assert {r["match_id"] for r in X.player_match(m).collect()} == {"X_9"}


def test_missing_teams_and_team_without_id(spark):
    m = land(spark, [("a/NA1_1.json", changed(lambda d: d["info"].pop("teams")))])
    assert X.player_match(m).count() == 10 and X.team_match(m).count() == 0
    m = land(spark, [("a/NA1_2.json", changed(lambda d: d["info"]["teams"][1].pop("teamId"), match_id="NA1_2"))])
    assert [r["team_id"] for r in X.team_match(m).collect()] == [100]


def test_red_team_without_participants(spark):
    def drop_red(d):
        d["info"]["participants"] = d["info"]["participants"][:5]

    m = land(spark, [("a/NA1_1.json", changed(drop_red))])
    red = X.team_match(m).filter("team_id = 200").first()
    assert red["team_kills"] == 0 and red["team_gold_earned"] == 0 and red["top_champion_id"] is None
    lobby = L.lobby_outcome(X.player_match(m, with_position=True), X.team_match(m)).collect()
    assert len(lobby) == 1 and lobby[0]["team_id"] == 100 and lobby[0]["enemy_top_puuid"] is None


def test_team_300_is_red_and_faces_team_100(spark):
    def to_300(d):
        d["info"]["teams"][1]["teamId"] = 300
        for p in d["info"]["participants"][5:]:
            p["teamId"] = 300

    m = land(spark, [("a/NA1_1.json", changed(to_300))])
    teams = {r["team_id"]: r for r in X.team_match(m).collect()}
    assert teams[300]["team_side"] == "red" and teams[300]["team_kills"] == 15
    lobby = {r["team_id"]: r for r in L.lobby_outcome(X.player_match(m, with_position=True), X.team_match(m)).collect()}
    assert lobby[300]["enemy_top_puuid"] == "p1000"


@pytest.mark.parametrize("value", ["7", 7.5, None, 3000000000])
def test_bad_counters_default_to_zero(spark, value):
    def bad(d):
        d["info"]["participants"][0]["kills"] = value

    m = land(spark, [("a/NA1_1.json", changed(bad))])
    row = X.player_match(m).filter("puuid = 'p1000'").first()
    assert row["kills"] == 0
    log = X.player_match_log(m, "p1000").first()
    assert log["kills"] == (3000000000 if value == 3000000000 else 0)


def test_missing_challenges_and_objectives(spark):
    def strip(d):
        d["info"]["participants"][0].pop("challenges")
        d["info"]["teams"][0].pop("objectives")

    m = land(spark, [("a/NA1_1.json", changed(strip))])
    row = X.player_match(m).filter("puuid = 'p1000'").first()
    assert all(row[c] is None for c in X.PLAYER_COLUMNS[-8:])
    blue = X.team_match(m).filter("team_id = 100").first()
    assert blue["team_towers_destroyed"] == 0 and blue["team_plates"] is None and blue["first_tower"] is None


def test_zero_duration_gives_null_rates(spark):
    m = land(spark, [("a/NA1_1.json", clean_match(duration=0))])
    blue = X.team_match(m).filter("team_id = 100").first()
    assert blue["team_gold_per_min"] is None and blue["team_cs_per_min"] is None


def test_role_rules_differ_by_use(spark):
    def empty_position(d):
        d["info"]["participants"][0]["teamPosition"] = ""
        d["info"]["participants"][5]["teamPosition"] = "top"

    m = land(spark, [("a/NA1_1.json", changed(empty_position))])
    players = X.player_match(m, with_position=True)
    roles = {r["puuid"]: r["role"] for r in players.collect()}
    assert roles["p1000"] == "TOP" and roles["p2000"] == "top"
    teams = {r["team_id"]: r for r in X.team_match(m).collect()}
    assert teams[100]["top_champion_id"] is None and teams[200]["top_champion_id"] == 200
    lobby = {r["team_id"]: r for r in L.lobby_outcome(players, X.team_match(m)).collect()}
    assert lobby[100]["ally_top_puuid"] == "p1000" and lobby[200]["ally_top_puuid"] is None
    assert X.player_match_log(m, "p1000").first()["role"] == ""
    only_top = C.role_focus(m, ("TOP",)).count()
    assert only_top == 1  # p2000's 'top' upper-cases to TOP; p1000's empty teamPosition does not fall back
    assert C.role_focus(m, ()).count() == 0 and C.role_focus(m, None).count() == 1


def _history(spark, games, tie_newest=False):
    docs = []
    for g in range(games):
        created = CREATED + (g if not (tie_newest and g == games - 1) else g - 1) * 3_600_000
        docs.append((f"a/NA1_{g}.json", clean_match(match_id=f"NA1_{g}", created=created)))
    return X.player_match(land(spark, docs))


def test_recency_cutoff_and_tier_gate(spark):
    as_of = 1_798_761_600_000
    cutoff = as_of - 90 * 86_400_000
    df = spark.createDataFrame([("at", cutoff), ("before", cutoff - 1), ("missing", None)], "match_id string, game_creation bigint")
    assert sorted(r[0] for r in C.recent_matches(df, as_of).collect()) == ["at", "missing"]
    entries = spark.createDataFrame(
        [("gold", 0, "RANKED_SOLO_5x5", "gold", LANDED), ("iron", 0, "RANKED_SOLO_5x5", "IRON", LANDED),
         ("flex", 0, "RANKED_FLEX_SR", "IRON", LANDED)],
        "puuid string, entry_pos int, queue_type string, tier string, fetched_at timestamp")
    players = spark.createDataFrame([("gold",), ("iron",), ("flex",), ("absent",)], "puuid string")
    gate = {r["puuid"]: r["passes"] for r in C.tier_gate(players, entries).collect()}
    assert gate == {"gold": True, "iron": False, "flex": True, "absent": True}


def test_both_teams_winning_and_stored_twice(spark):
    def both_win(d):
        d["info"]["teams"][1]["win"] = True

    m = land(spark, [("archive/a/NA1_1.json", changed(both_win)),
                     ("archive/a/NA1_2.json", clean_match(match_id="NA1_2")),
                     ("backfill/a/NA1_2.json", clean_match(match_id="NA1_2"))])
    teams = X.team_match(m)
    assert {r["match_id"]: r["winners"] for r in Q.single_winner_check(teams).collect()} == {"NA1_1": 2, "NA1_2": 2}
    assert X.player_match(m).filter("match_id = 'NA1_2'").count() == 20
    assert {r["rows_per_match"]: r["matches"] for r in Q.rows_per_match(teams).collect()} == {2: 1, 4: 1}


def test_collection_projection(spark):
    matches = spark.range(1000).select(F.col("id").cast("string").alias("match_id"), F.lit(420).alias("queue_id"))
    profiles = spark.range(500).select(F.col("id").cast("string").alias("puuid"))
    lobby = spark.range(800).select(F.when(F.col("id") < 500, F.lit(1.0)).alias("ally_top_recent_winrate"))
    # 500 complete rows from 1,000 matches: 99,500 more take 199,000 matches.
    row = Q.collection_projection(matches, profiles, lobby).first()
    assert (row["matches_to_viable"], row["profiles_to_viable"]) == (199_000, 99_500)
    assert (row["matches_to_good"], row["profiles_to_good"]) == (399_000, 199_500)
    reached = Q.collection_projection(matches, profiles, lobby, viable=400, good=501).first()
    assert (reached["matches_to_viable"], reached["profiles_to_viable"]) == (0, 0)
    assert (reached["matches_to_good"], reached["profiles_to_good"]) == (2, 1)
    none = Q.collection_projection(matches, profiles, lobby.limit(0)).first()
    assert none["matches_to_viable"] is None


@pytest.mark.parametrize("tail", ["]}", '] {"x":1}', '],{"x":1}', ',"~end~"'])
def test_text_after_the_document_is_rejected(spark, tail):
    # Deliberately damaged text, made up for the test.
    m = land(spark, [("archive/a/NA1_1.json", json.dumps(clean_match()) + tail)])
    assert [r["reject_player"] for r in m.collect()] == ["not_json"]


def test_ordinary_documents_need_no_field_by_field_reading(spark, monkeypatch):
    plain = clean_match("NA1_1")
    plain["info"]["participants"][0]["challenges"]["kda"] = -0.0
    surprising = copy.deepcopy(plain)
    surprising["info"]["participants"][3]["kills"] = "3"
    number = copy.deepcopy(plain)
    number["info"]["participants"][3]["puuid"] = 7
    texts = [json.dumps(d) for d in (plain, surprising, number)]
    files = spark.createDataFrame([(f"archive/{i}.json", LANDED, t) for i, t in enumerate(texts)], "source_path string, landed_at timestamp, payload string")
    first, second, third = [r.info.asDict(True) for r in parse_matches(files).orderBy("source_path").collect()]
    assert str(first["participants"][0]["challenges"]["kda"]) == "0.0"
    assert second["participants"][3].pop("kills") is None and third["participants"][3].pop("puuid") is None
    assert first["participants"][3].pop("kills") == 3 and third["participants"][3].pop("kills") == 3
    assert first["participants"][3].pop("puuid") == second["participants"][3].pop("puuid") == "p1003"
    assert first == second == third

    # Without the guarded reader, only the document that surprises loses its participants.
    values = documents._participant_values
    monkeypatch.setattr(documents, "_participant_values", lambda p: values(F.lit(None).cast("variant")))
    found = [r.info.participants[0].kills for r in parse_matches(files).orderBy("source_path").collect()]
    assert found == [3, None, 3]


def test_ordinary_documents_are_read_once(spark, monkeypatch):
    # Without the second reading, an ordinary document is still found whole.
    monkeypatch.setattr(documents, "wrapped_document", lambda payload: F.lit(None).cast("variant"))
    row = land(spark, [("archive/a/x.json", json.dumps(clean_match()))]).first()
    assert row["reject_team"] is None and row["match_id"] == "NA1_1" and len(row["info"]["participants"]) == 10


@pytest.mark.parametrize("key", ["~~~~~", "\\u007e~~~~"])
def test_text_that_imitates_the_end_of_a_document_is_rejected(spark, key):
    # Deliberately damaged text, made up for the test: it repeats what the strict reader puts around a document.
    text = json.dumps(clean_match())
    m = land(spark, [("archive/a/NA1_1.json", f'{text}],"{key}":[{text}'), ("archive/a/NA1_2.json", f'{text},{{"{key}":true}}]}}')])
    assert [r["reject_player"] for r in m.collect()] == ["not_json", "not_json"]
