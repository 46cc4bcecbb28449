"""Player ratings against a dense solution, on small made-up matches."""

import random

from pathlib import Path

import numpy as np
import pytest

from lanecast.operators.ratings import player_ratings
from lanecast.session import shared_dir

PLAYERS = "match_id string, puuid string, team_id int"
TEAMS = "match_id string, queue_id int, team_id int, team_win int"


def made_up(flip: bool = False):
    draw = random.Random(5)
    ids = {100: 200, 200: 100} if flip else {100: 100, 200: 200}
    players, teams = [], []
    for m in range(120):
        team = [[f"p{min(draw.randrange(40), draw.randrange(40))}" for _ in range(3)] for _ in range(2)]
        if m % 9 == 0:
            team[1][0] = team[0][0]  # on both teams
        if m % 7 == 0:
            team[0][1] = ""
        winner = draw.randrange(2)
        for side, names in enumerate(team):
            players += [(f"m{m}", name, ids[100 + 100 * side]) for name in names]
            teams.append((f"m{m}", 450 if m == 5 else 420, ids[100 + 100 * side], int(side == winner or m == 6)))
    teams.append(("m8", 420, 300, 0))
    players += [("m9", "spectator", 300), ("m6", "unlucky", 100)]
    return players, teams


def dense(players, teams):
    valid = {}
    for m in {t[0] for t in teams}:
        rows = [t for t in teams if t[0] == m]
        if rows[0][1] == 420 and sorted(t[2] for t in rows) == [100, 200] and sum(t[3] for t in rows) == 1:
            valid[m] = next(t[2] for t in rows if t[3])
    on = {(m, p, t) for m, p, t in players if m in valid and p and t in (100, 200)}
    names = sorted({p for _, p, _ in on})
    order = sorted(valid)
    a = np.zeros((len(order), len(names)))
    for m, p, t in on:
        a[order.index(m), names.index(p)] += 1 if t == valid[m] else -1
    s = np.zeros(len(names))
    for _ in range(50):
        q = 1 / (1 + np.exp(a @ s))
        s += np.linalg.solve(np.eye(len(names)) + a.T @ (a * (q * (1 - q))[:, None]), a.T @ q - s)
    return {p: (len({m for m, x, _ in on if x == p}), 1500 + 173.7178 * v) for p, v in zip(names, s, strict=True)}


@pytest.mark.parametrize("flip", [False, True])
def test_ratings_reach_the_optimum(spark, flip):
    players, teams = made_up(flip)
    found = {r.puuid: (r.games, r.rating) for r in player_ratings(spark.createDataFrame(players, PLAYERS), spark.createDataFrame(teams, TEAMS)).collect()}
    expected = dense(*made_up())
    assert found.keys() == expected.keys() and "unlucky" not in found
    for name, (games, rating) in expected.items():
        assert found[name][0] == games and found[name][1] == pytest.approx(rating, abs=1e-3)
    assert max(r for _, r in found.values()) - min(r for _, r in found.values()) > 100


def test_blocks_meet_and_passes_write_no_tables(spark):
    players, teams = made_up()
    folder = Path(shared_dir(spark).removeprefix("file:"))
    before = set(folder.iterdir())
    rated = player_ratings(spark.createDataFrame(players, PLAYERS), spark.createDataFrame(teams, TEAMS), block_rows=250)
    found = {r.puuid: (r.games, r.rating) for r in rated.collect()}
    # A few tables before the first pass and one after the last, however many passes there are.
    assert len(set(folder.iterdir()) - before) <= 5
    expected = dense(players, teams)
    assert found.keys() == expected.keys()
    assert all(found[p][0] == games and found[p][1] == pytest.approx(rating, abs=1e-3) for p, (games, rating) in expected.items())


def test_no_matches_no_ratings(spark):
    assert player_ratings(spark.createDataFrame([], PLAYERS), spark.createDataFrame([], TEAMS)).count() == 0
