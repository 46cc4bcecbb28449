import math

import pyarrow.parquet as pq
import pytest

from lanecast.operators.extract import PLAYER_COLUMNS, TEAM_COLUMNS, player_match, team_match
from lanecast.sources.matches import parse_matches, read_landing_table, rejects
from tests import brute
from tests.conftest import data_dir


def _norm(row):
    return tuple(round(v, 6) if isinstance(v, float) and not math.isnan(v) else v for v in row)


def _files(name):
    t = pq.read_table(f"{data_dir(name)}/match_files.parquet", columns=["source_path", "payload"])
    return list(zip(t.column("source_path").to_pylist(), t.column("payload").to_pylist()))


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def parsed(request, spark):
    files = read_landing_table(spark, f"{data_dir(request.param)}/match_files.parquet")
    return request.param, parse_matches(files).cache()


def test_player_rows_match_brute_force(parsed):
    name, matches = parsed
    got = sorted(_norm(r) for r in player_match(matches).collect())
    want = sorted(_norm(r) for r in brute.player_rows(_files(name)))
    assert len(got) == len(want)
    assert got == want


def test_team_rows_match_brute_force(parsed):
    name, matches = parsed
    got = sorted((_norm(r) for r in team_match(matches).collect()), key=repr)
    want = sorted((_norm(r) for r in brute.team_rows(_files(name))), key=repr)
    assert got == want


def test_rejects_match_brute_force(parsed):
    name, matches = parsed
    got = sorted(tuple(r) for r in rejects(matches).collect())
    want = sorted(brute.reject_rows(_files(name)))
    assert got == want


def test_column_order(parsed):
    _, matches = parsed
    assert tuple(player_match(matches).columns) == PLAYER_COLUMNS
    assert tuple(team_match(matches).columns) == TEAM_COLUMNS
    assert len(PLAYER_COLUMNS) == 37 and len(TEAM_COLUMNS) == 37
