"""Physical plans keep the shapes the jobs rely on at scale."""

import re
import tempfile

import pytest
from lanecast.operators import cohorts as C
from lanecast.operators import extract as X
from lanecast.operators import lobby as L
from lanecast.plans import jobs
from lanecast.sources.lines import read_lines
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def ws(spark):
    # Joins are planned as they would be for tables too large to broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield jobs._ws(spark, data_dir("sf0.001"))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _ops(plan: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning|Exchange RoundRobin|WindowGroupLimit|SortMergeJoin|BroadcastHashJoin|"
                      r"ShuffledHashJoin|BroadcastNestedLoopJoin|CartesianProduct|EvalPython|FileScan", plan)


def test_extraction_does_not_shuffle(spark, ws):
    for df in (X.player_match(jobs.matches(ws), True, True), X.team_match(jobs.matches(ws))):
        assert "Exchange" not in _plan(df)


@pytest.mark.parametrize("build", [
    lambda ws: C.latest_matches(jobs.edges(ws), 100),
])
def test_newest_n_is_limited_before_the_shuffle(spark, ws, build):
    ops = _ops(_plan(build(ws)))
    # The plan string lists parents first: a group limit must also appear after
    # (below) the first hash exchange, on the map side.
    first_exchange = ops.index("Exchange hashpartitioning")
    assert "WindowGroupLimit" in ops[first_exchange + 1:]


def test_profiles_attach_through_one_join(spark, ws):
    ops = _ops(_plan(L.with_profiles(jobs.lobby(ws), jobs.profiles(ws))))
    joins = [o for o in ops if o.endswith("Join")]
    assert len(joins) == 2  # the slots meet the profiles once, then rejoin their lobby rows
    assert "CartesianProduct" not in ops and "BroadcastNestedLoopJoin" not in ops


def test_read_lines_numbers_in_file_order(spark):
    folder = tempfile.mkdtemp(prefix="lines-", dir="/tmp")
    # Made-up seed lines, with a comment, blanks and a Windows line end (the reader drops the carriage return).
    with open(f"{folder}/seeds.txt", "w") as f:
        f.write("abc # Name#TAG\n\n  \t\nxyz\r\nabc\n")
    rows = read_lines(spark, f"{folder}/seeds.txt").orderBy("line_id").collect()
    assert [r["line"] for r in rows] == ["abc # Name#TAG", "", "  \t", "xyz", "abc"]
    assert len({r["line_id"] for r in rows}) == 5


def test_lobby_shuffles_player_rows_once_by_match(spark, ws):
    plan = _plan(L.lobby_outcome(jobs.player_rows(ws), jobs.team_table(ws)))
    ops = _ops(plan)
    assert ops.count("Exchange hashpartitioning") == 2  # player rows by match, team labels by match
    assert ops.count("FileScan") == 2 and len([o for o in ops if o.endswith("Join")]) == 1
