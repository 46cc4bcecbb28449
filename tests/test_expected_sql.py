"""Every job that has a SQL statement of its result agrees with DuckDB.

The Spark job and the DuckDB statement read the same source tables; rows are
compared as multisets (or in order, for ordered reports), doubles to a
relative tolerance, NaN equal to NaN.
"""

import inspect
import math

import duckdb
import pytest

from lanecast.plans import jobs
from lanecast.plans.expected_sql import available, expected_sql
from tests.conftest import data_dir

SOURCES = ("match_files", "circuit_files", "seed_lines", "handle_lines", "accounts", "league_entries")

# Reports whose row order is part of the result.
ORDERED = {
    "queue_distribution", "side_win_rate", "role_distribution", "role_stats", "top_champions", "team_win_rate",
    "raw_top_champions", "profile_null_counts", "champion_null_counts",
}

def _is_job(name: str) -> bool:
    fn = getattr(jobs, name, None)
    return callable(fn) and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]


QUERIES = [name for name in available() if _is_job(name)]


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple((v is None, round(v, 6) if isinstance(v, float) and not math.isnan(v) else repr(v)) for v in row)


def _duck(folder: str):
    con = duckdb.connect()
    for name in SOURCES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def tables(request):
    return request.param


@pytest.mark.parametrize("name", QUERIES)
def test_job_matches_sql(spark, tables, name):
    folder = data_dir(tables)
    got_df = getattr(jobs, name)(spark, folder)
    got = [tuple(r) for r in got_df.collect()]
    rel = _duck(folder).sql(expected_sql(name))
    want = rel.fetchall()
    assert got_df.columns == list(rel.columns)
    assert len(got) == len(want)
    if name not in ORDERED:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w)), (g, w)
