"""Cohort walks whose exact output is a design choice: check their limits and relations."""

import duckdb
import pytest

from lanecast.plans import jobs
from lanecast.plans.expected_sql import expected_sql
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def _sql(folder: str, name: str):
    con = duckdb.connect()
    for t in ("match_files", "seed_lines", "handle_lines", "accounts", "league_entries"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(expected_sql(name)).fetchall()


def test_focus_walk_is_inside_explore_walk(spark, folder):
    focus = {r["match_id"]: (r["hop"], r["puuid"]) for r in jobs.snowball_focus(spark, folder).collect()}
    explore = {r["match_id"]: (r["hop"], r["puuid"]) for r in jobs.snowball_explore(spark, folder).collect()}
    assert focus and set(focus) <= set(explore)
    # Both start from the same seeds, so their first hops agree.
    assert {m: v for m, v in focus.items() if v[0] == 1} == {m: v for m, v in explore.items() if v[0] == 1}


def test_focus_follows_at_most_five_new_players_per_match(spark, folder):
    ws = jobs._ws(spark, folder)
    sample = jobs._walk(ws, "focus", max_hops=3, mode="focus", max_matches_per_player=100,
                        entries=ws.source("league_entries"), as_of_ms=jobs.AS_OF_MS)
    visited = {(r["puuid"], r["hop"]) for r in sample.players.collect()}
    edges = jobs.edges(ws).collect()
    first_match = {}
    for e in sorted(edges, key=lambda e: (e["match_id"], e["pos"])):
        first_match.setdefault(e["puuid"], e["match_id"])
    selected = {r["match_id"]: r["hop"] for r in sample.matches.collect()}
    followed: dict[str, int] = {}
    for puuid, hop in visited:
        if hop > 1:
            # The match through which a later-hop player was met was selected one hop earlier.
            matches_of = [e["match_id"] for e in edges if e["puuid"] == puuid and selected.get(e["match_id"]) == hop - 1]
            followed[min(matches_of)] = followed.get(min(matches_of), 0) + 1
    assert followed and max(followed.values()) <= 5


def test_quick_sample_quotas(spark, folder):
    rows = jobs.quick_sample(spark, folder).collect()
    per_player: dict[str, int] = {}
    for r in rows:
        per_player[r["puuid"]] = per_player.get(r["puuid"], 0) + 1
    assert 0 < len(rows) <= 1000
    assert len({r["match_id"] for r in rows}) == len(rows)
    assert max(per_player.values()) <= 20
    eligible = {r[0] for r in _sql(folder, "recent_ranked_matches")}
    assert {r["match_id"] for r in rows} <= eligible


def test_approx_overview_within_tolerance(spark, folder):
    exact = jobs.player_overview(spark, folder).first()
    approx = jobs.approx_player_overview(spark, folder).first()
    assert approx["rows"] == exact["rows"]
    for col in ("matches", "players"):
        assert abs(approx[col] - exact[col]) <= 0.06 * exact[col]


def _walk(spark, folder, **kwargs):
    from lanecast.operators import cohorts as C

    ws = jobs._ws(spark, folder)
    return C.snowball(jobs.walk_archive(ws), jobs.edges(ws), jobs.seeds(ws), entries=ws.source("league_entries"),
                      as_of_ms=jobs.AS_OF_MS, **kwargs)


def test_role_focus_only_decides_what_is_kept(spark, folder):
    from lanecast.operators import cohorts as C

    plain = {tuple(r) for r in _walk(spark, folder).matches.collect()}
    # An empty position string is a rare role, so the focus keeps only a few matches.
    focused = {tuple(r) for r in _walk(spark, folder, roles=("",)).matches.collect()}
    ws = jobs._ws(spark, folder)
    with_role = {r["match_id"] for r in C.role_focus(jobs.archived(ws), ("",)).collect()}
    # A match failing the focus is not kept but still spreads the walk, so the
    # frontiers, and hence the selected matches, are those of the plain walk.
    assert focused == {m for m in plain if m[0] in with_role}
    assert 0 < len(focused) < len(plain)


def test_total_quota_keeps_the_first_matches(spark, folder):
    capped = _walk(spark, folder, max_matches_total=10).matches.collect()
    plain = _walk(spark, folder).matches.collect()
    assert len(capped) == 10
    assert {r["hop"] for r in capped} == {1}
    assert {tuple(r) for r in capped} <= {tuple(r) for r in plain}


def test_empty_seed_list_is_an_error(spark):
    from lanecast.sources.lines import seed_set

    # Made-up seed file holding only blanks and a comment.
    lines = spark.createDataFrame([(0, "  "), (1, "# nobody"), (2, "\t")], "line_id bigint, line string")
    with pytest.raises(ValueError):
        seed_set(lines)
