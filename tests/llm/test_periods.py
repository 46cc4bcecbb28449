"""Periodic runs against brute force, on small made-up texts with odd rows."""

import numpy as np
import pytest

from lanecast.llm import periods
from lanecast.llm.periods import agreement, periodic_runs


def plain(words, least=24):
    """All runs, by comparing each word with the one a period later."""
    found = {}
    for p in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - p + 1):
            if i == len(words) - p or words[i] != words[i + p]:
                if i - start + p >= max(least, 3 * p):
                    found.setdefault((start, i + p), p)
                start = i + 1
    return sorted((s, p, e - s) for (s, e), p in found.items())


def made_up_texts():
    rng = np.random.default_rng(1)
    texts = [None, "", " \n ", "one", "na " * 23, "na " * 24, "na " * 25, "x" * 100_000, "a b " * 12, "a b " * 11 + "a", "A a " * 20]
    for n in (30, 90, 400, 3000):
        for p in (1, 2, 3, 7, 8, 9, 16, 31, n // 3, n // 4):
            words = [f"w{x}" for x in rng.integers(0, 900, n)]
            at = int(rng.integers(0, max(1, n - 3 * p)))
            words[at:] = [words[at + i % p] for i in range(n - at)]
            cut = int(rng.integers(at, n + 1))
            texts.append(" ".join(words[:cut] + ["end"] + words[:40]))
    # Few different words give many short runs, some inside others.
    texts += [" ".join("ab"[x] for x in rng.integers(0, 2, 3000) * (rng.random(3000) < 0.1)) for _ in range(6)]
    texts += ["  ".join(("a " * 9 + "b ").split() * 50), " ".join((["u"] * 30 + ["v"]) * 40)]
    return texts


@pytest.mark.parametrize("tile", [64, 1 << 13])
def test_runs_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(periods, "TILE", tile)
    texts = made_up_texts()
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, texts[20], 1), (5, texts[5], 1), (5, texts[30], 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = {(r.doc_id, r.n_words, tuple(tuple(x) for x in r.runs), r.collapsed) for r in periodic_runs(documents).collect()}
    expected = set()
    for i, text, _ in rows:
        words = (text or "").split()
        runs = plain(words)
        gone = {k for s, p, n in runs for k in range(s + p, s + n)}
        expected.add((i, len(words), tuple(runs), " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert found == expected
    assert sum(len(r[2]) for r in found) > 60


def test_no_documents_and_repeated_rows(spark):
    documents = spark.createDataFrame([(1, "la " * 40), (1, "la " * 40), (2, "b")], "doc_id int, text string")
    assert sorted(r.collapsed for r in periodic_runs(documents).collect()) == ["b", "la", "la"]
    assert periodic_runs(documents.limit(0)).count() == 0


def test_agreement():
    assert agreement(list("aabaab")) == [6, 1, 0, 3, 1, 0] and agreement(["x"]) == [1]
