"""Periodic runs: stretches of a text that repeat one phrase over and over.

Periods are searched octave by octave.  For periods from P to 2P a document is
cut into overlapping tiles a few times as long, so that any run shows in each
tile it crosses.  Tiles are rows of their own, dealt over all tasks, so a very
long document isn't one task's work.  In a tile the runs through its inner
boundaries are found with Z-functions, which give for every distance at once
how far the words on both sides agree.  The fragments found are brought
together by document and period, and those that touch become one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanecast.llm.tables import buckets, document_key, stored
from lanecast.llm.words import Words, mix, slices

REPEATS = 3  # how often a phrase must occur to make a run
TILE = 1 << 13  # words between the first and last boundary of a tile
TILES = pa.list_(pa.struct([("octave", pa.int64()), ("offset", pa.int64()), ("boundaries", pa.list_(pa.int64())), ("words", pa.list_(pa.int64()))]))


def _step(octave: int, least: int) -> int:
    """Distance between boundaries: a run with a period of the octave agrees with itself over at least so many words."""
    return max((REPEATS - 1) * octave, least * (REPEATS - 1) // REPEATS) // 2 * 2


def _live(words: Words, octave: int, step: int) -> np.ndarray:
    """Places, half a step apart, whose next half step of words occurs again one period of the octave later.

    A run that agrees with itself over a step around a boundary does so over
    half a step before or after it.  Equal words have equal hashes, so no run
    is missed; the few places found by chance are sorted out afterwards.
    """
    half = step // 2
    blocks = mix(np.arange(len(words.hashes), dtype=np.uint64))
    fits, hashes = words.windows(half)
    blocks[fits] = hashes ^ mix(words.rows()[fits].astype(np.uint64))
    counts = np.where(words.counts >= REPEATS * octave, -(-words.counts // half), 0)
    places = np.repeat(words.bounds[:-1] - half * (np.cumsum(counts) - counts), counts) + half * np.arange(counts.sum())
    places = places[words.left()[places] >= half + octave]
    found = [places[:0]]
    rows = max(1, (1 << 20) // octave)
    for at in range(0, len(places), rows):
        some = places[at : at + rows]
        later = np.minimum(some[:, None] + np.arange(octave, 2 * octave), len(blocks) - 1)
        found.append(some[(blocks[later] == blocks[some][:, None]).any(1)])
    return np.concatenate(found)


def _tiles(words: Words, least: int) -> Iterator[tuple[int, dict]]:
    """The row and content of each tile that may hold a run, with its boundaries worth a look."""
    octave, longest = 1, int(words.counts.max(initial=0))
    while max(octave * REPEATS, least) <= longest:
        step = _step(octave, least)
        live = _live(words, octave, step)
        rows = np.searchsorted(words.bounds, live, "right") - 1
        boundaries = -(-(live - words.bounds[rows]) // step) * step
        tile = boundaries // (max(1, TILE // step) * step)
        cuts = np.flatnonzero((np.diff(rows) != 0) | (np.diff(tile) != 0)) + 1
        for group in np.split(np.arange(len(live)), cuts) if len(live) else ():
            row, inner = int(rows[group[0]]), np.unique(boundaries[group])
            start = max(0, int(inner[0]) - step)
            stop = min(int(words.counts[row]), int(inner[-1]) + step + 2 * octave)
            found = words.hashes[words.bounds[row] + start : words.bounds[row] + stop].view(np.int64)
            yield row, {"octave": octave, "offset": start, "boundaries": inner - start, "words": found}
        octave *= 2


def agreement(words: list) -> list[int]:
    """The Z-function: how many words from each place on equal those at the beginning."""
    n = len(words)
    z = [n] + [0] * (n - 1)
    left = right = 0
    for i in range(1, n):
        k = min(z[i - left], right - i) if i < right else 0
        while i + k < n and words[k] == words[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def fragments(words: list[int], boundaries: list[int], octave: int, least: int) -> list[tuple[int, int, int]]:
    """``(period, start, stop)``: words from start to stop equal those one period later.

    Each fragment reaches at most a step to both sides of a boundary;
    fragments that touch are joined.  A period that is a multiple of a shorter
    one of the same words is left out.
    """
    step = _step(octave, least)
    current: dict[int, tuple[int, int]] = {}
    done = []
    for b in boundaries:
        if b >= len(words):
            continue
        first, last = max(0, b - step), min(len(words), b + 2 * octave)
        after = agreement(words[b : b + step + 2 * octave])
        before = agreement([*words[first:b][::-1], None, *words[first:last][::-1]])
        multiples: set[int] = set()
        for p in range(1, min(octave, len(after))):
            if after[p] >= p and p not in multiples:
                multiples.update(range(2 * p, after[p] + p + 1, p))
        for p in range(octave, min(2 * octave, len(after))):
            if not after[p] or p in multiples:
                continue
            start, stop = b - before[b - first + 1 + last - b - p], b + min(after[p], step)
            if stop - start < step:
                continue
            if p in current and start <= current[p][1]:
                start = current[p][0]
            elif p in current:
                done.append((p, *current[p]))
            current[p] = (start, stop)
    return done + [(p, *bounds) for p, bounds in current.items()]


def _runs(tiles: DataFrame, least: int) -> DataFrame:
    """``(id, digest, runs)`` from tiles: solved one by one, then stitched by document and period."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(len(batch)):
                tile = batch.slice(i, 1).to_pylist()[0]
                for p, start, stop in fragments(tile["words"], tile["boundaries"], tile["octave"], least):
                    rows.append((tile["id"], tile["digest"], p, start + tile["offset"], stop + tile["offset"]))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["id", "digest", "period", "start", "stop"])

    spread = tiles.repartition(buckets(tiles.sparkSession), "id", "digest", "octave", "offset")
    found = spread.mapInArrow(solve, "id long, digest long, period long, start long, stop long")
    ordered = Window.partitionBy("id", "digest", "period").orderBy("start", "stop")
    reached = F.max("stop").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begun = F.sum(F.coalesce(F.col("start") > reached, F.lit(True)).cast("long")).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    joined = found.withColumn("run", begun).groupBy("id", "digest", "period", "run").agg(F.min("start").alias("start"), (F.max("stop") - F.min("start") + F.col("period")).alias("length"))
    long_enough = joined.where(F.col("length") >= F.greatest(F.lit(least), F.col("period") * REPEATS))
    return long_enough.groupBy("id", "digest").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def collapse(text: str, runs: list[dict]) -> tuple[int, str]:
    """Number of words, and the text with only the first period of each run, joined by single spaces."""
    words = text.encode().split()
    n = len(words)
    for run in runs:
        start, stop = run["start"] + run["period"], run["start"] + run["length"]
        words[start:stop] = [None] * (stop - start)
    return n, b" ".join(w for w in words if w is not None).decode()


def periodic_runs(documents: DataFrame, least: int = 24) -> DataFrame:
    """Runs of every text of ``documents(doc_id, text)``, and the text without their repetitions.

    Words are whatever stands between ASCII white space.  A run is a stretch
    of at least ``least`` words and three periods in which words one period
    apart are equal; it is as long as possible, and its period as short as
    possible.  Returns ``doc_id``, ``n_words``, ``runs`` (an array of
    ``start``, ``period`` and ``length`` in words, by start, then period) and
    ``collapsed``: the words that no run holds after its first period, joined
    by single spaces.

    A null text has no words.  Repeated rows are returned as often as they
    occur.  No row, no result.  Long texts are cut into tiles that are solved
    apart, so they take as long as many short ones; a run may span the whole
    text.  Other columns are ignored.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = documents.select(document_key().alias("id"), F.xxhash64("text").alias("digest"), "doc_id", text.alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            tiles: list[list] = [[] for _ in range(len(piece))]
            for row, tile in _tiles(Words(piece.column("text"), lower=False), least):
                tiles[row].append(tile)
            yield pa.record_batch([*piece.columns, pa.array(tiles, TILES)], names=[*piece.schema.names, "tiles"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            pairs = zip(piece.column("text").to_pylist(), piece.column("runs").to_pylist(), strict=True)
            n, texts = zip(*(collapse(t, r) for t, r in pairs), strict=True)
            yield pa.record_batch({"doc_id": piece.column("doc_id"), "n_words": pa.array(n, pa.int64()), "runs": piece.column("runs"), "collapsed": pa.array(texts, pa.string())})

    tiled = keyed.mapInArrow(cut, f"id long, digest long, doc_id {id_type}, text string, tiles array<struct<octave:long,offset:long,boundaries:array<long>,words:array<long>>>")
    # Texts without any repetition, nearly all, are never shuffled.
    suspects = stored(tiled.where(F.size("tiles") > 0), "tiles")
    runs = _runs(suspects.select("id", "digest", F.inline("tiles")), least)
    kind = "array<struct<start:long,period:long,length:long>>"
    none = F.array().cast(kind)
    judged = suspects.drop("tiles").join(runs, ["id", "digest"], "left").select("doc_id", "text", F.coalesce("runs", none).alias("runs"))
    rest = tiled.where(F.size("tiles") == 0).select("doc_id", "text", none.alias("runs"))
    return rest.unionByName(judged).mapInArrow(finish, f"doc_id {id_type}, n_words long, runs {kind}, collapsed string")
