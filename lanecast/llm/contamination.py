"""Benchmark decontamination by winnowing.

A benchmark item is contaminated text wherever ``window`` of its consecutive
words occur in a document.  Of the word n-grams in every window only the one
with the smallest hash is kept as its fingerprint.  The choice depends on the
window alone, so every shared window has the same fingerprint on both sides.
Fingerprints are joined, and each hit is extended to its whole window, whose
words must be equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.llm.tables import decided, document_key, stored
from lanecast.llm.words import NOT_ALPHANUMERIC, Words, runs, slices

FILTER_BITS = 24  # the benchmark's fingerprints are screened with a bitmap of this many bits as a power of two


def _fingerprints(words: Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows begin, and the smallest n-gram hash in each."""
    starts = np.flatnonzero(words.left() >= window)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    at = np.arange(len(words.hashes) - gram + 1)
    grams = runs(words.hashes, at, at + gram)
    smallest = grams[starts]
    for shift in range(1, window - gram + 1):
        np.minimum(smallest, grams[starts + shift], out=smallest)
    return starts, smallest


def _whole(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where n words begin, and their hash, told apart by n."""
    starts, hashes = words.windows(n)
    return starts, hashes ^ np.uint64(n)


def benchmark_windows(benchmark: DataFrame, window: int = 13, gram: int = 5) -> DataFrame:
    """``(item, n, fingerprint, words)`` for each window of ``benchmark(item_id, text)``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text", 1 << 18):
            words = Words(piece.column("text"), NOT_ALPHANUMERIC)
            starts, prints = _fingerprints(words, window, gram)
            found = [(int(at), window, int(key)) for at, key in zip(starts, prints.view(np.int64), strict=True)]
            for row in np.flatnonzero((words.counts > 0) & (words.counts < window)):
                n = int(words.counts[row])
                key = runs(words.hashes, words.bounds[row : row + 1], words.bounds[row + 1 : row + 2]) ^ np.uint64(n)
                found.append((int(words.bounds[row]), n, int(key.view(np.int64)[0])))
            rows = words.rows()[[at for at, _, _ in found]] if found else np.zeros(0, np.int64)
            yield pa.record_batch(
                {
                    "item": piece.column("item").take(pa.array(rows)),
                    "n": pa.array([n for _, n, _ in found], pa.int32()),
                    "fingerprint": pa.array([key for _, _, key in found], pa.int64()),
                    "words": pa.array([words.text(at, at + n) for at, n, _ in found], pa.string()),
                }
            )

    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("string").alias("text"))
    return items.mapInArrow(cut, "item string, n int, fingerprint long, words string").distinct()


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13, gram: int = 5, share: int = 20) -> DataFrame:
    """How much of each text comes from benchmark items.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII, with A-Z read as a-z.  A document word is hit if it lies in an
    occurrence of ``window`` consecutive words of an item; an item of fewer
    words counts as a whole.  Returns, for every row of ``documents(doc_id,
    text)``, ``doc_id``, ``n_words``, ``n_hit``, ``items`` (ids as strings,
    sorted), ``contaminated`` (``share * n_hit >= n_words`` and a hit), and
    the ``id`` and ``digest`` that identify the row.

    Null or empty texts have no words and are clean.  Repeated rows get the
    same result each.  Items without an id count as one item with the id "".
    Items without words match nothing.  Other columns are ignored.
    """
    spark = documents.sparkSession
    known = stored(benchmark_windows(benchmark, window, gram), "benchmark")
    slot = F.shiftrightunsigned("fingerprint", 64 - FILTER_BITS)
    words = known.select(F.shiftright(slot, 6).alias("word"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(fingerprint, {64 - FILTER_BITS}) & 63 as int))").alias("bit"))
    rows = words.groupBy("word").agg(F.expr("bit_or(bit)").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bitmap[rows.column("word").to_numpy()] = rows.column("bits").to_numpy()
    screen = spark.sparkContext.broadcast(bitmap.view(np.uint8))
    short = sorted(r.n for r in known.where(F.col("n") < window).select("n").distinct().collect())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            words = Words(piece.column("text"), NOT_ALPHANUMERIC)
            found = []
            for n, (starts, prints) in ((window, _fingerprints(words, window, gram)), *((n, _whole(words, n)) for n in short)):
                at = prints >> np.uint64(64 - FILTER_BITS)
                hit = (screen.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0
                found += [(int(s), n, int(key)) for s, key in zip(starts[hit], prints[hit].view(np.int64), strict=True)]
            hits: list[list[dict]] = [[] for _ in range(len(piece))]
            row_of = words.rows()
            for start, n, key in found:
                row = row_of[start]
                hits[row].append({"start": start - int(words.bounds[row]), "n": n, "fingerprint": key, "words": words.text(start, start + n)})
            kind = pa.list_(pa.struct([("start", pa.int32()), ("n", pa.int32()), ("fingerprint", pa.int64()), ("words", pa.string())]))
            yield pa.record_batch(
                {"doc_id": piece.column("doc_id"), "id": piece.column("id"), "digest": piece.column("digest"), "n_words": words.counts.astype(np.int64), "hits": pa.array(hits, kind)}
            )

    texts = documents.select("doc_id", document_key().alias("id"), F.xxhash64(F.col("text")).alias("digest"), F.col("text").cast("string").alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    found = stored(
        texts.mapInArrow(scan, f"doc_id {kind}, id long, digest long, n_words long, hits array<struct<start: int, n: int, fingerprint: long, words: string>>"),
        "fingerprints",
    )
    hits = found.where(F.size("hits") > 0).select("id", "digest", F.inline("hits")).join(known, ["fingerprint", "n", "words"])
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct(F.col("start").cast("long").alias("start"), (F.col("start") + F.col("n")).cast("long").alias("end")))),
        F.struct(F.lit(0).cast("long").alias("reach"), F.lit(0).cast("long").alias("total")),
        lambda so_far, hit: F.struct(
            F.greatest(so_far.reach, hit.end).alias("reach"), (so_far.total + F.greatest(F.lit(0).cast("long"), hit.end - F.greatest(so_far.reach, hit.start))).alias("total")
        ),
        lambda so_far: so_far.total,
    )
    per_document = hits.groupBy("id", "digest").agg(covered.alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
    result = found.drop("hits").join(per_document, ["id", "digest"], "left")
    return result.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce((F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words")), F.lit(False)).alias("contaminated"),
        "id",
        "digest",
    )


def without_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that :func:`contamination` calls contaminated."""
    found = stored(contamination(documents, benchmark).where("contaminated").select("id", "digest"), "contaminated")
    return decided(documents, found, "left_anti")
