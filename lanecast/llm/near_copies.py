"""Exact n-gram Jaccard join: groups of documents that share most shingles.

The join runs in four steps, none of which compares all documents:

1. Each document posts so many of its shingles, rare ones first, that any two
   partners have posted a tenth of them in common (with a similarity of 3/4,
   about a third of all).  Copies of a set within one task post once.
2. Documents that meet at a shingle are gathered under one leader; those that
   meet others too seldom to have a partner are left out.  Every pair that
   can link meets under at least one leader.
3. A leader's documents form a tile, where hashed bitmap signatures bound
   each overlap from above.  Only the signatures travel here, a fraction of
   the text.  Documents that may be similar, directly or through others, form
   one group.
4. Every group's texts are gathered once.  Pairs that aren't connected yet are
   decided by exact intersection of sorted arrays.

Large tiles and groups are cut by size band and hash, so that no task holds
more than a set amount; only bands whose sizes allow the similarity meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.llm.components import components
from lanecast.llm.tables import buckets, document_key, stored
from lanecast.llm.words import Words, flat, lists, mix, runs, slices

FLAG_BITS = 22  # common shingles are remembered in a bitmap of this many bits as a power of two


def shingle_sets(column: pa.Array, size: int, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct word shingles of each text.

    Returns the hashes row by row (rare ones first, then by value), the number
    in each row, and a digest of each row's set.  A text of fewer words than
    ``size`` has its whole word sequence as its one shingle.
    """
    words = Words(column)
    at, hashes = words.windows(size)
    rows = words.rows()[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short):
        hashes = np.concatenate((hashes, runs(words.hashes, words.bounds[short], words.bounds[short + 1])))
        rows = np.concatenate((rows, short))
    often = np.zeros(len(hashes), np.uint8)
    if common is not None:
        slot = hashes >> np.uint64(64 - FLAG_BITS)
        often = (common[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & np.uint8(1)
    order = np.lexsort((hashes, often, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    hashes, rows = hashes[new], rows[new]
    counts = np.bincount(rows, minlength=len(words.counts))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes))))
    ends = np.cumsum(counts)
    return hashes, counts, mix(total[ends] - total[ends - counts]) ^ counts.astype(np.uint64)


def _common_shingles(texts: DataFrame, size: int) -> np.ndarray:
    """Bitmap of shingles found in an unusual share of documents.

    It only decides the order in which shingles are posted.  Any order gives
    the same result, as long as all documents use the same one.  The bitmap's
    size is fixed, whatever the corpus holds.
    """

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents = [], 0

        def flush() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            slot = np.unique(values[counts >= max(4, documents // 2000)] >> np.uint64(64 - FLAG_BITS)).astype(np.int64)
            return pa.record_batch({"word": slot >> 6, "bits": (np.int64(1) << (slot & 63))})

        for piece in slices(batches, "text"):
            hashes, counts, _ = shingle_sets(piece.column("text"), size)
            held.append(hashes)
            documents += len(counts)
            if sum(map(len, held)) >= 1 << 22:
                yield flush()
                held, documents = [], 0
        if held:
            yield flush()

    found = texts.select("text").mapInArrow(frequent, "word long, bits long")
    rows = found.groupBy("word").agg(F.expr("bit_or(bits)").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (FLAG_BITS - 6), np.int64)
    bitmap[rows.column("word").to_numpy()] = rows.column("bits").to_numpy()
    return bitmap.view(np.uint8)


def _pairs(leaders: np.ndarray, ids: np.ndarray, sizes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct pairs of leader and document, with their times added up."""
    order = np.lexsort((ids, leaders))
    leaders, ids, sizes, times = leaders[order], ids[order], sizes[order], times[order]
    first = np.ones(len(ids), bool)
    first[1:] = (ids[1:] != ids[:-1]) | (leaders[1:] != leaders[:-1])
    at = np.flatnonzero(first)
    return leaders[at], ids[at], sizes[at], np.add.reduceat(times, at) if len(at) else times


def _leaders(table: pa.Table, percent: int, parts: int) -> pa.Table:
    """For every shingle, the documents that may link through it, each with the one of lowest rank.

    A document needs another there whose size allows the similarity.
    ``times`` counts the shingles that gave the same pair.  The pairs are packed
    by the part that adds them up.
    """
    keys, docs, sizes = flat(table, "keys", "docs", "sizes")
    order = np.lexsort((sizes, keys))
    keys, docs, sizes = keys[order], docs[order], sizes[order].astype(np.int64)
    near = np.zeros(len(keys) + 1, bool)
    near[1:-1] = (keys[1:] == keys[:-1]) & (sizes[:-1] * 100 >= sizes[1:] * percent)
    kept = near[1:] | near[:-1]
    keys, docs, sizes = keys[kept], docs[kept], sizes[kept]
    order = np.lexsort((mix(docs.view(np.uint64)), keys))
    keys, docs, sizes = keys[order], docs[order], sizes[order]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    leaders = docs[first][np.cumsum(first) - 1] if len(keys) else docs
    found = _pairs(leaders, docs, sizes, np.ones(len(docs), np.int64))
    part = (mix(found[1].view(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order, counts = np.argsort(part, kind="stable"), np.bincount(part, minlength=parts)
    used = np.flatnonzero(counts)
    return pa.table({"part": used.astype(np.int32)} | {name: lists(values[order], counts[used]) for name, values in zip(("leaders", "ids", "sizes", "times"), found, strict=True)})


def _met(table: pa.Table) -> pa.Table:
    return pa.table(dict(zip(("leader", "id", "size", "times"), _pairs(*flat(table, "leaders", "ids", "sizes", "times")), strict=True)))


def signatures(hashes: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A bitmap of each row's set, with two to four bits for every shingle."""
    widths = np.maximum(64, 1 << np.ceil(np.log2(np.maximum(2 * counts, 1))).astype(np.int64))
    ends = np.cumsum(widths)
    bits = np.zeros(int(widths.sum()), bool)
    bits[np.repeat(ends - widths, counts) + (hashes & np.repeat(widths - 1, counts).astype(np.uint64)).astype(np.int64)] = True
    offsets = np.concatenate(([0], ends // 8)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(np.packbits(bits, bitorder="little"))])


def possible_links(sizes: np.ndarray, bitmaps: list[bytes], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all sets whose signatures allow the similarity: indexes ``(i, j)``.

    Each bit that a set has and another lacks stands for a shingle or more that
    they don't share.  Wider signatures are folded to the width of the smaller set's.
    """
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order].astype(np.int64)
    widths = np.array([len(bitmaps[i]) // 8 for i in order])
    group = np.arange(len(order))
    for width in np.unique(widths):
        begin, end = np.searchsorted(widths, width), np.searchsorted(widths, width, "right")
        reach = int(np.searchsorted(sizes, sizes[end - 1] * 100 // percent, "right"))
        folded = []
        for wide in np.unique(widths[begin:reach]):
            raw = b"".join(bitmaps[order[i]] for i in range(begin, reach) if widths[i] == wide)
            folded.append(np.bitwise_or.reduce(np.frombuffer(raw, np.uint64).reshape(-1, wide // width, width), axis=1))
        bits = np.concatenate(folded)
        for i in range(begin, end):
            to = int(np.searchsorted(sizes, sizes[i] * 100 // percent, "right"))
            others = i + 1 + np.flatnonzero(group[i + 1 : to] != group[i])
            alone = np.bitwise_count(bits[i - begin] & ~bits[others - begin]).sum(1, dtype=np.int64)
            others = others[(sizes[i] - alone) * (100 + percent) >= percent * (sizes[i] + sizes[others])]
            if len(others):
                joined, first = np.unique(group[others], return_index=True)
                yield from ((int(order[i]), int(order[j])) for j in others[first])
                group[np.isin(group, joined)] = group[i]


def _tiles(members: DataFrame, percent: int, most: int) -> DataFrame:
    """``(id, tile)``: the documents of each leader in ``members(leader, id, size)``, in tiles of bounded size."""
    weights = members.groupBy("leader").agg(F.ceil(F.sum("size") / most).cast("int").alias("cuts"))
    band = F.floor(F.log(F.col("size").cast("double")) / F.lit(math.log(100 / percent))).cast("int")
    own = F.struct(F.col("band").alias("band"), F.pmod(F.xxhash64("id"), F.col("cuts")).alias("cut"))
    other = F.struct(F.col("near").alias("band"), F.col("with").alias("cut"))
    whole = members.join(weights.where("cuts = 1"), "leader").select("id", F.xxhash64("leader").alias("tile"))
    large = (
        members.join(weights.where("cuts > 1"), "leader")
        .withColumn("band", band)
        .withColumn("near", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)))
        .withColumn("with", F.explode(F.expr("sequence(0L, cuts - 1L)")))
        .select("id", F.xxhash64("leader", F.least(own, other), F.greatest(own, other)).alias("tile"))
    )
    return whole.union(large).distinct()


def tile_links(hashes: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect every group of similar sets: indexes ``(i, j)``.

    Sets are sorted arrays.  A pair links if ``100 * overlap >= percent *
    union``; pairs already connected through others aren't compared.
    """
    order = sorted(range(len(hashes)), key=lambda i: len(hashes[i]))
    sets = [hashes[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    width = min(4096, max(64, 1 << int(2 * sizes.mean()).bit_length()))
    bits = np.zeros((len(sets), width), bool)
    bits[np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets) % np.uint64(width)] = True
    signature = np.packbits(bits, axis=1).view(np.uint64)
    group = np.arange(len(sets))
    for i in range(len(sets) - 1):
        to = int(np.searchsorted(sizes, sizes[i] * 100 // percent, "right"))
        others = np.arange(i + 1, to)[group[i + 1 : to] != group[i]]
        if not len(others):
            continue
        alone = np.bitwise_count(signature[i] & ~signature[others]).sum(1)
        most = sizes[i] - alone
        others = others[most * (100 + percent) >= percent * (sizes[i] + sizes[others])]
        for block in np.array_split(others, max(1, int(sizes[others].sum()) >> 20)) if len(others) else ():
            values = np.concatenate([sets[j] for j in block])
            place = np.minimum(np.searchsorted(sets[i], values), sizes[i] - 1)
            overlap = np.add.reduceat((sets[i][place] == values).astype(np.int64), np.cumsum(sizes[block]) - sizes[block])
            for j in block[overlap * (100 + percent) >= percent * (sizes[i] + sizes[block])]:
                if group[j] != group[i]:
                    group[group == group[j]] = group[i]
                    yield order[i], order[j]


def screened(signed: DataFrame, percent: int) -> DataFrame:
    """Possible links ``(a, b)`` between the ids of each tile of ``signed(tile, id, n_shingles, bitmap)``.

    Only links that connect each group are returned, and which ones depends on
    the order of rows.  The sort fixes it, so that a task repeated after a
    lost executor returns the same links.
    """

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, ids, sizes, bitmaps = None, [], [], []

        def found() -> pa.RecordBatch:
            pairs = list(possible_links(np.array(sizes), bitmaps, percent))
            return pa.record_batch({"a": pa.array([ids[i] for i, _ in pairs], pa.int64()), "b": pa.array([ids[j] for _, j in pairs], pa.int64())})

        for batch in batches:
            for now, *row in zip(*(batch.column(name).to_pylist() for name in ("tile", "id", "n_shingles", "bitmap")), strict=True):
                if now != tile:
                    if len(ids) > 1:
                        yield found()
                    tile, ids, sizes, bitmaps = now, [], [], []
                for held, value in zip((ids, sizes, bitmaps), row, strict=True):
                    held.append(value)
        if len(ids) > 1:
            yield found()

    return signed.repartition("tile").sortWithinPartitions("tile", "id", "n_shingles", "bitmap").mapInArrow(screen, "a long, b long")


def compared(filled: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between the set digests of each tile of ``filled(tile, id, text)``, in fixed order like ``screened``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, held, digests = None, [], []

        def found() -> pa.RecordBatch:
            pairs = list(tile_links(held, percent)) if len(held) > 1 else []
            return pa.record_batch({"a": pa.array([digests[i] for i, _ in pairs], pa.int64()), "b": pa.array([digests[j] for _, j in pairs], pa.int64())})

        for piece in slices(batches, "text"):
            hashes, counts, digest = shingle_sets(piece.column("text"), size)
            ends = np.cumsum(counts)
            for i, now in enumerate(piece.column("tile").to_pylist()):
                if now != tile:
                    if len(held) > 1:
                        yield found()
                    tile, held, digests = now, [], []
                held.append(hashes[ends[i] - counts[i] : ends[i]].copy())
                digests.append(int(digest[i].view(np.int64)))
        if len(held) > 1:
            yield found()

    return filled.repartition("tile").sortWithinPartitions("tile", "id", "text").mapInArrow(compare, "a long, b long")


def near_copy_groups(documents: DataFrame, size: int = 5, percent: int = 75, tile_words: int = 1 << 22) -> DataFrame:
    """``(doc_id, n_shingles, component_id, id)`` for every row of ``documents(doc_id, text)``.

    Words are runs of characters other than ASCII white space, with A-Z read
    as a-z.  A document's set holds its distinct ``size``-word shingles.  Two
    documents link when they share at least ``percent`` % of their union, and
    ``component_id`` is the smallest id reachable over links.

    A text that is null or has no words has an empty set and is alone.  Rows
    without an id are told apart by their text and get a negative component
    if no linked document has an id of its own; ``doc_id`` stays null for
    them, and ``id`` holds the key used instead.  Repeated rows are returned as often as they occur.  Other columns
    are ignored.  Sets are compared by 64-bit hashes of their shingles.
    """
    spark = documents.sparkSession
    texts = documents.select(document_key().alias("id"), F.col("doc_id").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parts = buckets(spark)
    common = spark.sparkContext.broadcast(_common_shingles(texts, size))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            hashes, counts, digests = shingle_sets(piece.column("text"), size)
            yield pa.record_batch({"id": piece.column("id"), "doc_id": piece.column("doc_id"), "n_shingles": counts.astype(np.int64), "digest": digests.view(np.int64), "bitmap": signatures(hashes, counts)})

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        held: list[tuple[np.ndarray, ...]] = []

        def flush() -> pa.RecordBatch:
            keys, docs, counts = (np.concatenate(x) for x in zip(*held, strict=True))
            part = (keys >> np.uint64(20)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            per = np.bincount(part.astype(np.int64), minlength=parts)
            used = np.flatnonzero(per)
            return pa.record_batch({"part": used.astype(np.int32), "keys": lists(keys[order].view(np.int64), per[used]), "docs": lists(docs[order], per[used]), "sizes": lists(counts[order], per[used])})

        for piece in slices(batches, "text"):
            hashes, counts, digests = shingle_sets(piece.column("text"), size, common.value)
            fresh = np.zeros(len(counts), bool)
            for i, digest in enumerate(digests.tolist()):
                if counts[i] and digest not in seen:
                    seen.add(digest)
                    fresh[i] = True
            posted = (counts - (percent * counts + 99) // 100 + (counts + 9) // 10) * fresh
            place = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
            keep = place < np.repeat(posted, counts)
            ids = piece.column("id").to_numpy()
            held.append((hashes[keep], np.repeat(ids, posted), np.repeat(counts, posted).astype(np.int32)))
            if sum(len(x[0]) for x in held) >= 1 << 20:
                yield flush()
                held = []
        if any(len(x[0]) for x in held):
            yield flush()

    described = stored(texts.mapInArrow(sets, "id long, doc_id long, n_shingles long, digest long, bitmap binary"), "sets")
    posted = texts.select("id", "text").mapInArrow(postings, "part int, keys array<long>, docs array<long>, sizes array<int>")
    members = posted.groupBy("part").applyInArrow(lambda table: _leaders(table, percent, parts), "part int, leaders array<long>, ids array<long>, sizes array<long>, times array<long>")
    members = stored(members.groupBy("part").applyInArrow(_met, "leader long, id long, size long, times long"), "members")
    # Partners have the first tenth of what they share among their posted shingles; the smaller one's tenth counts.
    met = members.groupBy("id", "size").agg(F.sum("times").alias("times"))
    likely = met.where(F.col("times") * 1000 >= F.col("size") * percent).select("id")
    members = stored(members.join(likely, "id").select("leader", "id", "size"), "likely")
    # A leader that follows others hands its documents to one of them, so that fewer are gathered twice.
    above = members.groupBy(F.col("id").alias("leader")).agg(F.min_by("leader", F.xxhash64("leader")).alias("above"))
    members = stored(members.join(above, "leader", "left").select(F.coalesce("above", "leader").alias("leader"), "id", "size").distinct(), "gathered")

    # Tiles grow with the corpus, so these joins shuffle at every size.
    signed = _tiles(members, percent, tile_words).hint("merge").join(described.where("n_shingles > 0").select("id", "n_shingles", "bitmap"), "id")
    alike = components(screened(signed, percent))
    groups = members.select("id", "size").distinct().join(alike, F.col("id") == F.col("node")).select(F.col("component").alias("leader"), "id", "size")
    tiles = _tiles(stored(groups, "groups"), percent, tile_words)

    filled = tiles.hint("merge").join(texts.select("id", "text"), "id").select("tile", "id", "text")
    group = components(compared(filled, size, percent))

    first = described.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    linked = first.join(group, first.digest == group.node, "left")
    lowest = linked.where("component is not null").groupBy("component").agg(F.min("first").alias("lowest"))
    classes = linked.join(lowest, "component", "left").where("copies > 1 or lowest is not null").select("digest", F.coalesce("lowest", "first").alias("class"))
    classes = stored(classes, "classes")
    return described.join(classes, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("class", "id")).otherwise(F.col("id")).alias("component_id"), "id"
    )


def without_near_copies(documents: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """``documents`` with one document of each group: the one with the smallest id.

    Rows without an id count as smaller than all others.  A row that occurs
    several times stays once.  Texts without words are all kept.
    """
    groups = near_copy_groups(documents, size, percent)
    copies = stored(groups.where("component_id <> id").select(F.col("id").alias("_row_id")).distinct(), "copies")
    kept = documents.withColumn("_row_id", document_key()).join(copies, "_row_id", "left_anti")
    if not groups.groupBy("id").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["_row_id", "text"])
    return kept.drop("_row_id")
