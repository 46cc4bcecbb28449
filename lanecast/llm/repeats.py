"""Removal of long passages that already occurred earlier in the corpus.

A passage of ``window`` words is removed wherever the same words also start
earlier.  Hashing and shuffling every window would move several times the
corpus, so the windows worth comparing are found by recompression first:

1. Words are the first symbols.  In each round a hash deals the symbols into
   left and right ones, and a left symbol followed by a right one is renamed
   as one pair.  Names are content hashes, so equal passages get the same
   names in every task, apart from a few words at either end.
2. After the last round every window still holds a symbol boundary that all
   its copies share.  The words around each boundary are posted; a boundary
   that no other place has rules its windows out.
3. Windows left over are compared by their own hash, and all but the first
   occurrence are removed.

A run of one repeated word is left as single symbols: a name that depends on
the run's length would differ between copies that cut the run short.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.llm.tables import buckets, document_key
from lanecast.llm.words import Words, flat, lists, mix, runs, slices

_POST = "part int, keys array<{}>, docs array<long>, places array<int>, known_docs array<long>, known_places array<int>"
_ANSWERS = "part int, docs array<long>, places array<int>"
_PLACES = "id long, places array<int>"


def rounds_for(window: int) -> tuple[int, int]:
    """Recompression rounds, and words to post on each side of a boundary.

    After r rounds a boundary depends on 2**(r-1) words on either side, and
    symbols have at most 2**r words.  The rounds are the most for which every
    window keeps a boundary with enough of its own words around it.
    """
    rounds = max(0, (window + 1).bit_length() - 2)
    return rounds, (window + 1 - (1 << rounds)) // 2


def boundaries(words: Words, rounds: int) -> np.ndarray:
    """Positions of words that begin a symbol after the given rounds."""
    names, at, rows = words.hashes, np.arange(len(words.hashes)), words.rows()
    for salt in range(rounds):
        left = (mix(names + np.uint64(salt)) & np.uint64(1)).astype(bool)
        pair = np.zeros(len(names), bool)
        pair[:-1] = left[:-1] & ~left[1:] & (rows[:-1] == rows[1:])
        joined = names.copy()
        joined[:-1][pair[:-1]] = mix(names[:-1][pair[:-1]] * np.uint64(3) + mix(names[1:][pair[:-1]]))
        keep = np.ones(len(names), bool)
        keep[1:] = ~pair[:-1]
        names, at, rows = joined[keep], at[keep], rows[keep]
    return at


def _answers(docs: np.ndarray, places: np.ndarray, parts: int) -> pa.Table:
    """Pack places by the part that gathers their document's answers."""
    part = (mix(docs.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((places, docs, part))
    counts = np.bincount(part, minlength=parts)
    used = np.flatnonzero(counts)
    return pa.table({"part": used.astype(np.int32), "docs": lists(docs[order], counts[used]), "places": lists(places[order], counts[used])})


def _by_document(table: pa.Table) -> pa.Table:
    """All places of each document in one row."""
    docs, places = flat(table, "docs", "places")
    ids, counts = np.unique(docs, return_counts=True)
    return pa.table({"id": ids, "places": lists(places[np.argsort(docs, kind="stable")], counts)})


def _post(found: list[tuple[np.ndarray, ...]], parts: int, every: bool) -> pa.RecordBatch:
    """Pack keyed places by part, one for each key.

    Places whose key repeats within this pack need no answer: they are known
    to be shared (``every``), or known not to come first.  They travel by
    document, so a key that is everywhere doesn't gather in one part.
    """
    keys, docs, places = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((places, docs, keys))
    keys, docs, places = keys[order], docs[order], places[order]
    # To rule places out, half of the hash is enough, besides the part it names.
    sent = (keys >> np.uint64(32)).astype(np.uint32).view(np.int32) if every else keys.view(np.int64)
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    again = ~first
    if every:
        again[:-1] |= ~first[1:]
    else:
        again[1:] &= (docs[1:] != docs[:-1]) | (places[1:] != places[:-1])
    columns: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for names, chosen, part in (
        (("keys", "docs", "places"), first, (keys & np.uint64(0xFFFFFFFF)) % np.uint64(parts)),
        (("known_docs", "known_places"), again, mix(docs.view(np.uint64)) % np.uint64(parts)),
    ):
        where = np.flatnonzero(chosen)
        where = where[np.lexsort((places[where], docs[where], part[where]))]
        counts = np.bincount(part[where].astype(np.int64), minlength=parts)
        for name in names:
            columns[name] = ({"keys": sent, "docs": docs, "known_docs": docs}.get(name, places)[where], counts)
    return pa.record_batch({"part": np.arange(parts, dtype=np.int32)} | {k: lists(v, n) for k, (v, n) in columns.items()})


def _posted(rows: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]], parts: int, every: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for piece in slices(batches, "text"):
            held.append(rows(piece))
            if sum(len(x[0]) for x in held) >= 1 << 20:
                yield _post(held, parts, every)
                held = []
        if any(len(x[0]) for x in held):
            yield _post(held, parts, every)

    return run


def _shared(table: pa.Table, parts: int) -> pa.Table:
    """Places whose key was posted more than once."""
    keys, docs, places, known, at = flat(table, "keys", "docs", "places", "known_docs", "known_places")
    order = np.argsort(keys)
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    shared = np.zeros(len(keys), bool)
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    return _answers(np.concatenate((docs[shared], known)), np.concatenate((places[shared], at)), parts)


def _later(table: pa.Table, parts: int) -> pa.Table:
    """Places whose key was also posted for an earlier place."""
    keys, docs, places, known, at = flat(table, "keys", "docs", "places", "known_docs", "known_places")
    order = np.lexsort((places, docs, keys))
    keys, docs, places = keys[order], docs[order], places[order]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    head = np.flatnonzero(first)[np.cumsum(first) - 1] if len(keys) else np.zeros(0, np.int64)
    later = (docs != docs[head]) | (places != places[head])
    return _answers(np.concatenate((docs[later], known)), np.concatenate((places[later], at)), parts)


def without_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for every row of ``documents(doc_id, text)``.

    Words are runs of characters other than ASCII white space.  A word is
    removed if it lies in a run of ``window`` words that also starts earlier:
    in a document with a smaller id, or before it in the same one.  ``kept``
    holds the other words, joined by one space.

    A null or empty text has no words and an empty ``kept``.  An id must name
    one text: a row given twice counts once and gets the same result twice.
    Rows without an id come before all others and are told apart by text.
    Windows are compared by 64-bit hashes.  Other columns are ignored.
    """
    rounds, around = rounds_for(window)
    parts = buckets(documents.sparkSession)
    texts = documents.select(document_key().alias("id"), F.col("doc_id").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def anchors(words: Words) -> np.ndarray:
        at = boundaries(words, rounds)
        rows = words.rows()[at]
        return at[(at - words.bounds[rows] >= around) & (words.bounds[rows + 1] - at >= around)]

    def surroundings(piece: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words = Words(piece.column("text"), lower=False)
        at = anchors(words)
        rows = words.rows()[at]
        keys = runs(words.hashes, at - around, at + around) if around else words.hashes[at]
        return keys, piece.column("id").to_numpy()[rows], (at - words.bounds[rows]).astype(np.int32)

    def windows(piece: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        piece = piece.filter(piece.column("places").is_valid())
        words = Words(piece.column("text"), lower=False)
        starts, keys = words.windows(window)
        shared = np.zeros(len(words.hashes) + 1, np.int64)
        places = piece.column("places")
        counts = places.value_lengths().to_numpy()
        at = places.flatten().to_numpy() + np.repeat(words.bounds[:-1], counts)
        shared[at[at < len(shared)]] = 1
        all_at = np.zeros(len(words.hashes) + 1, np.int64)
        all_at[anchors(words)] = 1
        # A window can only recur if every boundary well inside it does.
        alone = np.concatenate(([0], np.cumsum(all_at & ~shared & 1)))
        keep = alone[starts + window - around + 1] == alone[starts + around]
        starts, keys = starts[keep], keys[keep]
        rows = words.rows()[starts]
        return keys, piece.column("id").to_numpy()[rows], (starts - words.bounds[rows]).astype(np.int32)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            n_words, n_removed, kept = [], [], []
            for text, places in zip(piece.column("text"), piece.column("places"), strict=True):
                words = (text.as_py() or "").encode().split()
                n_words.append(len(words))
                if places.is_valid:
                    change = np.zeros(len(words) + window + 1, np.int64)
                    at = np.unique(places.values.to_numpy())
                    np.add.at(change, at, 1)
                    np.add.at(change, at + window, -1)
                    stays = np.cumsum(change)[: len(words)] == 0
                    words = [word for word, stay in zip(words, stays.tolist(), strict=True) if stay]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.record_batch({"doc_id": piece.column("doc_id"), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "kept": pa.array(kept, pa.string())})

    def with_places(asked: DataFrame, decide: Callable[[pa.Table, int], pa.Table]) -> DataFrame:
        answers = asked.groupBy("part").applyInArrow(lambda table: decide(table, parts), _ANSWERS)
        return texts.join(answers.groupBy("part").applyInArrow(_by_document, _PLACES), "id", "left")

    asked = texts.mapInArrow(_posted(surroundings, parts, True), _POST.format("int"))
    shared = with_places(asked, _shared)
    asked = shared.mapInArrow(_posted(windows, parts, False), _POST.format("long"))
    later = with_places(asked, _later)
    return later.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
