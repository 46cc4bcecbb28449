"""Toxicity scores that see through disguised spelling.

Writers hide abuse as ``1d10t``, ``s t u p i d`` or ``looooser``.  Such tokens
are treated as words sent over a noisy channel: every character stands for
one or more letters, and the Viterbi path through them that is likeliest
under a character model of the corpus is taken as the word meant.  A logistic
regression over words and word beginnings then scores the restored text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lanecast.llm.tables import stored
from lanecast.llm.words import slices

# Letters that a character is used for in disguised spelling.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
_CODES = 28  # letters a-z, anything between words, and other letters
_SIGNS = "".join(map(re.escape, STANDS_FOR))
# Whatever can't belong to the disguise bounds it: white space, quotes, brackets, hyphens and so on.
_SWAPPED = re.compile(rf"(?<![^\W_])(?<![{_SIGNS}])[a-z{_SIGNS}]{{3,}}+(?![^\W_])")
# The letter of a contraction ("it's", "i'm") isn't part of a spelled-out word beside it.
_SPACED = re.compile(r"(?<![^\W_])(?<![^\W_]['’])(?:[^\W_]([ ._*-]))(?:[^\W_]\1)+[^\W_](?![^\W_]|['’](?!s\b)[^\W_])")
_TRIPLE = re.compile(r"([^\W\d_])\1\1")
_WORD = re.compile(r"[^\W\d_]+")


def _letter_codes(data: np.ndarray) -> np.ndarray:
    codes = np.zeros(256, np.int64)
    codes[97:123] = codes[65:91] = np.arange(1, 27)
    codes[128:] = 27
    return codes[data]


def letter_model(texts: DataFrame) -> np.ndarray:
    """Log probability of each letter after two others, from all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_CODES**3, np.int64)
        for piece in slices(batches, "text"):
            data = " ".join(t or "" for t in piece.column("text").to_pylist()).encode()
            codes = _letter_codes(np.frombuffer(data, np.uint8))
            if len(codes) > 2:
                total += np.bincount(codes[:-2] * _CODES**2 + codes[1:-1] * _CODES + codes[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch({"letters": seen, "n": total[seen]})

    rows = texts.select("text").mapInArrow(count, "letters long, n long").groupBy("letters").agg(F.sum("n").alias("n")).toArrow()
    table = np.full(_CODES**3, 0.1)
    table[rows.column("letters").to_numpy()] += rows.column("n").to_numpy()
    table = table.reshape(_CODES, _CODES, _CODES)
    return np.log(table / table.sum(2, keepdims=True))


def decode(token: str, model: np.ndarray) -> str:
    """The likeliest word behind a disguised one.

    Each character offers the letters that it can stand for.  A run of three
    or more of one letter may be a single or a double letter.
    """
    steps: list[tuple[str, ...]] = []
    for run in re.finditer(r"(.)\1*", token):
        options = tuple(STANDS_FOR.get(run[1], run[1]))
        times = len(run[0])
        steps += [options] * min(times, 2)
        if times > 2:
            steps[-1] = (*options, "")
    code = {c: i for i, c in enumerate("abcdefghijklmnopqrstuvwxyz", 1)}
    # Of each pair of last letters the best path, as a chain of letters from the end.
    best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
    for options in steps:
        following: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (score, path) in best.items():
            for letter in options:
                state = (b, code.get(letter, 27)) if letter else (a, b)
                now = score + (float(model[a, b, state[1]]) if letter else -1.0)
                if state not in following or now > following[state][0]:
                    following[state] = (now, (letter, path) if letter else path)
        best = following
    _, _, path = max((score + float(model[a, b, 0]), (a, b), path) for (a, b), (score, path) in best.items())
    letters = []
    while path:
        letter, path = path
        letters.append(letter)
    return "".join(reversed(letters))


def restorer(model: np.ndarray):
    """A function that returns a text in lower case with disguised words restored."""
    remembered = lru_cache(1 << 16)(lambda token: decode(token, model))

    def restored(token: str) -> str:
        return remembered(token) if len(token) < 100 else decode(token, model)

    def spelled(letters: str) -> str:
        # "a" and "i" before a spelled-out word may be words of their own.
        return restored(letters) + (f" {letters[0]} {restored(letters[1:])}" if letters[0] in "ai" else "")

    def swapped(run: str) -> str:
        # Signs of punctuation at the end aren't part of the word.
        token = run.rstrip("(!|+")
        if len(token) < 3 or token.isalpha() or not re.search("[a-z]", token):
            return run
        # A bracket or bar before a word may stand for a letter or for itself.
        bare = token.lstrip("(!|+")
        return restored(token) + (f" {restored(bare)}" if bare != token else "") + run[len(token) :]

    def stretched(text: str) -> str:
        parts, at = [], 0
        for found in _TRIPLE.finditer(text):
            if found.start() < at:
                continue
            # The word around the tripled letter; no letter is looked at twice.
            start = found.start()
            while start > at and _WORD.match(text[start - 1]):
                start -= 1
            end = _WORD.match(text, found.start()).end()
            parts += [text[at:start], restored(text[start:end])]
            at = end
        return "".join(parts) + text[at:]

    def restore(text: str) -> str:
        text = text.lower()
        text = _SPACED.sub(lambda m: spelled(m[0][::2]), text)
        text = _SWAPPED.sub(lambda m: swapped(m[0]), text)
        return stretched(text)

    return restore


def features(text: str) -> set[str]:
    """The distinct words of a text and their beginnings.

    ``stem*`` is a beginning of 4 to 7 letters with more behind it, and
    ``stem**`` one of 4 letters that several distinct words share.
    """
    words = set(_WORD.findall(text))
    found = set(words)
    for n in (5, 6, 7):
        found.update([w[:n] + "*" for w in words if len(w) > n])
    for stem, times in Counter([w[:4] for w in words if len(w) > 4]).items():
        found.add(stem + "*")
        if times > 1:
            found.add(stem + "**")
    return found


def with_toxicity(documents: DataFrame, labels: DataFrame, column: str = "toxicity", sample: int = 20_000, vocabulary: int = 4096) -> DataFrame:
    """``documents(doc_id, text)`` with a toxicity score in ``column``.

    ``labels(doc_id, toxic)`` marks some documents with 1 or 0.  The score is
    between 0 and 1 and higher where label 1 is likelier.  The classifier is
    fitted on at most ``sample`` labelled documents, drawn by a hash of their
    id, and on the ``vocabulary`` features that tell the labels apart best.
    The character model counts every text.

    A null text scores like an empty one.  Long texts are read whole, in time
    in proportion to their length, and so are words of any length.  Repeated rows score alike.  Labels
    that are null or belong to no document are ignored; without examples of
    both labels every score is 0.  Other columns stay as they are; one that is
    named like ``column`` is replaced.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    model = letter_model(texts)
    marked = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = marked.orderBy(F.xxhash64("doc_id"), "toxic").limit(sample)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = restorer(model)
        for piece in slices(batches, "text"):
            yield pa.record_batch({"toxic": piece.column("toxic"), "text": pa.array([restore(t or "") for t in piece.column("text").to_pylist()], pa.string())})

    examples = stored(texts.join(F.broadcast(drawn), "doc_id").select("toxic", "text").mapInArrow(read, "toxic int, text string"), "examples")
    totals = {r.toxic: r["count"] for r in examples.groupBy("toxic").count().collect()}
    weights: dict[str, float] = {}
    base = 0.0

    if len(totals) == 2:

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = (Counter(), Counter())
            for batch in batches:
                for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist(), strict=True):
                    seen[toxic].update(features(text))
            yield pa.record_batch({"feature": pa.array(list(seen[1]), pa.string()), "n1": pa.array(list(seen[1].values()), pa.int64()), "n0": pa.array([seen[0][f] for f in seen[1]], pa.int64())})
            rest = [f for f in seen[0] if f not in seen[1] and seen[0][f] > 1]
            yield pa.record_batch({"feature": pa.array(rest, pa.string()), "n1": pa.array([0] * len(rest), pa.int64()), "n0": pa.array([seen[0][f] for f in rest], pa.int64())})

        counts = examples.mapInArrow(count, "feature string, n1 long, n0 long").groupBy("feature").agg(F.sum("n1").alias("n1"), F.sum("n0").alias("n0"))
        ones, zeros = totals[1], totals[0]
        expected = (F.col("n1") + F.col("n0")) * (ones / (ones + zeros))
        gain = F.col("n1") * F.log(F.col("n1") / expected) + F.when(F.col("n0") > 0, F.col("n0") * F.log(F.col("n0") / (F.col("n1") + F.col("n0") - expected))).otherwise(0.0)
        telling = counts.where((F.col("n1") > 1) & (F.col("n1") > expected)).orderBy(gain.desc(), "feature").limit(vocabulary)
        chosen = sorted(r.feature for r in telling.select("feature").collect())
        if chosen:
            known = set(chosen)

            def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    yield pa.record_batch({"label": batch.column("toxic"), "found": pa.array([sorted(features(t) & known) for t in batch.column("text").to_pylist()], pa.list_(pa.string()))})

            rows = stored(examples.mapInArrow(find, "label int, found array<string>"), "found").coalesce(4)
            vectors = CountVectorizerModel.from_vocabulary(chosen, "found", "features", binary=True, minTF=1.0)
            fitted = LogisticRegression(maxIter=60, regParam=0.0002, elasticNetParam=0.5, standardization=False).fit(vectors.transform(rows).cache())
            weights = {f: float(w) for f, w in zip(chosen, fitted.coefficients, strict=True) if w}
            base = float(fitted.intercept)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore, known = restorer(model), set(weights)
        for piece in slices(batches, "text"):
            total = np.array([base + sum(weights[f] for f in sorted(features(restore(t or "")) & known)) for t in piece.column("text").to_pylist()])
            scores = 1 / (1 + np.exp(-total)) if len(totals) == 2 else np.zeros(len(total))
            yield pa.record_batch([*piece.columns, pa.array(scores)], names=[*piece.schema.names, column])

    rest = documents.drop(column)
    return rest.mapInArrow(score, StructType([*rest.schema.fields, StructField(column, DoubleType())]))
