"""Token counts with a digest cache.

A count depends only on a text and a tokenizer.  Counts are kept in a table
keyed by the digests of both; only texts without an entry are encoded, each
once, and their counts are appended.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lanecast.llm.words import slices

CACHE = "tokenizer string, content string, n_tokens long"
# How byte-level tokenizers cut a text before encoding.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(1)
def counter(definition: bytes):
    """A function from text to token count for a tokenizer's JSON definition.

    Plain byte-level BPE runs on the faster of two libraries with the same
    results.  Strings of special tokens count as one token each.
    """
    spec = json.loads(definition)
    plain = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
    if spec["pre_tokenizer"] != plain or spec.get("normalizer") or spec["model"]["type"] != "BPE" or spec["model"].get("ignore_merges"):
        tokenizer = Tokenizer.from_str(definition.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    letters = _byte_letters()
    ranks = {bytes([b]): b for b in range(256)}
    for merge in spec["model"]["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        ranks[bytes(letters[c] for c in left + right)] = len(ranks)
    special = {t["content"]: len(ranks) + i for i, t in enumerate(spec["added_tokens"])}
    encoding = tiktoken.Encoding("corpus", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: len(encoding.encode(text, allowed_special="all"))


def count_tokens(documents: DataFrame, tokenizer_file: str, cache_dir: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``documents(doc_id, text)``.

    ``tokenizer_file`` is a tokenizer's JSON definition; no begin, end or
    padding tokens are added and nothing is cut off.  ``cache_dir`` is a
    folder that all executors reach.  It is created if missing, and a later
    call with the same folder encodes only texts that are new to it.

    A null text counts as empty, with no tokens.  Repeated rows are counted
    once and returned as often as they occur.  Other columns are ignored.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, "rb") as file:
        definition = file.read()
    version = hashlib.sha256(definition).hexdigest()
    shared = spark.sparkContext.broadcast(definition)
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    keyed = texts.withColumn("content", F.sha2("text", 256))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(shared.value)
        for piece in slices(batches, "text"):
            yield pa.record_batch({"content": piece.column("content"), "n_tokens": pa.array([count(t) for t in piece.column("text").to_pylist()], pa.int64())})

    missing = keyed.select("content", "text")
    try:
        known = spark.read.schema(CACHE).parquet(cache_dir).where(F.col("tokenizer") == version)
        missing = missing.join(known, "content", "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    missing = missing.groupBy("content").agg(F.first("text").alias("text"))
    counted = missing.mapInArrow(encode, "content string, n_tokens long")
    counted.select(F.lit(version).alias("tokenizer"), "content", "n_tokens").write.mode("append").parquet(cache_dir)

    counts = spark.read.schema(CACHE).parquet(cache_dir).where(F.col("tokenizer") == version)
    counts = counts.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    return keyed.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes")).join(counts, "content").select("doc_id", "n_bytes", "n_tokens")
