"""The corpus operators over a folder of Parquet tables, with production settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.llm import neighbours, pages
from lanecast.llm.clusters import clustered
from lanecast.llm.contamination import contamination
from lanecast.llm.licences import licence_notices
from lanecast.llm.mixing import mixing_rates
from lanecast.llm.near_copies import near_copy_groups
from lanecast.llm.repeats import without_repeats
from lanecast.llm.secrets import PATTERNS, secret_spans
from lanecast.llm.tokens import count_tokens
from lanecast.llm.toxicity import with_toxicity
from lanecast.llm.warc import read_archives, write_archives
from lanecast.session import shared_dir

# Target share of tokens by language.
LANGUAGE_SHARES = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document come from benchmark items, and from which."""
    found = contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return near_copy_groups(table(spark, tables_dir, "documents")).drop("id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the passages of 20 words and more that occurred before, as a digest."""
    cut = without_repeats(table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the largest cosine for every fiftieth vector."""
    vectors = table(spark, tables_dir, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens.

    The tokenizer lies in the folder that ``TOKENIZER_DIR`` names.  Each call
    starts an empty cache; pass a lasting folder to ``count_tokens`` to keep counts.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(table(spark, tables_dir, "documents"), tokenizer, f"{shared_dir(spark)}/token-counts-{uuid.uuid4().hex}")
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return pages.main_text(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, with how many look live rather than copied examples."""
    found = secret_spans(table(spark, tables_dir, "documents"), F.concat_ws("/", "source", "lang"), F.col("source"))
    order = F.create_map(*(F.lit(x) for i, (kind, *_) in enumerate(PATTERNS) for x in (kind, i)))
    ordered = F.array_sort(F.transform("secrets", lambda s: F.struct(s.start.alias("start"), order[s.kind].alias("rank"), s.end.alias("end"), s.kind.alias("kind"))))
    name = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(name(F.filter(ordered, lambda s: s.kind.isin("assign", "access", "hex"))), 256).alias("base_sha256"),
        name(ordered).alias("spans"),
        F.size(F.filter("secrets", lambda s: s.live)).cast("long").alias("n_live"),
    )


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that the languages reach their target shares.

    Documents with a row in ``labels`` were reviewed, so their language is trusted.
    """
    documents = table(spark, tables_dir, "documents")
    reviewed = documents.join(table(spark, tables_dir, "labels").select("doc_id"), "doc_id", "left_semi")
    return mixing_rates(documents, reviewed.select("doc_id", F.col("lang").alias("domain")), LANGUAGE_SHARES).drop("id", "digest")


def held_out() -> Column:
    """A fifth of the documents, by checksum of their id, never used to learn labels."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside a held-out fifth."""
    labels = table(spark, tables_dir, "labels").where(~held_out())
    scores = with_toxicity(table(spark, tables_dir, "documents").select("doc_id", "text"), labels, "score")
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence families that each document's paragraphs grant."""
    found = licence_notices(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.array_sort(F.array_distinct(F.col("notices.family"))).alias("families"), "notices")


def centroid_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty clusters of the vectors, with the distance of each and the inertia of its cluster."""
    found = clustered(table(spark, tables_dir, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page as its record in WARC files says, after writing and reading them."""
    folder = f"{shared_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(table(spark, tables_dir, "pages"), folder, "2026-05-01T00:00:00Z")
    records = read_archives(spark, folder, payloads=False).where("problem is null")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
