"""Prepares a text corpus for training, stage by stage.

Every stage works on all documents that the one before it kept.  Its result
is written as Parquet before the next stage reads it, so a run that loses
executors repeats no more than the stage at hand.

Null and empty texts are clean and pass every stage.  Repeated rows are near
copies of each other, so one stays.  Very long texts are judged whole.  Further
columns of the documents are kept; only the last stage's ``n_tokens``
and ``rate`` replace columns of those names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.llm.contamination import without_contamination
from lanecast.llm.mixing import mixing_rates
from lanecast.llm.near_copies import without_near_copies
from lanecast.llm.queries import LANGUAGE_SHARES, held_out, table
from lanecast.llm.secrets import without_live_secrets
from lanecast.llm.tables import decided, stored
from lanecast.llm.toxicity import with_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose text is more likely toxic than not."""
    labels = table(spark, sf_dir, "labels").where(~held_out())
    score = "_" + max(docs.columns, key=len)  # no column of the documents has this name
    return with_toxicity(docs, labels, score).where(F.col(score) < 0.5).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return without_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold much of a benchmark."""
    return without_contamination(docs, table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials that look live; examples copied everywhere stay."""
    return without_live_secrets(docs, F.concat_ws("/", "source", "lang"), F.col("source"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add how often to use each document for the languages to reach their target shares."""
    reviewed = docs.join(table(spark, sf_dir, "labels").select("doc_id"), "doc_id", "left_semi")
    rates = mixing_rates(docs, reviewed.select("doc_id", F.col("lang").alias("domain")), LANGUAGE_SHARES)
    return decided(docs.drop("n_tokens", "rate"), rates.select("id", "digest", "n_tokens", "rate"))


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix_languages),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the result has a rate for each document left."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
