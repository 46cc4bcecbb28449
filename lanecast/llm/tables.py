"""Intermediate tables and row identity for the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.session import shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps start from the written files, so a lost executor doesn't
    repeat the work before them.  Each call writes to a folder of its own.
    """
    path = f"{shared_dir(df.sparkSession)}/corpus-{uuid.uuid4().hex}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """The document's id; a row without one gets a negative key from its text."""
    return F.coalesce(F.col(doc_id).cast("long"), -F.abs(F.xxhash64(F.col(text))) - 1)


def buckets(spark: SparkSession) -> int:
    """How many parts to spread hashed keys over: follows the session's shuffle size."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def decided(documents: DataFrame, decisions: DataFrame, how: str = "left") -> DataFrame:
    """Join ``decisions`` to the rows of ``documents`` that they were made for.

    ``decisions`` has ``id`` and ``digest`` as the operators return them: the
    document's key and the hash of its text.  A repeated row gets the decision
    each time it occurs.
    """
    decisions = decisions.dropDuplicates(["id", "digest"]).withColumnsRenamed({"id": "_row_id", "digest": "_row_digest"})
    keyed = documents.withColumns({"_row_id": document_key(), "_row_digest": F.xxhash64(F.col("text"))})
    return keyed.join(decisions, ["_row_id", "_row_digest"], how).drop("_row_id", "_row_digest")
