"""Writers for the tables the jobs produce."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from lanecast.session import shared_dir


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table folder.

    The default refuses to replace an existing folder; pass ``mode='overwrite'``
    to replace a table you own.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV with a header row; empty strings stay empty, values are not trimmed."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("emptyValue", "")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder below the shared folder and read back.

    Cuts the lineage of iterative jobs: a lost executor repeats work from the
    last written table only.
    """
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
