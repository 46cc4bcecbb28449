"""One stored copy per match, the player-match graph and the match table.

The landing folders hold some matches more than once (backfills, renamed
copies).  The archive keeps one document per ``match_id`` - the copy with the
smallest ``source_path`` - so that cohort sampling and coverage figures count
each match once.  Extraction itself does not de-duplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanecast.functions.scalars import fit_int
from lanecast.sources.matches import player_level
from lanecast.sources.sinks import written

# A landing file is known by its path and landing time.
FILE_KEY = ["source_path", "landed_at"]
ARCHIVE_COLUMNS = ("match_id", "source_path", "game_creation", "queue_id", "payload")


def distinct_matches(matches: DataFrame, order: tuple[str, ...] = ("source_path",)) -> DataFrame:
    """Player-level documents, one per ``match_id``: the smallest ``source_path``, or other ``order``, wins.

    Keeps every column of ``matches``.  Most ids are stored once, and their
    documents stay where they are: only ids are shuffled to find the others,
    whose documents alone are compared and written aside.
    """
    docs = player_level(matches)
    repeated = written(docs.groupBy("match_id").count().filter("count > 1").select("match_id"), "repeated_ids")
    others = [c for c in docs.columns if c not in ("match_id", "source_path")]
    best = F.min_by(F.struct("source_path", *others), F.struct(*order))
    chosen = docs.join(repeated, "match_id", "left_semi").groupBy("match_id").agg(best.alias("d")).select("match_id", "d.*")
    once = docs.join(repeated, "match_id", "left_anti")
    return once.select("match_id", "source_path", *others).unionByName(written(chosen, "repeated_matches"))


def archive_table(archived: DataFrame) -> DataFrame:
    """Archive rows: id, path, creation time and queue (NULL unless integers), payload."""
    return archived.select(
        "match_id",
        "source_path",
        F.col("info.gameCreation").alias("game_creation"),
        fit_int(F.col("info.queueId"), "int", None).alias("queue_id"),
        "payload",
    )


def ranked_copies(files: DataFrame) -> DataFrame:
    """``(match_id, source_path, landed_at, document, rank)``: rank 1 is the copy to store for each match.

    The latest landed file wins, then the smallest path.  Only these narrow
    columns are compared; ``document`` numbers the rows of ``files``.
    """
    newest = Window.partitionBy("match_id").orderBy(F.desc("landed_at"), "source_path", "document")
    return player_level(files).select("match_id", "source_path", "landed_at", "document", F.row_number().over(newest).alias("rank"))


def participation_edges(archived: DataFrame) -> DataFrame:
    """Player-match edges from ``metadata.participants`` of archived documents.

    One row per string entry (an empty string is kept) with its 0-based
    position; non-string entries give no row.
    """
    rows = archived.select(
        "match_id",
        F.col("info.gameCreation").alias("game_creation"),
        F.posexplode_outer("metadata.participants").alias("pos", "puuid"),
    )
    return rows.filter(F.col("puuid").isNotNull()).select(
        "match_id", F.col("pos").cast("int").alias("pos"), "puuid", "game_creation"
    )


def unique_edges(edges: DataFrame) -> DataFrame:
    """One edge per ``(puuid, match_id)``, at its smallest position."""
    return edges.groupBy("puuid", "match_id").agg(F.min("pos").alias("pos"), F.first("game_creation").alias("game_creation"))


def match_table(archived: DataFrame) -> DataFrame:
    """One row per stored match with its queue and creation time (0 when missing)."""
    return archived.select(
        "match_id",
        fit_int(F.col("info.queueId")).alias("queue_id"),
        F.coalesce(F.col("info.gameCreation"), F.lit(0).cast("bigint")).alias("game_creation"),
    )


def unseen(df: DataFrame, seen: DataFrame, key: str | list[str]) -> DataFrame:
    """Rows of ``df`` whose key is not in ``seen``."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.join(seen.select(*keys).distinct(), keys, "left_anti")


def new_files(files: DataFrame, new: DataFrame) -> DataFrame:
    """The rows of landing table ``files`` that ``new`` lists by :data:`FILE_KEY`.

    Their landing times bound the scan, so that payloads of older files are
    neither read nor shuffled.
    """
    first, last = new.agg(F.min("landed_at"), F.max("landed_at")).first()
    span = F.col("landed_at").between(F.lit(first), F.lit(last)) if first is not None else F.lit(False)
    return files.filter(span).join(new, FILE_KEY, "left_semi")
