"""Line-oriented user inputs: seed players and typed player handles.

Both arrive as text files typed by people, one item per line, or as tables of
``(line_id, line)``; :func:`read_lines` turns a text file into that shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_EDGE_SPACE = r"^\s+|\s+$"
_EDGE_BLANKS = r"^[ \t]+|[ \t]+$"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file as ``(line_id, line)``; ``line_id`` is unique and increases in file order.

    The ids come from each line's split and position, so numbering needs no
    shuffle and no single task; they are not necessarily consecutive.
    """
    text = spark.read.text(path)
    return text.select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))


def seed_line_players(seed_lines: DataFrame) -> DataFrame:
    """``(line_id, puuid)`` of the lines that name a player: cut at the first '#', trimmed, not blank."""
    text = F.regexp_replace(F.regexp_replace(F.col("line"), r"(?s)#.*", ""), _EDGE_SPACE, "")
    return seed_lines.select("line_id", text.alias("puuid")).filter(F.col("puuid") != "")


def seed_set(seed_lines: DataFrame, require_rows: bool = True) -> DataFrame:
    """Distinct seed players: each line cut at its first '#', then trimmed.

    Blank results are dropped; case is kept.  An empty set is an error when
    ``require_rows`` (checked with one small action).
    """
    seeds = seed_line_players(seed_lines).select("puuid").distinct()
    if require_rows and seeds.isEmpty():
        raise ValueError("the seed list is empty")
    return seeds


def read_handles(handle_lines: DataFrame) -> DataFrame:
    """Typed handles ``game_name#tag_line`` as ``(line_id, game_name, tag_line)``.

    Blank lines and lines whose first non-space character is '#' are skipped.
    The line splits at its first '#'; without one, name and tag are both the
    whole line.  Spaces and tabs around both parts are removed.
    """
    line = F.col("line")
    stripped = F.regexp_replace(line, _EDGE_SPACE, "")
    kept = handle_lines.filter((stripped != "") & ~stripped.startswith("#"))
    has_hash = F.instr(line, "#") > 0
    name = F.when(has_hash, F.substring_index(line, "#", 1)).otherwise(line)
    tag = F.when(has_hash, F.expr("substring(line, instr(line, '#') + 1)")).otherwise(line)
    return kept.select(
        "line_id",
        F.regexp_replace(name, _EDGE_BLANKS, "").alias("game_name"),
        F.regexp_replace(tag, _EDGE_BLANKS, "").alias("tag_line"),
    )
