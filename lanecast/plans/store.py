"""The match store: stored matches at a lasting place, kept up to date as files land.

Matches are dealt over a fixed number of buckets by a hash of their id, the
same in every table.  A refresh parses only files it hasn't taken before and
writes anew only the buckets that their matches fall into.  Last, it adds a
version: one row that lists the folder of every bucket.  Readers follow the
newest version and so see either all of a refresh or nothing of it.  After a
crash the store is as before, and the next refresh takes the same files again.

One refresh may run at a time.  Folders of earlier versions stay, for readers
that are still at work on them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.operators.archive import FILE_KEY, new_files, ranked_copies, unseen
from lanecast.operators.extract import player_match, team_match
from lanecast.operators.profiles import form_profiles, form_totals, recent_history
from lanecast.sources.matches import is_json_file, parse_matches, player_level

_VERSION = "version long, tables map<string,map<int,string>>"
_COPIES = "match_id string, source_path string, landed_at timestamp, version long"
_FILES = "source_path string, landed_at timestamp, reject_reason string"


class MatchStore:
    """Tables of a store below ``path``.

    ``files``: every file taken, with the reason if it was set aside.
    ``copies``: each match with the file it comes from and the version that
    brought it.  ``player`` and ``team``: the rows of those copies.

    ``buckets`` must stay the same for a store.  Take more of them than a
    usual refresh has matches and it leaves most of the store alone.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets

    def _current(self) -> tuple[int, dict[str, dict[int, str]]]:
        try:
            versions = self.spark.read.schema(_VERSION).parquet(f"{self.path}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        newest = versions.orderBy(F.desc("version")).first()
        return (newest.version, newest.tables) if newest else (0, {})

    def version(self) -> int:
        """Number of the newest complete version; 0 for an empty store."""
        return self._current()[0]

    def table(self, name: str, buckets: list[int] | None = None) -> DataFrame:
        """A table as of the newest version, or only some of its buckets."""
        folders = {b: f for b, f in self._current()[1].get(name, {}).items() if buckets is None or b in buckets}
        if not folders:
            return self.spark.createDataFrame([], {"copies": _COPIES, "files": _FILES}.get(name) or self._schema(name))
        return self.spark.read.parquet(*[f"{folder}/bucket={b}" for b, folder in folders.items()])

    def _schema(self, name: str):
        empty = parse_matches(self.spark.createDataFrame([], "source_path string, landed_at timestamp, payload string"))
        return {"player": player_match, "team": team_match}[name](empty).schema

    def _bucket(self, key: str):
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def _write(self, name: str, rows: DataFrame, key: str) -> dict[int, str]:
        """Write the buckets of ``rows`` to a new folder; large ones are split over several tasks."""
        folder = f"{self.path}/{name}/{uuid.uuid4().hex}"
        dealt = rows.withColumn("bucket", self._bucket(key)).hint("rebalance", F.col("bucket"))
        dealt.write.partitionBy("bucket").parquet(folder)
        found = self.spark.read.schema("bucket int").parquet(folder).distinct().collect()
        return {r.bucket: folder for r in found}

    def _take(self, files: DataFrame, tables: dict) -> tuple[str, DataFrame, DataFrame] | None:
        """Parse the files that are new to the store: a working folder, their list and their documents; None without any."""
        new = files.select(*FILE_KEY)
        if tables:
            new = unseen(new, self.table("files"), FILE_KEY)
        listed = f"{self.path}/new/{uuid.uuid4().hex}"
        new.write.parquet(f"{listed}/files")
        new = self.spark.read.parquet(f"{listed}/files")
        if new.isEmpty():
            return None
        parsed = parse_matches(new_files(files, new) if tables else files, keep_payload=False)
        parsed.withColumn("document", F.monotonically_increasing_id()).write.parquet(f"{listed}/parsed")
        return listed, new, self.spark.read.parquet(f"{listed}/parsed")

    def _publish(self, version: int, tables: dict[str, dict[int, str]]) -> None:
        # One row in one file: it appears whole or not at all.
        self.spark.createDataFrame([(version, tables)], _VERSION).coalesce(1).write.mode("append").parquet(f"{self.path}/versions")

    def refresh(self, files: DataFrame) -> int:
        """Take the rows of landing table ``files`` that are new to the store; returns the version then.

        A newly landed copy of a match replaces the stored one with its player
        and team rows.  Among new copies the latest wins, then the smallest
        path.  Without new files nothing changes.
        """
        number, tables = self._current()
        version = number + 1
        taken = self._take(files, tables)
        if taken is None:
            return number
        listed, new, parsed = taken
        ranked_copies(parsed).write.parquet(f"{listed}/copies")
        ranked = self.spark.read.parquet(f"{listed}/copies")
        copies = ranked.filter("rank = 1").select("match_id", *FILE_KEY, F.lit(version).cast("long").alias("version"))

        reasons = parsed.select(*FILE_KEY, F.col("reject_player").alias("_reason")).distinct()
        reason = F.when(is_json_file(F.col("source_path")), F.col("_reason")).otherwise("other_type")
        taken = new.distinct().join(reasons, FILE_KEY, "left").select(*FILE_KEY, reason.alias("reject_reason"))
        touched = [r.bucket for r in copies.select(self._bucket("match_id").alias("bucket")).distinct().collect()]
        # Most matches land once.  Naming the few copies left out lets all other documents stay where they are.
        documents = player_level(parsed).join(ranked.filter("rank > 1").select("document"), "document", "left_anti")
        changed = {"copies": copies, "player": player_match(documents), "team": team_match(documents)}
        merged = {}
        for name, rows in changed.items():
            stored = tables.get(name, {})
            if any(b in stored for b in touched):
                rows = unseen(self.table(name, touched), copies, "match_id").unionByName(rows)
            merged[name] = {b: f for b, f in stored.items() if b not in touched} | self._write(name, rows, "match_id")
        # The list of files only grows; its buckets are told apart by version.
        merged["files"] = self._files(tables.get("files", {}), taken, version)
        self._publish(version, merged)
        return version

    def _files(self, before: dict[int, str], taken: DataFrame, version: int) -> dict[int, str]:
        folder = f"{self.path}/files/{uuid.uuid4().hex}"
        taken.withColumn("bucket", F.lit(version)).write.partitionBy("bucket").parquet(folder)
        return before | {version: folder}


class ProfileStore(MatchStore):
    """Players' recent form at a lasting place, kept up to date as files land.

    Table ``form`` holds sums per player, role and creation time, of the
    latest ``history_size`` times only.  Sums of new files are added to them,
    so a refresh never reads older files again, and writes anew only the
    buckets of players who played.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64, history_size: int = 10, min_matches: int = 5):
        super().__init__(spark, path, buckets)
        self.history_size, self.min_matches = history_size, min_matches

    def _schema(self, name: str):
        return form_totals(self.spark.createDataFrame([], super()._schema("player"))).withColumn("version", F.lit(0).cast("long")).schema

    def refresh(self, files: DataFrame) -> int:
        """Add the games of the files that are new to the store; returns the version then."""
        number, tables = self._current()
        version = number + 1
        taken = self._take(files, tables)
        if taken is None:
            return number
        listed, new, parsed = taken
        form_totals(player_match(parsed)).withColumn("version", F.lit(version).cast("long")).write.parquet(f"{listed}/form")
        form = self.spark.read.parquet(f"{listed}/form")
        touched = [r.bucket for r in form.select(self._bucket("puuid").alias("bucket")).distinct().collect()]
        stored = tables.get("form", {})
        if any(b in stored for b in touched):
            form = self.table("form", touched).unionByName(form)
        merged = {b: f for b, f in stored.items() if b not in touched} | self._write("form", recent_history(form, self.history_size), "puuid")
        known = new.distinct().withColumn("reject_reason", F.lit(None).cast("string"))
        self._publish(version, {"form": merged, "files": self._files(tables.get("files", {}), known, version)})
        return version

    def profiles(self, since: int = 0) -> DataFrame:
        """The profiles as of the newest version; ``new_games`` counts games that came after version ``since``."""
        return form_profiles(self.table("form"), self.min_matches, F.col("version") > since)
