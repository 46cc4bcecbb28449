"""Stage tables of one run: written once, then read by every later job.

The pipeline hands data from stage to stage through Parquet tables, as a data
team would: parsing JSON is the expensive step, so the typed match documents
are written once and every extractor and report reads that table.  Writing a
stage also cuts the lineage, so a lost executor recomputes from the last
written table instead of re-parsing the landing files.

A workspace lives in a new folder below the session's shared folder
(``spark.checkpoint.dir``).  Tables are keyed by name within one state of a
source folder: when files are added, changed or removed there, the next job
starts a new workspace and so sees them.  Parsed landing files carry over, so
only files that are new to the landing table are parsed.  A workspace never
writes outside its own folder.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lanecast.operators.archive import FILE_KEY, new_files, unseen
from lanecast.session import apply_recommended_conf, ensure_checkpoint_dir

_WORKSPACES: dict[tuple[str, str], tuple[tuple, "Workspace"]] = {}


class Workspace:
    """Named stage tables derived from one folder of source tables."""

    def __init__(self, spark: SparkSession, source_dir: str, previous: Workspace | None = None):
        apply_recommended_conf(spark)
        base = ensure_checkpoint_dir(spark)
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.root = f"{base}/lanecast-run-{uuid.uuid4().hex}"
        self._tables: dict[str, str] = {}
        # Folders of parsed landing files by table; those of an earlier state of the source folder are a start.
        self._parsed: dict[str, tuple[list[str], bool]] = {name: (folders, False) for name, (folders, _) in previous._parsed.items()} if previous else {}
        # Results that are not tables, such as fitted models and cohort walks.
        self.memo: dict[str, object] = {}

    def source(self, name: str) -> DataFrame:
        """A source table of the folder, e.g. ``match_files``."""
        return self.spark.read.parquet(f"{self.source_dir}/{name}.parquet")

    def path(self, name: str) -> str:
        """Folder of stage table ``name`` inside this workspace."""
        return f"{self.root}/{name}"

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Stage table ``name``, building and writing it on first use."""
        if name not in self._tables:
            path = self.path(name)
            build().write.mode("overwrite").parquet(path)
            self._tables[name] = path
        return self.spark.read.parquet(self._tables[name])

    def parsed(self, name: str, parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """The files of landing table ``name``, each parsed once and stored.

        A file is known by its path and landing time.  Files parsed for an
        earlier state of the source folder are not parsed again, unless some
        of them are gone or landed anew: then all are.
        """
        folders, current = self._parsed.get(name, ([], False))
        if not current:
            files = self.source(name)
            known = self.spark.read.parquet(*folders) if folders else None
            if known is not None and unseen(known, files, FILE_KEY).isEmpty():
                files = new_files(files, self.table(f"{name}_new", lambda: unseen(files.select(*FILE_KEY), known, FILE_KEY)))
            else:
                folders = []
            folders = [*folders, self.new_folder(name)]
            parse(files).write.parquet(folders[-1])
            self._parsed[name] = (folders, True)
        return self.spark.read.parquet(*folders)

    def new_folder(self, name: str) -> str:
        """A fresh, unused folder path inside this workspace."""
        return f"{self.root}/{name}-{uuid.uuid4().hex[:8]}"


def folder_state(spark: SparkSession, source_dir: str) -> tuple:
    """Name, time, bytes and number of files of each table in a folder, asked of the file system alone."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(source_dir)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    tables = [(entry.getPath(), entry.getModificationTime()) for entry in store.listStatus(folder)]
    sizes = [store.getContentSummary(path) for path, _ in tables]
    return tuple(sorted((path.getName(), time, size.getLength(), size.getFileCount()) for (path, time), size in zip(tables, sizes, strict=True)))


def workspace(spark: SparkSession, source_dir: str) -> Workspace:
    """This application's workspace for the files that ``source_dir`` holds now."""
    key = (spark.sparkContext.applicationId, os.path.abspath(source_dir))
    state = folder_state(spark, source_dir)
    known, ws = _WORKSPACES.get(key, (None, None))
    if ws is None or ws.spark is not spark or known != state:
        ws = Workspace(spark, source_dir, ws if ws and ws.spark is spark else None)
        _WORKSPACES[key] = (state, ws)
    return ws
