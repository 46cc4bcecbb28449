"""Spark session settings and the shared folder jobs write into."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on.  AQE re-plans joins and coalesces partitions at
# run time and splits skewed join partitions; UTC keeps epoch conversions stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


# Spark's state store that keeps keyed streaming state in RocksDB.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "lanecast", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def sizing_conf(input_bytes: int, scan_bytes: int = 256 << 20, max_shuffle_partitions: int = 50_000) -> dict[str, str]:
    """Shuffle and scan sizes for jobs over ``input_bytes`` of landing data.

    Most shuffles carry narrow typed rows, a fraction of the JSON they came
    from; only the archive's de-duplication moves whole documents.  Shuffles
    therefore start with about one partition per GB of input (between 200
    and ``max_shuffle_partitions``, which bounds the number of shuffle
    blocks), and AQE coalesces small partitions toward 128 MB at run time.
    Scans split files into pieces of ``scan_bytes``.  Landing rows carry a
    whole match document (about 10 KB), so the vectorized Parquet reader's
    batch is lowered to 1,024 rows, about 10 MB of payloads per task.  Keyed
    streaming state is kept in RocksDB on local disk, with snapshots in the
    stream's checkpoint, instead of on the executor heap.  Pass the result
    to :func:`build_session`.
    """
    parts = min(max_shuffle_partitions, max(200, math.ceil(input_bytes / (1 << 30))))
    return {
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.files.maxPartitionBytes": str(scan_bytes),
        "spark.sql.parquet.columnarReaderBatchSize": "1024",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    }


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings jobs depend on in an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    On a cluster there is no fallback: every executor must see the same path,
    so a missing setting is an error.  Only a local-mode session (one machine,
    as in tests) without the setting gets a new folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="lanecast-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext.checkpoint`` writes into :func:`shared_dir`."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path
