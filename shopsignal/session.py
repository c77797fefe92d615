"""Spark session settings and the shared work folder used by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: Settings every job assumes: AQE on, zone-less time pinned to UTC, no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


#: Target bytes per shuffle partition before adaptive coalescing.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def sizing_conf(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Shuffle and scan sizing for a job over ``input_bytes`` of input on ``total_cores`` cores.

    Shuffle partitions start at about one per 256 MB of input (never fewer
    than two waves of tasks, never more than 200,000) and adaptive execution
    coalesces small ones and splits skewed ones at run time. Scan splits are
    at most 256 MB but small enough to give every core work.
    """
    cores = max(1, int(total_cores))
    partitions = min(200_000, max(2 * cores, -(-int(input_bytes) // TARGET_PARTITION_BYTES)))
    split = max(1 << 20, min(TARGET_PARTITION_BYTES, int(input_bytes) // (2 * cores) or (1 << 20)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(split),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(min(TARGET_PARTITION_BYTES // 2, max(1 << 20, split))),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(TARGET_PARTITION_BYTES),
    }


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under a folder on any storage that Spark can list; their contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.agg(F.sum("length")).first()[0] or 0


def build_session(master: str = "local[*]", app_name: str = "shopsignal", **conf: str) -> SparkSession:
    """Create (or reuse) a SparkSession with the package's default settings.

    Extra keyword arguments are Spark settings with dots written as
    underscores, e.g. ``spark_sql_shuffle_partitions="64"``.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach. Only
    when it is unset (a local run or a test) is a fresh local folder made
    once per application and registered as the context's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="shopsignal-ckpt-")
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[app])
    return _LOCAL_ROOTS[app]


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a fresh, unique folder path under the shared checkpoint root.

    Each job run writes its outputs (tables, models, stream checkpoints) into
    its own folder, so runs never overwrite each other's state.
    """
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/shopsignal/{purpose}/{uuid.uuid4().hex}"
    if path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    elif path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    return path


def materialize(df, purpose: str = "materialized"):
    """Compute ``df`` once into a Parquet table under the shared checkpoint root and read it back.

    Used where a job reads the same derived table several times (for example
    a median pass and then a filter). The written table cuts the lineage and
    survives the loss of the executors that computed it, unlike caching or a
    local checkpoint; unlike ``Dataset.checkpoint`` it is computed only once.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose) + "/table"
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
