"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for. AQE re-plans joins from runtime sizes
# (broadcasting a side only once its measured size is under the threshold)
# and splits skewed join partitions, such as the hot project's timesheets.
# Stream state (the quarantine's seen-line keys) lives in RocksDB, which
# spills to local disk instead of holding every key on the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Scan splits and post-shuffle partitions of about 256 MB: few enough
    # tasks on a very large table, small enough to stay in memory.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


# For reading many small files. By default Spark looks up each new file in a task of its own
# and reads at most 32 files in a task.
SMALL_FILES_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.files.openCostInBytes": "128k",
}


# Narrow rows that a task sorts and groups in a few dozen MB.
ROWS_PER_TASK = 250_000


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def session_for_small_files(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` to read many small files with; ``spark`` keeps its settings."""
    session = spark.newSession()
    known = session.conf.getAll
    for key, value in (spark.conf.getAll | SMALL_FILES_CONF).items():
        if known.get(key) != value:
            # A builder's getOrCreate leaves settings in ``spark`` that only a new application takes on.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    return session


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    Jobs that write tables or keep stream progress put them there, since
    every executor and the driver can reach it. Only a local-mode session
    without the setting (a test or a laptop run) gets a fresh folder of its
    own; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set for this session")
        root = tempfile.mkdtemp(prefix="hrlake-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Set the RDD checkpoint folder from spark.checkpoint.dir when unset."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def job_folder(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """Folder for a job's tables under the shared work folder.

    With fresh=True every call gets a new folder, for runs that must not
    see an earlier run's output or stream progress.
    """
    base = f"{checkpoint_root(spark)}/hrlake/{job}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


def dealt_by(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Put the rows of a key together, in as many tasks as a table of ``rows`` rows needs.

    Left to itself, Spark merges shuffled partitions by their compressed size. Narrow rows
    compress well, so tasks would get many millions of them to sort and group at once.
    """
    return df.repartition(rows // ROWS_PER_TASK + 1, key)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a new folder of the job and read it back.

    What follows starts from files of known size: nothing above is worked out twice
    or lost with an executor, and small tables can be broadcast.
    """
    path = job_folder(df.sparkSession, job, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
