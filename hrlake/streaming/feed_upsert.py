"""Continuous merge of the raw timesheet feed into the timesheets table.

The merged table is stored partitioned by a hash bucket of timesheet_id.
Each micro-batch conforms its lines, appends the failing ones to the
quarantine table, and rewrites only the buckets its timesheet ids fall
in: the winning line per id is kept in a winners table (bucketed the same
way), and in a touched bucket the rows of the batch's ids, original
copies or an earlier winner, give way to each id's current winner. The winner is a max over
(loaded_at, line_in_file, source_file), so arrival order, batching and
repeated deliveries do not change the result, and late lines are never
dropped.

A batch first writes its new buckets to a staging folder named by its
batch id, and only then swaps them in with a dynamic partition
overwrite. A batch run again after a failure reuses its finished staging
output, so a crash during the swap is repaired by the rerun.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from hrlake.operators import feed as feed_ops
from hrlake.schema import TIMESHEETS

BUCKET = "bucket"
WINNER_COLUMNS = [
    "timesheet_id",
    "loaded_at",
    "line_in_file",
    "source_file",
    "employee_id",
    "project_id",
    "work_date",
    "hours_worked",
]
WINNERS_SCHEMA = (
    "timesheet_id bigint, loaded_at timestamp, line_in_file bigint, source_file string, "
    "employee_id bigint, project_id bigint, work_date date, hours_worked decimal(5,2), "
    "bucket int"
)
TARGET_SCHEMA = StructType([*TIMESHEETS.schema.fields, StructField(BUCKET, IntegerType())])


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def _touch(spark: SparkSession, path: str) -> None:
    p, fs = _fs(spark, path)
    fs.create(p, True).close()


def _delete_own(spark: SparkSession, path: str) -> None:
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def _by_bucket(df: DataFrame) -> DataFrameWriter:
    """Writer of a bucketed table: few files per bucket, and more tasks for a large one."""
    return df.hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET)


class FeedUpsert:
    """State and per-batch logic of the streaming merge under ``folder``.

    Buckets are the unit of rewrite: a batch reads and writes those that
    its ids fall in, and several tasks share a large one. ``n_buckets``
    counts when the tables are first stored and is kept with them, so a
    restart with another number goes on with the stored one.

    Layout: layout/ (the bucket count), target/ (the merged table),
    winners/, quarantine/batch_id=N/, stage/, checkpoint/.
    """

    def __init__(self, spark: SparkSession, folder: str, n_buckets: int = 64):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.n_buckets = n_buckets
        self.run_id = uuid.uuid4().hex

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def bucket_of(self, col):
        return F.pmod(F.xxhash64(col), F.lit(self.n_buckets)).cast("int")

    def initialize(self, timesheets: DataFrame) -> None:
        """Store the original rows bucketed as the target, once; later
        runs reuse the stored tables."""
        if _exists(self.spark, self.path("target/_SUCCESS")):
            self.n_buckets = self._read("layout", "n_buckets int").first()["n_buckets"]
            return
        layout = self.spark.createDataFrame([(self.n_buckets,)], "n_buckets int")
        layout.write.mode("overwrite").parquet(self.path("layout"))
        bucketed = timesheets.select(*TIMESHEETS.columns).withColumn(
            BUCKET, self.bucket_of(F.col("timesheet_id"))
        )
        # target/ is written last: its _SUCCESS marks a finished setup.
        self._replace(self.spark.createDataFrame([], WINNERS_SCHEMA), "winners")
        self._replace(bucketed, "target")

    def _replace(self, df: DataFrame, name: str) -> None:
        """Replace a whole bucketed table."""
        _by_bucket(df).option("partitionOverwriteMode", "static").parquet(self.path(name))

    def _read(self, name: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def _first_delivered(self, failing: DataFrame, batch_id: int) -> DataFrame:
        """The failing lines that no earlier batch put into quarantine."""
        if not _exists(self.spark, self.path("quarantine")):
            return failing
        stored = self._read("quarantine", StructType([*failing.schema.fields, StructField("batch_id", LongType())]))
        earlier = stored.where(F.col("batch_id") < batch_id).select(*[F.col(c).alias(f"old_{c}") for c in feed_ops.FEED_KEY])
        same_line = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in feed_ops.FEED_KEY]
        return failing.join(earlier, same_line, "left_anti")

    def _stage(self, batch: DataFrame, batch_id: int, stage: str) -> None:
        conformed_path = f"{stage}/conformed"
        feed_ops.conform_lines(feed_ops.distinct_lines(batch)).write.mode("overwrite").parquet(
            conformed_path
        )
        conformed = self.spark.read.parquet(conformed_path)
        self._first_delivered(feed_ops.quarantined_lines(conformed), batch_id).write.mode("overwrite").parquet(
            self.path(f"quarantine/batch_id={batch_id}")
        )
        fresh = feed_ops.winning_lines(feed_ops.clean_lines(conformed)).select(WINNER_COLUMNS)
        fresh = fresh.withColumn(BUCKET, self.bucket_of(F.col("timesheet_id")))
        # At most n_buckets numbers; as literals they limit which folders are read.
        touched = F.col(BUCKET).isin([r[BUCKET] for r in fresh.select(BUCKET).distinct().collect()])
        old = self._read("winners", WINNERS_SCHEMA).where(touched)
        winners = feed_ops.winning_lines(
            old.select(WINNER_COLUMNS).unionByName(fresh.select(WINNER_COLUMNS))
        ).select(WINNER_COLUMNS)
        winners = winners.withColumn(BUCKET, self.bucket_of(F.col("timesheet_id")))
        _by_bucket(winners).parquet(f"{stage}/winners")
        staged_winners = self.spark.read.schema(WINNERS_SCHEMA).parquet(f"{stage}/winners")
        # Rows of the batch's ids (original copies or an earlier winner)
        # give way to the id's current winner; other rows stay.
        ids = fresh.select("timesheet_id")
        current = self._read("target", TARGET_SCHEMA).where(touched)
        kept = current.join(ids, "timesheet_id", "left_anti")
        replaced = staged_winners.join(ids, "timesheet_id", "left_semi")
        target = kept.select(*TIMESHEETS.columns, BUCKET).unionByName(
            replaced.select(*TIMESHEETS.columns, BUCKET)
        )
        _by_bucket(target).parquet(f"{stage}/target")
        _touch(self.spark, f"{stage}/_STAGED")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        stage = self.path(f"stage/batch_id={batch_id}")
        made_here = False
        if not _exists(self.spark, f"{stage}/_STAGED"):
            self._stage(batch, batch_id, stage)
            made_here = True
        for name, schema in (("winners", WINNERS_SCHEMA), ("target", TARGET_SCHEMA)):
            staged = self.spark.read.schema(schema).parquet(f"{stage}/{name}")
            staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                BUCKET
            ).parquet(self.path(name))
        if made_here:
            _delete_own(self.spark, stage)

    def start(self, feed_stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        writer = feed_stream.writeStream.option(
            "checkpointLocation", self.path("checkpoint")
        ).foreachBatch(self.apply_batch)
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def merged(self) -> DataFrame:
        """The merged timesheets table as stored now."""
        return self._read("target", TARGET_SCHEMA).select(*TIMESHEETS.columns)

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.path("quarantine"))

