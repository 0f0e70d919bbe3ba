"""Time entries that wait for their employee or project, with all three arriving as streams.

A record may come any time after the entries that name it. An outer join of streams would have
to give up on it at some watermark. Here the entries still waiting are a table instead,
which every batch replaces by a new version: arriving records take entries off the
list, and arriving entries go on it unless their records are known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hrlake.schema import TIMESHEETS

KEYS = ("employee_id", "project_id")
WAITING_SCHEMA = ", ".join(
    [f"{f.name} {f.dataType.simpleString()}" for f in TIMESHEETS.schema] + [f"has_{k} boolean" for k in KEYS]
)
RECORD_SCHEMA = "id bigint, key string"


def arrivals(timesheets: DataFrame, employees: DataFrame, projects: DataFrame) -> DataFrame:
    """The three streams as one: entries, and the keys of records with ``arrived`` set."""
    entries = timesheets.select(*TIMESHEETS.columns, F.lit(None).cast("string").alias("arrived"))
    records = [
        df.where(F.col(key).isNotNull()).select(key, F.lit(key).alias("arrived"))
        for df, key in zip((employees, projects), KEYS)
    ]
    for df in records:
        entries = entries.unionByName(df, allowMissingColumns=True)
    return entries


def _mark(entries: DataFrame, records: DataFrame) -> DataFrame:
    """Set has_<key> of the entries that name one of the records."""
    for key in KEYS:
        ids = records.where(F.col("key") == key).select(F.col("id").alias("_id")).distinct()
        entries = (
            entries.join(ids, F.col(key) == F.col("_id"), "left")
            .withColumn(f"has_{key}", F.col(f"has_{key}") | F.col("_id").isNotNull())
            .drop("_id")
        )
    return entries


def start_waiting_entries(stream: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the waiting entries of ``arrivals`` current under ``folder``.

    Batch N writes records/batch_id=N and waiting/batch_id=N, from what batch N - 1 left. A
    batch that is run again therefore gives the same list.
    """
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        ids = F.coalesce(*(F.when(F.col("arrived") == k, F.col(k)) for k in KEYS))
        new = batch.where("arrived IS NOT NULL").select(ids.alias("id"), F.col("arrived").alias("key")).distinct()
        new.write.mode("overwrite").parquet(f"{folder}/records/batch_id={batch_id}")
        known = spark.read.schema(f"{RECORD_SCHEMA}, batch_id bigint").parquet(f"{folder}/records")
        known = known.where(F.col("batch_id") <= batch_id)

        entries = batch.where("arrived IS NULL").select(
            *TIMESHEETS.columns, *(F.lit(False).alias(f"has_{k}") for k in KEYS)
        )
        waiting = _mark(entries, known)
        if batch_id:  # entries already waiting were compared with all earlier records
            before = spark.read.schema(WAITING_SCHEMA).parquet(f"{folder}/waiting/batch_id={batch_id - 1}")
            waiting = waiting.unionByName(_mark(before, known.where(F.col("batch_id") == batch_id)))
        still = waiting.where(f"NOT (has_{KEYS[0]} AND has_{KEYS[1]})")
        still.write.mode("overwrite").parquet(f"{folder}/waiting/batch_id={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(write)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def waiting_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The entries waiting after the last batch, with the keys that have no record."""
    rows = spark.read.schema(f"{WAITING_SCHEMA}, batch_id bigint").parquet(f"{folder}/waiting")
    versions = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/waiting/batch_id=*/_SUCCESS")
    done = versions.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(versions)
    last = max(int(s.getPath().getParent().getName().split("=")[1]) for s in done)
    missing = F.array_compact(F.array(*(F.when(~F.col(f"has_{k}"), F.lit(k)) for k in KEYS)))
    return rows.where(F.col("batch_id") == last).select(*TIMESHEETS.columns, missing.alias("missing"))
