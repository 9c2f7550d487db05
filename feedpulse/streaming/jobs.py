"""Streaming jobs that keep day-keyed result tables current as log rows arrive.

Every row counts however late it lands, so no watermark may drop rows, and exact distinct
counts (DAU, touched posts) cannot be kept incrementally by Spark's streaming aggregation.
Each job therefore runs one Structured Streaming query with a ``foreachBatch`` sink that:

1. lands the micro-batch's rows in a landing table partitioned by ``event_date`` and, inside,
   by ``batch_id``; a replayed batch after a failure overwrites its own folders instead of
   duplicating rows;
2. recomputes, with the same batch operator as the daily job, only the event days the
   micro-batch touched (only their folders are listed), and replaces those days in the
   result table (dynamic partition overwrite).

Offsets and the commit log live in a checkpoint folder on the shared storage named by
``spark.checkpoint.dir``, so a stopped or crashed query resumes where it left off; work per
micro-batch is proportional to the days it touched, not to the history. Late rows
revise their own day because that day is recomputed from all of its landed rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedpulse.functions.columns import day_of
from feedpulse.plans import audience, kpis, slices
from feedpulse.session import dataset_tables, fresh_shared_path
from feedpulse.sources.logs import FEED_SCHEMA, MESSAGE_SCHEMA, table_path
from feedpulse.sources.tables import overwrite_partitions, table_exists

SourceFrames = dict[str, DataFrame]
#: Bytes of input a micro-batch takes, so that a backlog is worked off in parts.
BATCH_BYTES = 64 << 30


def stream_source(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet table that is either a folder of files or a single file.

    A single file is addressed through a one-file glob of its folder (Spark's file stream
    source needs a folder or a pattern).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    p = path.rstrip("/")
    local = p[len("file:"):] if p.startswith("file:") else p
    if "://" not in p and os.path.isfile(local):
        folder, name = os.path.split(local)
        stem, dot, ext = name.rpartition(".")
        pattern = f"{folder}/{stem}[.]{ext}" if dot else f"{folder}/[{name[0]}]{name[1:]}"
        return reader.parquet(pattern)
    return reader.parquet(p)


@dataclass
class DayRecompute:
    """A result table kept current by recomputing the event days each micro-batch touches.

    ``compute`` receives the landed rows of the touched days, one DataFrame per log, and
    returns the result rows of those days with an ``event_date`` column.
    """

    name: str
    logs: dict[str, StructType]
    compute: Callable[[SourceFrames], DataFrame]
    landing_root: str
    output_path: str

    def landing(self, log: str) -> str:
        return f"{self.landing_root}/{log}"

    def read_days(self, spark: SparkSession, log: str, days: Sequence) -> DataFrame:
        schema = self.logs[log]
        landing = self.landing(log)
        paths = [f"{landing}/event_date={d}" for d in _landed_days(spark, landing) if d in days]
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", landing).parquet(*paths).select(*schema.fieldNames())

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        days: set = set()
        for log, schema in self.logs.items():
            rows = batch.where(F.col("_log") == log).select(*schema.fieldNames()).withColumn("event_date", day_of("time"))
            rows = rows.withColumn("batch_id", F.lit(int(batch_id)))
            # most of a batch can be one day: deal its rows by hour, to as many tasks as the batch's size asks for
            spread = rows.withColumn("_hour", F.hour("time")).hint("rebalance", F.col("event_date"), F.col("_hour")).drop("_hour")
            spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date", "batch_id").parquet(self.landing(log))
            days.update(_landed_days(spark, self.landing(log), f"/batch_id={int(batch_id)}"))
        if days:
            frames = {log: self.read_days(spark, log, sorted(days)) for log in self.logs}
            overwrite_partitions(self.compute(frames), self.output_path, ["event_date"])


def _landed_days(spark: SparkSession, landing: str, inside: str = "") -> list[dt.date]:
    """Days of a landing table, or those that hold the folder ``inside``, from the folder names only."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{landing}/event_date=*{inside}")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [str(status.getPath()) for status in fs.globStatus(pattern) or []]
    found = (re.search(r"event_date=(\d{4}-\d\d-\d\d)", name) for name in names)
    return [dt.date.fromisoformat(m[1]) for m in found if m]


def run_day_recompute_stream(spark: SparkSession, job: DayRecompute, sources: dict[str, str],
                             checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Run the job until every available file has been processed (``availableNow``), then stop."""
    streams = []
    all_cols: list[str] = []
    for schema in job.logs.values():
        for f in schema.fields:
            if f.name not in all_cols:
                all_cols.append(f.name)
    types = {f.name: f.dataType for s in job.logs.values() for f in s.fields}
    for log, schema in job.logs.items():
        s = stream_source(spark, sources[log], schema, max_files_per_trigger)
        cols = [F.col(c) if c in schema.fieldNames() else F.lit(None).cast(types[c]).alias(c) for c in all_cols]
        streams.append(s.select(F.lit(log).alias("_log"), *cols))
    unioned = streams[0]
    for s in streams[1:]:
        unioned = unioned.unionByName(s)
    query = (
        unioned.writeStream.foreachBatch(job)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName(f"feedpulse_{job.name}_{os.path.basename(checkpoint.rstrip('/'))}")
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {job.name} failed: {query.exception()}")


def read_output(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]]) -> DataFrame:
    if not table_exists(spark, path):
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in columns))
    return spark.read.parquet(path).select(*[F.col(c).cast(t).alias(c) for c, t in columns])


def _locations(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str, str]:
    """Landing and output tables, and the checkpoint folder that belongs to that output.

    The checkpoint's location is recorded beside the output. When the output table is
    absent (never written, or removed) a new checkpoint is taken, so progress is only ever
    resumed against the table it was recorded for; otherwise the recorded one is reused.
    """
    root = dataset_tables(spark, data_dir)
    base = f"{root}/streams/{name}"
    output, state = f"{base}/output", f"{base}/checkpoint_location"
    checkpoint = None
    if table_exists(spark, output) and table_exists(spark, state):
        checkpoint = spark.read.parquet(state).first()["path"]
    if checkpoint is None:
        key = hashlib.sha1(output.encode()).hexdigest()[:12]
        checkpoint = fresh_shared_path(spark, f"streams/{name}-{key}")
        spark.createDataFrame([(checkpoint,)], "path string").coalesce(1).write.mode("overwrite").parquet(state)
    # a new checkpoint reads the source from its start, so it must not meet rows landed for an old one
    return f"{base}/landing/{checkpoint.rstrip('/').rpartition('/')[2]}", output, checkpoint


# ---------------------------------------------------------------- the four jobs


def _feed_kpis_days(frames: SourceFrames) -> DataFrame:
    return kpis.feed_daily(frames["feed"]).select(
        F.col("observation_date").alias("event_date"), "dau", "likes", "views",
        F.bround(F.try_divide(F.col("likes").cast("double"), F.col("views").cast("double")), 3).alias("ctr"),
    )


def _intraday_days(frames: SourceFrames) -> DataFrame:
    return audience.feed_intraday(frames["feed"]).withColumn("event_date", F.to_date("window_start"))


def _messenger_days(frames: SourceFrames) -> DataFrame:
    return frames["messages"].groupBy(day_of("time").alias("event_date")).agg(
        F.count_distinct("user_id").cast("long").alias("senders"),
        F.count(F.lit(1)).cast("long").alias("messages"),
        F.count_distinct("receiver_id").cast("long").alias("receivers"),
    )


def _slices_days(frames: SourceFrames) -> DataFrame:
    return slices.daily_slices(frames["feed"], frames["messages"])


def _run(spark, data_dir, name, logs, compute, max_files_per_trigger):
    landing, output, checkpoint = _locations(spark, data_dir, name)
    job = DayRecompute(name, logs, compute, landing, output)
    sources = {"feed": table_path(data_dir, "feed_actions"), "messages": table_path(data_dir, "message_actions")}
    run_day_recompute_stream(spark, job, {k: sources[k] for k in logs}, checkpoint, max_files_per_trigger)
    return output


def feed_kpis_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily feed KPIs (DAU, likes, views, CTR to 3 places) kept current from the feed stream."""
    out = _run(spark, data_dir, "feed_kpis", {"feed": FEED_SCHEMA}, _feed_kpis_days, max_files_per_trigger)
    return read_output(spark, out, [("event_date", "date"), ("dau", "bigint"), ("likes", "bigint"),
                                    ("views", "bigint"), ("ctr", "double")]).withColumnRenamed("event_date", "observation_date")


def feed_intraday_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """15-minute feed metrics kept current from the feed stream."""
    out = _run(spark, data_dir, "feed_intraday", {"feed": FEED_SCHEMA}, _intraday_days, max_files_per_trigger)
    return read_output(spark, out, [("window_start", "timestamp_ntz"), ("window_end", "timestamp_ntz"),
                                    ("active_users", "bigint"), ("views", "bigint"), ("likes", "bigint"),
                                    ("ctr", "double"), ("unique_posts", "bigint")])


def messenger_activity_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily senders, messages and receivers kept current from the message stream."""
    out = _run(spark, data_dir, "messenger_activity", {"messages": MESSAGE_SCHEMA}, _messenger_days, max_files_per_trigger)
    return read_output(spark, out, [("event_date", "date"), ("senders", "bigint"), ("messages", "bigint"),
                                    ("receivers", "bigint")]).withColumnRenamed("event_date", "observation_date")


def slices_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The slice table kept current from both log streams (each touched day recomputed as the daily ETL does)."""
    out = _run(spark, data_dir, "slices", {"feed": FEED_SCHEMA, "messages": MESSAGE_SCHEMA}, _slices_days,
               max_files_per_trigger)
    return read_output(spark, out, [(c, t) for c, t in [("event_date", "date"), ("dimension", "string"),
                                                          ("dimension_value", "string")]]
                       + [(c, "bigint") for c in slices.COUNTERS])
