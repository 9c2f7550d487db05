"""Declared schemas and readers of the feed log, the message log and the registries.

Reading with a declared schema means no inference pass over the files and a stable
contract: a column that changes type upstream fails the read instead of silently
changing results. Filters and projections applied by callers reach the Parquet scan
(``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("exp_group", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

EXPERIMENT_SCHEMA = T.StructType(
    [
        T.StructField("experiment_id", T.LongType()),
        T.StructField("experiment_name", T.StringType()),
        T.StructField("exp_group", T.IntegerType()),
        T.StructField("role", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)

CAMPAIGN_SCHEMA = T.StructType(
    [
        T.StructField("campaign_id", T.LongType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("target_country", T.StringType()),
        T.StructField("budget", T.DoubleType()),
    ]
)

TRAFFIC_SCHEMA = T.StructType(
    [
        T.StructField("experiment_id", T.LongType()),
        T.StructField("exp_group", T.IntegerType()),
        T.StructField("planned_share", T.DoubleType()),
    ]
)

SCHEMAS = {
    "feed_actions": FEED_SCHEMA,
    "message_actions": MESSAGE_SCHEMA,
    "experiments": EXPERIMENT_SCHEMA,
    "ad_campaigns": CAMPAIGN_SCHEMA,
    "experiment_traffic": TRAFFIC_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table in a data folder: ``<dir>/<name>.parquet`` (a file or a folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, data_dir, "feed_actions")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, data_dir, "message_actions")


def read_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, data_dir, "experiments")


def read_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, data_dir, "ad_campaigns")


def read_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, data_dir, "experiment_traffic")
