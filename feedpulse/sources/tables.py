"""Writers for day-partitioned tables.

``overwrite_partitions`` uses dynamic partition overwrite: only the partitions present in
the written DataFrame are replaced, so rerunning a day (or a range of days) replaces
exactly those days and never appends copies. This is what makes the ETL idempotent under
retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str] = ("event_date",)) -> None:
    """Replace the partitions of ``path`` that ``df`` holds rows for; leave the others untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_slices(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write slice rows partitioned by ``event_date``.

    ``overwrite`` (the default) replaces exactly the days present, so retries and reruns are
    idempotent; ``append`` adds rows as a plain accumulating load would (a retried append
    loads a day twice, which is why it is not the default).
    """
    if mode == "overwrite":
        overwrite_partitions(df, path, ["event_date"])
    elif mode == "append":
        df.write.mode("append").partitionBy("event_date").parquet(path)
    else:
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)
