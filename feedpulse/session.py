"""Session helpers and shared storage locations.

Jobs that cut lineage or keep state write to the shared folder the cluster names in
``spark.checkpoint.dir``; output tables go under ``feedpulse.warehouse`` when set, else
under ``spark.sql.warehouse.dir``. Neither helper ever picks a machine-local folder when
the cluster configured one.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "feedpulse.warehouse"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "feedpulse") -> SparkSession:
    """A local session for development and tests: UTC clock, AQE on, UI off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only when none is configured."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="feedpulse-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return "/".join([ensure_checkpoint_dir(spark), "feedpulse", *parts])


def fresh_shared_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder (one per run)."""
    return shared_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used for small intermediate tables (user-days, experiment units, daily aggregates) that
    several branches of a job read: the events are scanned once, and the lineage is cut, so
    a lost executor recomputes from the checkpoint rather than from the raw logs.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def warehouse_root(spark: SparkSession) -> str:
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")


def dataset_tables(spark: SparkSession, data_dir: str) -> str:
    """Folder holding the output tables derived from one input dataset.

    Jobs over different input folders keep separate tables, so runs never overwrite each
    other's partitions.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    qualified = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    tag = hashlib.sha1(qualified.encode()).hexdigest()[:12]
    return f"{warehouse_root(spark)}/feedpulse/{tag}"
