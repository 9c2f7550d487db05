"""Tables that are kept up to date from the files of a log, a load at a time.

A load reads only files that the table doesn't hold yet and writes what it makes of them to a
new folder. Then one small file, created in a single step, names the folders that make up the
table from now on. Until that moment, and after any failure before it, readers see the table as it
was. Of two loads that run at once, the second to finish fails and changes nothing.

    <table>/rows/load=<id>      what a load wrote
    <table>/files/load=<id>     the log files that these rows come from
    <table>/current/<number>    the loads and folders in effect; the highest number counts

Folders that are no longer in effect stay until the store's expiry rule removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.sources.logs import SCHEMAS

_FILE = ["path", "length", "modificationTime"]


class LoadConflict(RuntimeError):
    """Another load of the same table finished first; nothing was changed."""


@dataclass
class TableState:
    """``rows``: the folders that make up the table. ``loads``: those whose log files it holds."""

    number: int = 0
    rows: list[str] = field(default_factory=list)
    loads: list[str] = field(default_factory=list)


def _file_context(spark: SparkSession, path: str):
    """Hadoop's file context, whose rename never replaces a file, and the path."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(path)
    return hadoop.FileContext.getFileContext(spark.sparkContext._jsc.hadoopConfiguration()), path


def current_state(spark: SparkSession, table: str) -> TableState:
    """What the table consists of now; an empty state before the first load."""
    context, folder = _file_context(spark, f"{table}/current")
    if not context.util().exists(folder):
        return TableState()
    names = [s.getPath().getName() for s in context.util().listStatus(folder)]
    numbers = [int(n) for n in names if n.isdigit()]
    if not numbers:
        return TableState()
    said = spark.read.text(f"{table}/current/{max(numbers):010d}", wholetext=True).first()[0]
    return TableState(max(numbers), **json.loads(said))


def commit(spark: SparkSession, table: str, state: TableState) -> None:
    """Make ``state``, built on number ``state.number``, the current one."""
    context, target = _file_context(spark, f"{table}/current/{state.number + 1:010d}")
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    hadoop = jvm.org.apache.hadoop.fs
    staged = hadoop.Path(f"{table}/current/.staged-{uuid.uuid4().hex}")
    fs = staged.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(staged, False)
    out.write(json.dumps({"rows": state.rows, "loads": state.loads}).encode())
    out.close()
    try:
        context.rename(staged, target, gateway.new_array(hadoop.Options.Rename, 0))
    except Exception as error:
        fs.delete(staged, False)
        if context.util().exists(target):
            raise LoadConflict(f"{table} was loaded meanwhile; run this load again") from error
        raise


def log_files(spark: SparkSession, path: str) -> DataFrame:
    """Path, length and time of change of every file of a log; their contents aren't read."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(*_FILE)
    return found.where(~F.element_at(F.split("path", "/"), -1).rlike("^[._]"))


def read_rows(spark: SparkSession, table: str, schema: T.StructType, folders: list[str] | None = None) -> DataFrame:
    """The table as the last load left it, or some of its folders."""
    folders = current_state(spark, table).rows if folders is None else folders
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{table}/rows").parquet(*folders).select(*schema.fieldNames())


def load_new_files(
    spark: SparkSession,
    source: str,
    name: str,
    table: str,
    write: Callable[[DataFrame, str, list[str]], list[str]],
    merges: bool = False,
) -> None:
    """Bring ``table`` up to date with the files of the log ``name`` at ``source``.

    ``write(rows, folder, before)`` stores what the table needs of newly found rows in the new
    ``folder`` and returns the folders that make up the table, given those ``before``.

    Files that were changed or removed since they were loaded take their rows with them: the load
    that read them is undone, and its other files are read again. Where each load ``merges`` into what
    was there, single loads can't be undone, and the table is built anew.
    """
    state = current_state(spark, table)
    found = log_files(spark, source)
    kept, to_read = state.loads, found
    if state.loads:
        held = spark.read.option("basePath", f"{table}/files").parquet(*(f"{table}/files/load={x}" for x in state.loads))
        lost = [r.load for r in held.join(found, _FILE, "left_anti").select("load").distinct().collect()]
        kept = [x for x in state.loads if x not in lost and not (lost and merges)]
        to_read = found.join(held.where(F.col("load").isin(kept)), _FILE, "left_anti")
    files = to_read.collect()  # names of the new files only
    if not files and kept == state.loads and state.number:
        return
    undone = [f"/load={x}" for x in state.loads if x not in kept]
    rows = [path for path in state.rows if kept and not any(u in path for u in undone)]
    if files:
        load = f"load={uuid.uuid4().hex}"
        new = spark.read.schema(SCHEMAS[name]).parquet(*(f.path for f in files))
        rows = write(new, f"{table}/rows/{load}", rows)
        spark.createDataFrame(files, found.schema).coalesce(1).write.parquet(f"{table}/files/{load}")
        kept = [*kept, load.removeprefix("load=")]
    commit(spark, table, TableState(state.number, rows, kept))
