"""Append-only table sinks and the shared scratch folder.

A stored table is a folder of run folders. Every write goes to a new folder
named by a time-ordered run id and becomes visible only once Spark has
committed it (its ``_SUCCESS`` marker exists); readers take the latest
committed run. So a failed or stopped write leaves the previous result
whole, a rerun simply adds a newer identical run, and nothing the library
finds on disk is ever removed or overwritten.

Tables that grow by merging are kept in parts, such as months. A merge writes new folders for
the parts that change, and a snapshot lists the present folder of each.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

SUCCESS = "_SUCCESS"


def new_run_id() -> str:
    """A unique id that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jvm, hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    _, fs, target = _fs(spark, path)
    return bool(fs.exists(target))


def committed_children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Sub-folders of ``path`` named ``<prefix>...`` whose write committed,
    in name order."""
    jvm, fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        folder = f"{path.rstrip('/')}/{name}"
        if status.isDirectory() and name.startswith(prefix) and \
                fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{SUCCESS}")):
            out.append(folder)
    return sorted(out)


def write_run(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new run folder under ``path``; CSV gets a header row.
    Returns the folder, visible to readers once committed."""
    folder = f"{path.rstrip('/')}/run={new_run_id()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(folder)
    return folder


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Store ``df`` as the newest snapshot at ``path`` (see module notes)."""
    return write_run(df, path, fmt)


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the latest committed snapshot at ``path``, if any."""
    runs = committed_children(spark, path, "run=")
    return runs[-1] if runs else None


def read_snapshot(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The latest committed snapshot written by :func:`write_snapshot`."""
    folder = current_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no snapshot has been written at {path}")
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", False)
    return reader.load(folder)


PARTS_SCHEMA = "part string, folder string"


def current_parts(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder that holds each part of the merged table at ``path`` now."""
    if current_version(spark, f"{path}/parts") is None:
        return {}
    return {r["part"]: r["folder"] for r in read_snapshot(spark, f"{path}/parts").collect()}


def read_parts(spark: SparkSession, path: str, schema: T.StructType, only: set[str] | None = None) -> DataFrame:
    """The merged table at ``path``, or the parts named in ``only``."""
    folders = [folder for part, folder in current_parts(spark, path).items() if only is None or part in only]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_into_parts(rows: DataFrame, path: str, part: Column, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Merge ``rows`` into the table stored at ``path`` in parts named by ``part``.

    Only parts that have new rows are read and written again: as new folders, which a small
    list of each part's present folder then names. Readers use that list, so they see the old
    table or the new one, and read each part once however often it was merged. ``combine``
    reduces old and new rows together; if it gives the same when rows come twice, so does a
    merge that is repeated after a failure.
    """
    spark = rows.sparkSession

    def write(df: DataFrame) -> dict[str, str]:
        folder = f"{path.rstrip('/')}/data/{new_run_id()}"
        df.withColumn("_part", part).hint("rebalance", "_part").write.partitionBy("_part").parquet(folder)
        return {f.rsplit("_part=", 1)[1]: f for f in child_folders(spark, folder, "_part=")}

    fresh = write(rows)
    if not fresh:
        return
    current = current_parts(spark, path)
    if touched := current.keys() & fresh.keys():
        new = spark.read.schema(rows.schema).parquet(*fresh.values())
        fresh |= write(combine(read_parts(spark, path, rows.schema, touched).unionByName(new)))
    write_snapshot(spark.createDataFrame(sorted((current | fresh).items()), PARTS_SCHEMA).coalesce(1), f"{path}/parts")


def child_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """All sub-folders of ``path`` named ``<prefix>...``."""
    _, fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    return sorted(f"{path.rstrip('/')}/{st.getPath().getName()}" for st in fs.listStatus(root)
                  if st.isDirectory() and st.getPath().getName().startswith(prefix))


def file_stamps(spark: SparkSession, base: str, tables: Iterable[str]) -> dict[str, str]:
    """Size and time of last change of every data file of ``tables`` under ``base``."""
    jvm, fs, _ = _fs(spark, base)
    found, open_ = {}, []
    for table in tables:
        open_ += fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{table}*.parquet")) or []
    while open_:
        status = open_.pop()
        if status.isDirectory():
            open_ += fs.listStatus(status.getPath())
        elif status.getPath().getName()[:1] not in "._":
            found[status.getPath().toString()] = f"{status.getLen()}:{status.getModificationTime()}"
    return found


def feed_folder(spark: SparkSession, base: str, name: str, tables: Iterable[str]) -> str:
    """The folder in which job ``name`` keeps what it has loaded from the files of ``tables``.

    New files leave it as it is. If a file that was there before has been written again under its
    name, what was loaded from it can't be taken back, so the job starts over in a new folder.
    """
    root = run_folder(spark, base, name)
    now, known, folder = file_stamps(spark, base, tables), {}, None
    if current_version(spark, f"{root}/files"):
        rows = read_snapshot(spark, f"{root}/files").collect()
        folder = rows[0]["folder"]
        known = {r["file"]: r["stamp"] for r in rows if r["file"]}
    if folder is None or any(now.get(file, stamp) != stamp for file, stamp in known.items()):
        folder, known = f"{root}/{new_run_id()}", None
    if now != known:
        rows = [(folder, file, stamp) for file, stamp in sorted(now.items())] or [(folder, None, None)]
        write_snapshot(spark.createDataFrame(rows, "folder string, file string, stamp string").coalesce(1), f"{root}/files")
    return folder


def shared_scratch(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stored tables.

    This is the value of ``spark.checkpoint.dir`` itself, so that a later session
    finds what an earlier one stored there. Without the setting it is a folder in the
    session's warehouse, which all executors share too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/leadlens_shared"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def run_folder(spark: SparkSession, base: str, name: str) -> str:
    """A folder for job ``name`` over the inputs at ``base``, inside the shared
    checkpoint location; keyed by the input folder so that jobs over
    different inputs never share stored state."""
    key = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_scratch(spark).rstrip('/')}/{name}/{key}"
