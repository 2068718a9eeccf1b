"""Merging batches into a stored keep-last table that is readable at every moment.

A stored table is a folder of Parquet files split by a coarse, time-aligned column (the visit's
year and month): most new entries land in recent partitions, and a late correction touches only
its own month. Every change writes the touched partitions to a new folder and then publishes
them with one small version file, which names the folder of each partition:

    <table>/rows-<id>/slot=202401/...    rows of one change
    <table>/versions/0000000012.json     the folder of every partition since that change

Readers follow the newest version file. A job that stops before publishing leaves the table as
it was, and merging the same batch again completes it. A key's row is replaced only by a row
with a greater order value, so batches may arrive in any order, or twice.

A table has one writer at a time. Folders of earlier versions stay, because readers may still
use them; ``unused_folders`` lists what can be deleted once no reader does.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortframe.functions.names import qcol
from cohortframe.operators.dedup import dedup_keep_last


@dataclass
class MergeResult:
    """Outcome of one merge: whether the table changed and which partitions it touched."""

    changed: bool
    partitions: list[str]


@dataclass
class StagedBatch:
    """A batch written next to its table: the last row per key, and the partitions they are in."""

    rows: DataFrame
    partitions: list[str]


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _names(spark: SparkSession, folder: str) -> list[str]:
    """Names in ``folder``, sorted; none when it does not exist."""
    fs, p = _fs_path(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def _versions(spark: SparkSession, path: str) -> list[str]:
    return [n for n in _names(spark, f"{path}/versions") if n.endswith(".json")]


def _current(spark: SparkSession, path: str) -> dict | None:
    """The newest version: ``schema`` and ``folders`` (partition name to folder name)."""
    versions = _versions(spark, path)
    if not versions:
        return None
    fs, p = _fs_path(spark, f"{path}/versions/{versions[-1]}")
    stream = fs.open(p)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _publish(spark: SparkSession, path: str, schema: StructType, folders: dict[str, str]) -> None:
    """Make ``folders`` the table's content: a complete file takes its place in one rename."""
    versions = _versions(spark, path)
    number = int(versions[-1].removesuffix(".json")) + 1 if versions else 1
    fs, unfinished = _fs_path(spark, f"{path}/versions/{uuid.uuid4().hex}.unfinished")
    stream = fs.create(unfinished)
    stream.write(bytearray(json.dumps({"schema": schema.jsonValue(), "folders": folders}), "utf-8"))
    stream.close()
    _, final = _fs_path(spark, f"{path}/versions/{number:010d}.json")
    if fs.exists(final) or not fs.rename(unfinished, final):
        raise RuntimeError(f"another writer changed {path}; merge the batch again")


def _write(rows: DataFrame, folder: str, partition_column: str) -> list[str]:
    """Write ``rows`` split by ``partition_column``; returns the names of the partitions.

    Rows of one partition are brought together first. Otherwise every task would write a file for
    each partition, and their number would grow with tasks times partitions.
    """
    rows.withColumn("slot", qcol(partition_column)).hint("rebalance", F.col("slot")).write.partitionBy("slot").parquet(folder)
    return [n for n in _names(rows.sparkSession, folder) if n.startswith("slot=")]


def _read(spark: SparkSession, folders: Sequence[str], schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


@contextmanager
def staged_batch(
    batch: DataFrame, path: str, keys: Sequence[str], order_by: str = "row_ord", partition_column: str = "part"
) -> Iterator[StagedBatch]:
    """The last row per key of ``batch``, stored next to the table for as long as it is needed."""
    spark = batch.sparkSession
    folder = f"{path.rstrip('/')}/staged-{uuid.uuid4().hex}"
    ordered = batch.select(*[qcol(c) for c in batch.columns if c != partition_column], qcol(partition_column))
    try:
        names = _write(dedup_keep_last(ordered, keys, order_by), folder, partition_column)
        yield StagedBatch(_read(spark, [f"{folder}/{n}" for n in names], ordered.schema), names)
    finally:
        _remove_own_folder(spark, folder)


def merge_staged(
    staged: StagedBatch, path: str, keys: Sequence[str], order_by: str = "row_ord", partition_column: str = "part"
) -> MergeResult:
    """Merge a staged batch into the table at ``path``, rewriting the partitions it touches.

    Nothing is written when no batch row is newer than the stored row of its key.
    """
    spark = staged.rows.sparkSession
    rows = staged.rows
    if _current(spark, path.rstrip("/")) is not None:
        if not staged.partitions:
            return MergeResult(False, [])
        current = read_stored(spark, path, None, staged.partitions).select(*rows.columns)
        cond = reduce(lambda a, b: a & b, [qcol(k).eqNullSafe(F.col(f"_c_{k}")) for k in keys])
        stored = current.select(*[qcol(k).alias(f"_c_{k}") for k in keys], qcol(order_by).alias("_c_order"))
        newer = rows.join(stored, cond, "left").where(F.col("_c_order").isNull() | (qcol(order_by) > F.col("_c_order")))
        if newer.isEmpty():
            return MergeResult(False, staged.partitions)
        rows = dedup_keep_last(current.unionByName(rows), keys, order_by)
    replace_partitions(rows, path, partition_column, staged.partitions)
    return MergeResult(True, staged.partitions)


def merge_latest(
    batch: DataFrame, path: str, keys: Sequence[str], order_by: str = "row_ord", partition_column: str = "part"
) -> MergeResult:
    """Merge ``batch`` into the keep-last table at ``path`` (created on first use)."""
    with staged_batch(batch, path, keys, order_by, partition_column) as staged:
        return merge_staged(staged, path, keys, order_by, partition_column)


def replace_partitions(rows: DataFrame, path: str, partition_column: str, partitions: Sequence[str]) -> None:
    """Replace the named partitions of the table at ``path`` by ``rows``, which may read from it.

    A named partition without rows disappears; the other partitions stay as they are.
    """
    spark = rows.sparkSession
    path = path.rstrip("/")
    version = _current(spark, path)
    folder = f"rows-{uuid.uuid4().hex}"
    written = _write(rows, f"{path}/{folder}", partition_column)
    folders = {n: f for n, f in (version["folders"] if version else {}).items() if n not in set(partitions)}
    _publish(spark, path, rows.schema, folders | {n: folder for n in written})


def read_stored(
    spark: SparkSession, path: str, partition_column: str | None = "part", partitions: Sequence[str] | None = None
) -> DataFrame:
    """The rows of the table at ``path``, or of some of its partitions, without ``partition_column``."""
    path = path.rstrip("/")
    version = _current(spark, path)
    if version is None:
        raise ValueError(f"no table is stored at {path}")
    wanted = version["folders"] if partitions is None else {n: f for n, f in version["folders"].items() if n in set(partitions)}
    df = _read(spark, [f"{path}/{f}/{n}" for n, f in wanted.items()], StructType.fromJson(version["schema"]))
    return df.drop(partition_column) if partition_column else df


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table has been published at ``path``."""
    return bool(_versions(spark, path.rstrip("/")))


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of the table that its newest version does not read: earlier rows and stopped jobs."""
    path = path.rstrip("/")
    version = _current(spark, path)
    used = set(version["folders"].values()) if version else set()
    return [f"{path}/{n}" for n in _names(spark, path) if n.startswith(("rows-", "staged-")) and n not in used]
