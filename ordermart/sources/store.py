"""Replaceable Parquet tables with all-or-nothing replacement.

A table ``<base>/<name>`` holds versions ``version=<stamp>-<id>``.  A write
always goes to a new version folder; Spark's job commit drops ``_SUCCESS``
into it only once every task has committed.  Readers take the newest
version that has the marker, so a failed or half-written replacement is
never visible and the previous content stays readable.  Other tables under
``<base>`` are never touched.

Superseded versions are left in place: removing them is a retention policy
for the storage layer (lifecycle rules, a vacuum job), not for a writer that
may be racing a reader.

The same commit rule serves the streaming sinks: every micro-batch writes an
attempt folder, and a replayed batch is skipped when one attempt of it has
already committed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ordermart.session import new_work_dir

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def is_committed(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder.rstrip('/')}/{SUCCESS}")


def _new_version_name() -> str:
    return f"version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, base: str, name: str) -> str | None:
    """Path of the newest committed version of table ``name``, or None."""
    root = f"{base.rstrip('/')}/{name}"
    for v in reversed(list_subdirs(spark, root)):
        if v.startswith("version=") and is_committed(spark, f"{root}/{v}"):
            return f"{root}/{v}"
    return None


def write_table(
    df: DataFrame,
    base: str,
    name: str,
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> str:
    """Write ``df`` as a new version of table ``name`` under ``base``; returns the version path."""
    path = f"{base.rstrip('/')}/{name}/{_new_version_name()}"
    w = df.write.mode("errorifexists").options(**(options or {}))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder, so that later steps read one and the same copy."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_pending(df: DataFrame, base: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a version of ``name`` that readers do not see yet; returns its path.

    :func:`publish` makes it the current version, :func:`discard` removes it.  Most of a
    table is ids, which zstd stores in little more than half the bytes that snappy needs.
    """
    path = f"{base.rstrip('/')}/{name}/pending-{_new_version_name()}"
    df.write.mode("errorifexists").option("compression", "zstd").partitionBy(*(partition_by or [])).parquet(path)
    return path


def publish(spark: SparkSession, pending: str) -> str:
    """Turn a pending version written by :func:`write_pending` into the current version."""
    parent, leaf = pending.rstrip("/").rsplit("/", 1)
    target = f"{parent}/{leaf.removeprefix('pending-')}"
    src, fs = _fs(spark, pending)
    dst, _ = _fs(spark, target)
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {pending}")
    return target


def new_pending_folder(base: str, name: str) -> str:
    """Path for a pending version of ``name`` that holds several tables; :func:`publish_folder` makes it current."""
    return f"{base.rstrip('/')}/{name}/pending-{_new_version_name()}"


def publish_folder(spark: SparkSession, pending: str) -> str:
    """Mark a pending folder of tables as complete and publish it in one step."""
    mark, fs = _fs(spark, f"{pending.rstrip('/')}/{SUCCESS}")
    fs.create(mark).close()
    return publish(spark, pending)


def discard(spark: SparkSession, pending: str) -> None:
    """Remove a pending version this run wrote and did not publish."""
    if "/pending-" not in pending:
        raise ValueError(f"{pending} is not a pending version")
    p, fs = _fs(spark, pending)
    fs.delete(p, True)


def read_table(spark: SparkSession, base: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """The current content of table ``name``; raises when it has no committed version."""
    path = current_version(spark, base, name)
    if path is None:
        raise FileNotFoundError(f"table {name} has no committed version under {base}")
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    df = r.parquet(path)
    return df.select(*[f.name for f in schema.fields]) if schema is not None else df


# ---------------------------------------------------------------- per-batch sinks


def batch_folder(target: str, batch_id: int) -> str:
    return f"{target.rstrip('/')}/batch={batch_id:012d}"


def write_batch(df: DataFrame, target: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows under ``target`` exactly once.

    A replayed batch whose earlier attempt committed is skipped; an attempt
    that never committed is ignored by readers.
    """
    spark = df.sparkSession
    folder = batch_folder(target, batch_id)
    for a in list_subdirs(spark, folder):
        if is_committed(spark, f"{folder}/{a}"):
            return
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{folder}/attempt={uuid.uuid4().hex[:12]}")


def committed_batches(spark: SparkSession, target: str) -> list[tuple[int, str]]:
    """(batch id, path) of one committed attempt per batch, in batch order."""
    out = []
    for b in list_subdirs(spark, target):
        if not b.startswith("batch="):
            continue
        folder = f"{target.rstrip('/')}/{b}"
        for a in list_subdirs(spark, folder):
            if is_committed(spark, f"{folder}/{a}"):
                out.append((int(b.split("=", 1)[1]), f"{folder}/{a}"))
                break
    return out


def read_batches(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """All committed batch rows with a ``batch_id`` column (empty when there are none).

    Folders written with ``partition_by`` show their partition column when
    ``schema`` names it, and filters on it prune folders.
    """
    from pyspark.sql import functions as F

    parts = committed_batches(spark, target)
    if not parts:
        empty = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        return spark.createDataFrame([], empty)
    # All attempts share ``target`` as the root of their folder structure.
    df = spark.read.schema(schema).option("basePath", target).parquet(*[p for _, p in parts])
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"batch=(\d+)", 1).cast("bigint")
    return df.select(*[f.name for f in schema.fields]).withColumn("batch_id", batch)
