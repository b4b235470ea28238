"""Records of delimited text files whose quoted fields may span lines, read by many tasks per file.

Whether a line break ends a record depends on how many quotes came before it in
the file.  So the quotes of each split of a file are counted first; their running
sum tells which splits begin inside a quoted field.  After that every task finds the
records of its own splits.  Only the pieces of records that cross from one split
into another are brought together by a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUOTE = '"'


class OpenQuote(ValueError):
    """A file ends inside a quoted field."""


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all files at ``path`` with their file and where their split of it starts."""
    # Files are read more than once and must be split alike each time, also if executors come or go meanwhile.
    # A session of its own holds the number that Spark would otherwise take from the cores it has at that moment.
    reader = spark.newSession()
    for setting in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes", "spark.sql.shuffle.partitions"):
        reader.conf.set(setting, spark.conf.get(setting))
    cores = spark.sparkContext.defaultParallelism
    reader.conf.set("spark.sql.files.minPartitionNum", spark.conf.get("spark.sql.files.minPartitionNum", None) or str(cores))
    lines = reader.read.option("lineSep", "\n").text(path)
    return lines.select("value", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))


def _splits(lines: DataFrame) -> DataFrame:
    """One row per split: whether it begins inside a quoted field, and in which split that record began."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit(QUOTE)))
    found = lines.groupBy("file", "start").agg(F.sum(quotes % 2).alias("turns"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return found.select(
        "file",
        "start",
        (F.coalesce(F.sum("turns").over(before), F.lit(0)) % 2 == 1).alias("inside"),
        F.last(F.when(F.col("turns") > 0, F.col("start")), ignorenulls=True).over(before).alias("began"),
        (F.sum("turns").over(Window.partitionBy("file")) % 2 == 1).alias("unclosed"),
    )


def _joined(lines: pa.Array, ends: np.ndarray) -> pa.Array:
    """The ``lines`` up to each of the places ``ends``, joined by line breaks."""
    if len(ends) == len(lines):
        return lines
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, ends + 1), pa.int32()), lines), "\n")


def _record_finder(inside: set[tuple[int, int]], crossing: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds the whole records of each split, or with ``crossing`` the pieces of those that reach into another.

    ``inside`` has the splits that begin inside a quoted field.  The first record of a file is its header and is left out.
    """

    def rows(texts: pa.Array, split: tuple[int, int], begins: bool) -> pa.RecordBatch:
        same = [pa.array(np.full(len(texts), v)) for v in (*split, begins)]
        return pa.RecordBatch.from_arrays([texts, *same], ["record", "file", "start", "begins"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split: tuple[int, int] | None = None
        held: list[str] = []  # lines of the record that is open
        is_open = begins = header = False

        def rest() -> Iterator[pa.RecordBatch]:
            if crossing and held:
                yield rows(pa.array(["\n".join(held)]), split, begins)

        for batch in batches:
            file, start = (batch.column(c).to_numpy() for c in ("file", "start"))
            edges = np.flatnonzero((np.diff(file) != 0) | (np.diff(start) != 0)) + 1
            for low, high in zip([0, *edges], [*edges, batch.num_rows], strict=True):
                if low == high:
                    continue
                here = (int(file[low]), int(start[low]))
                if here != split:
                    yield from rest()
                    split, held, is_open = here, [], here in inside
                    begins, header = not is_open, here[1] == 0
                lines = batch.column("value").slice(low, high - low)
                odd = pc.count_substring(lines, QUOTE).to_numpy() % 2
                ends = np.flatnonzero((np.cumsum(odd) + is_open) % 2 == 0)
                is_open = bool((odd.sum() + is_open) % 2)
                if not len(ends):
                    held.extend(lines.to_pylist())
                    continue
                found = _joined(lines.slice(0, ends[-1] + 1), ends)
                if held or not begins:
                    first = "\n".join([*held, found[0].as_py()])
                    if begins:
                        found = pa.concat_arrays([pa.array([first]), found.slice(1)])
                    else:
                        found = found.slice(1)
                        if crossing:
                            yield rows(pa.array([first]), split, False)
                if header:
                    found, header = found.slice(1), False
                if not crossing and len(found):
                    yield rows(found, split, True)
                held, begins = lines.slice(ends[-1] + 1).to_pylist(), True
        yield from rest()

    return run


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all files at ``path`` but their header lines, as one column ``record`` of unparsed text.

    Empty lines between records are left out, and a carriage return before the line
    break that ends a record belongs to that line break.  Raises :class:`OpenQuote` if
    a quoted field is still open at the end of a file.
    """
    lines = _lines(spark, path)
    splits = _splits(lines)
    # One small row per split that begins inside a field: at most one in ``maxPartitionBytes`` of input.
    marked = splits.where("inside or unclosed").collect()
    if any(r["unclosed"] for r in marked):
        raise OpenQuote(f"{path}: a quoted field is not closed")
    inside = {(r["file"], r["start"]) for r in marked}
    shape = "record string, file long, start long, begins boolean"
    found = lines.mapInArrow(_record_finder(inside, False), shape).select("record")
    if inside:
        pieces = lines.mapInArrow(_record_finder(inside, True), shape)
        began = lines.sparkSession.createDataFrame(
            [(r["file"], r["start"], r["began"]) for r in marked], "file long, start long, began long"
        )
        owner = F.when(F.col("begins"), F.col("start")).otherwise(F.col("began")).alias("owner")
        parts = pieces.join(began, ["file", "start"], "left").select("file", owner, F.struct("start", "record").alias("part"))
        whole = parts.groupBy("file", "owner").agg(F.array_sort(F.collect_list("part")).alias("parts"))
        found = found.union(whole.select(F.array_join("parts.record", "\n")))
    found = found.select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record != ''")
    # The result belongs to the session of its first part, which is to be the caller's.
    return spark.createDataFrame([], "record string").union(found)
