"""Reading delimited files in splits that cut through quoted fields."""

from __future__ import annotations

import csv
import io
import random

import pytest

from ordermart.sources import csv as CSV
from ordermart.sources import schemas as S
from ordermart.sources.records import OpenQuote, read_records


@pytest.fixture
def small_splits(spark):
    """Files are split every 150 bytes."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def comments(n: int, seed: int) -> list[list[str]]:
    """Made-up rows with quotes, commas, backslashes and line breaks; a few fill several splits."""
    rng = random.Random(seed)
    parts = ["bom", "\n", '"', ",", "\\", "é", " ", "\r\n", "não chegou", "\n\n"]
    rows = []
    for i in range(n):
        size = 150 if i % 40 == 7 else rng.randrange(1, 9)
        text = "".join(rng.choice(parts) for _ in range(size)) if i % 3 else "ok"
        rows.append([str(i), text])
    return rows


def as_csv(rows: list[list[str]], end: str) -> str:
    out = io.StringIO()
    csv.writer(out, lineterminator=end).writerows([["id", "comment"], *rows])
    return out.getvalue()


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_file_is_read_by_many_tasks_with_equal_rows(spark, tmp_path, small_splits, end):
    rows = {f"{n}.csv": comments(120, n) for n in range(2)}
    for name, content in rows.items():
        (tmp_path / name).write_bytes(as_csv(content, end).encode())
    found = read_records(spark, str(tmp_path))
    assert found.rdd.getNumPartitions() > 10
    back = [next(csv.reader(io.StringIO(r["record"], newline=""))) for r in found.collect()]
    assert sorted(back) == sorted(rows["0.csv"] + rows["1.csv"])


def test_feed_keeps_values_that_cross_splits(spark, tmp_path, small_splits):
    spec = S.CATEGORY_TRANSLATION
    rows = comments(80, 5)
    (tmp_path / f"{spec.name}.csv").write_bytes(as_csv(rows, "\n").encode())
    raw = CSV.read_raw(spark, str(tmp_path / f"{spec.name}.csv"), spec)
    assert sorted(map(list, raw.collect())) == sorted(rows)


def test_empty_files_and_lines_have_no_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text("")
    (tmp_path / "b.csv").write_text("id,comment\n")
    (tmp_path / "c.csv").write_text("id,comment\n\n1,a\n\n2,b")
    assert sorted(r[0] for r in read_records(spark, str(tmp_path)).collect()) == ["1,a", "2,b"]


def test_quote_that_is_never_closed_is_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,comment\n1,"a\n2,b\n')
    with pytest.raises(OpenQuote):
        read_records(spark, str(tmp_path))
