"""Packing tokenized documents into sequences of fixed length, best fit first.

Documents and gaps are matched in bulk.  Sizes are whole numbers up to the
sequence length, so sorting by size leaves at most that many runs of equal
documents and of equal gaps, whatever the number of documents.  Each sweep
takes the longest waiting run of documents to the run of smallest gaps that
hold it (its successor), settles who goes where by rank within the runs, shrinks
the gaps and repeats; documents without a successor open new sequences.  Spark
counts the runs and ranks the documents; the sweeps see runs, never documents.
"""

from __future__ import annotations

import base64
import functools
import json
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.common import pieces, running_total, saved

LENGTH = 2048
SEPARATOR = 0
CACHED = 400_000

# The pre-tokenizer pattern that belongs to the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode white space, as the pattern's \s has it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Stretches that PATTERN never joins across: a word with the space before it, or white space.
_STRETCH = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")


def read_ranks(vocabulary: str) -> dict[bytes, int]:
    """The id of every byte sequence in the text of a rank file."""
    lines = vocabulary.encode().split(b"\n")
    return {base64.b64decode(a): int(b) for a, b in (x.split() for x in lines if x.strip())}


def added_tokens(path: str) -> dict[str, int]:
    """The tokens that a tokenizer file adds to its vocabulary, with their ids."""
    return {t["content"]: t["id"] for t in json.loads(Path(path).read_text(encoding="utf-8"))["added_tokens"]}


class _Ids(dict):
    """Token ids, as little-endian unsigned 32-bit bytes, by stretch of text.

    ``added`` has the tokens that are looked for before a text is cut into stretches.
    """

    def __init__(self, vocabulary: str, added: tuple[tuple[str, int], ...] = ()):
        super().__init__()
        self.encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=read_ranks(vocabulary), special_tokens={})
        self.added = {token: np.array([i], "<u4").tobytes() for token, i in added}
        longest_first = sorted(map(re.escape, self.added), key=len, reverse=True)
        self.marks = re.compile(f"({'|'.join(longest_first)})") if added else None

    def __missing__(self, stretch: str) -> bytes:
        ids = np.array(self.encoding.encode_ordinary(stretch), "<u4").tobytes()
        if len(stretch) <= 40:
            if len(self) >= CACHED:
                self.clear()
            self[stretch] = ids
        return ids


@functools.cache
def _ids(vocabulary: str, added: tuple[tuple[str, int], ...]) -> _Ids:
    return _Ids(vocabulary, added)


def token_bytes(text: str, ids: _Ids) -> bytes:
    """The ids of ``text``, four bytes each."""
    parts = ids.marks.split(text) if ids.marks else [text]
    found = [b"".join(map(ids.__getitem__, _STRETCH.findall(p))) for p in parts[::2]]
    for at, token in enumerate(parts[1::2]):
        found[at] += ids.added[token]
    return b"".join(found)


def cut(n: int, length: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` tokens; only the first may be short."""
    first = n % length or length
    return [(0, first)] + [(at, length) for at in range(first, n, length)]


def _tokenized(vocabulary: str, added: tuple[tuple[str, int], ...], length: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([SEPARATOR], "<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = _ids(vocabulary, added)
        for batch in (p for b in batches for p in pieces(b, 1000)):
            rows, out = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                found = token_bytes(text or "", ids) + end
                for i, (at, n) in enumerate(cut(len(found) // 4, length)):
                    rows.append(row)
                    out.append((i, at, n, zlib.crc32(found[4 * at : 4 * (at + n)])))
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), *columns], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return run


def best_fit(counts: dict[int, int], length: int) -> list[tuple[int, int, int, int, int]]:
    """Where runs of equal sizes go: (size, first rank, count, first sequence, offset).

    ``counts`` has the number of documents by size.  The result has at most a
    few runs for each size and place in a sequence: it is bounded by ``length``.
    """
    plan: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}
    order: list[int] = []
    opened = 0

    def put(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                gaps[gap] = []
                insort(order, gap)
            gaps[gap].append((first, n))

    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            at = bisect_left(order, size)
            if at < len(order):
                gap = order[at]
                first, n = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap]
                    order.pop(at)
            else:
                gap, first, n = length, opened, -(-left // (length // size))
                opened += n
            each = gap // size
            full, over = min(n, left // each), 0
            if full < n:
                over = left - full * each
            for layer in range(each):
                here = full + (layer < over)
                if here:
                    plan.append((size, rank, here, first, length - gap + layer * size))
                    rank += here
            left -= full * each + over
            put(gap - each * size, first, full)
            if full < n:
                put(gap - over * size, first + full, 1)
                put(gap, first + full + 1, n - full - 1)
    return plan


def pack(
    docs: DataFrame,
    vocabulary: str,
    *,
    added: dict[str, int] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = LENGTH,
) -> DataFrame:
    """Place every document's tokens in sequences of at most ``length``, using as few as best fit finds.

    ``vocabulary`` is the path of a byte-level rank file.  Where a text has one of
    the ``added`` tokens, it becomes that token's id; without them such a text is
    read like any other.  A document is its ids
    and a closing 0; a longer one is cut into pieces of ``length``, of which the
    first may be short.  Returns per piece ``doc_id``, ``piece``, ``start``
    (tokens of the document before it), ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``; the pieces of a sequence follow each other
    without gaps from 0.  A NULL text is an empty document of one token.
    Repeated rows are packed each by itself.  Other columns are not read.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    shape = "doc_id long, piece int, start long, length long, ids_crc32 long"
    cuts = saved(rows.mapInArrow(_tokenized(Path(vocabulary).read_text(), tuple((added or {}).items()), length), shape), "pieces")
    ranked = running_total(cuts, "length", F.lit(1), ["doc_id", "piece", "ids_crc32"], "rank")
    counts = {r["length"]: r["count"] for r in cuts.groupBy("length").count().collect()}
    shape = "size long, first_rank long, n long, first_sequence long, offset long"
    runs = F.broadcast(docs.sparkSession.createDataFrame(best_fit(counts, length), shape))
    here = (F.col("length") == F.col("size")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("first_rank") + F.col("n"))
    sequence = F.col("first_sequence") + F.col("rank") - F.col("first_rank")
    placed = ranked.join(runs, here).withColumn("sequence_id", sequence)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
