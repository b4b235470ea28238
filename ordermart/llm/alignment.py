"""Aligning the tokens that two vocabularies give the same texts.

Both token sequences of a text cover the same bytes, so merging their end
positions yields every pair of overlapping tokens and every place where both end.
Texts are merged in lockstep: one vector holds the two positions of all texts of
a block, each step links the tokens there, notes common ends and moves whichever
token ends first; texts that are through are taken out.  A long text starts from
several places at once, so that no text keeps the others waiting.

How many documents link a pair of tokens is counted over the whole corpus.  A
block of texts states each of its pairs once, and asks for its count once: what
is shuffled is a fraction of the links, and no task holds more than a block.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.common import saved, text_blocks
from ordermart.llm.packing import CACHED, PATTERN, SPACE, read_ranks

BLOCK_BYTES = 1 << 22
# A text starts anew after so many tokens.
STRIDE = 256

# White space of either vocabulary; a space after anything else always starts a new token in both.
_OTHER_WHITE = SPACE.replace(" ", r"\x1c-\x1f")
_WHITE = " " + _OTHER_WHITE
_STRETCH = re.compile(f"[{_WHITE}]*[^{_WHITE}]+(?:[{_OTHER_WHITE}][{_WHITE}]*[^{_WHITE}]*)*|[{_WHITE}]+")


class _Side:
    """One vocabulary's ids for the stretches of text met so far."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths
        self._ids, self._starts, self._counts = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, counts: np.ndarray) -> None:
        starts = len(self._ids) + np.cumsum(counts) - counts
        self._ids = np.concatenate((self._ids, ids))
        self._starts, self._counts = np.concatenate((self._starts, starts)), np.concatenate((self._counts, counts))

    def of(self, stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and byte lengths of the tokens of numbered stretches, and how many each has."""
        counts = self._counts[stretches]
        ends = np.cumsum(counts)
        at = np.repeat(self._starts[stretches] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)
        ids = self._ids[at]
        return ids, self._lengths[ids], counts


class Tokens:
    """Both vocabularies' tokens.  Stretches of text that have been met are not tokenized again."""

    def __init__(self, ranks: str, model: bytes):
        first = read_ranks(ranks)
        self._first = tiktoken.Encoding("first", pat_str=PATTERN, mergeable_ranks=first, special_tokens={})
        self._second = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self._second.id_to_piece(i) for i in range(self._second.get_piece_size())]
        self._space = names.index("▁")
        self._covered = [
            bytes([int(n[3:5], 16)]) if self._second.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)
        ]
        self._lengths = np.zeros(max(first.values()) + 1, np.int64), np.array([len(b) for b in self._covered])
        self._lengths[0][list(first.values())] = [len(b) for b in first]
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._same = np.zeros(0, bool)
        self._sides = tuple(map(_Side, self._lengths))

    def _learn(self, stretches: set[str]) -> None:
        # The first vocabulary joins nothing across stretches unless one ends in white space.
        firm, loose = ([s for s in stretches if s[-1].isspace() == kind] for kind in (False, True))
        new = firm + loose
        sizes = np.array([len(s.encode()) for s in new])
        first = np.concatenate([self._first.encode_to_numpy(s).astype(np.int64) for s in ("".join(firm), *loose) if s])
        ends = np.searchsorted(np.cumsum(self._lengths[0][first]), np.cumsum(sizes)) + 1
        self._sides[0].add(first, np.diff(ends, prepend=0))
        # The second puts a space before every text, but none before an empty one.
        second = [found or [self._space] for found in self._second.encode([s[1:] for s in new], num_threads=1)]
        self._sides[1].add(np.fromiter(itertools.chain.from_iterable(second), np.int64), np.array([len(x) for x in second]))
        same = [b"".join(map(self._covered.__getitem__, x)) == s.encode() for s, x in zip(new, second, strict=True)]
        self._same = np.concatenate((self._same, same))
        self._numbers.update(zip(new, range(len(self._numbers), len(self._numbers) + len(new)), strict=True))

    def of(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For either vocabulary: ids, byte lengths and the number of tokens per text.

        Each text is read with a space before it.  An empty one has no tokens, nor has one whose bytes differ.
        """
        found = [_STRETCH.findall(" " + t) if t else [] for t in texts]
        every = list(itertools.chain.from_iterable(found))
        if len(self._numbers) > CACHED:
            self._forget()
        if new := set(every) - self._numbers.keys():
            self._learn(new)
        numbers = np.fromiter(map(self._numbers.__getitem__, every), np.int64, len(every))
        text = np.repeat(np.arange(len(texts)), [len(f) for f in found])
        usable = np.bincount(text[~self._same[numbers]], minlength=len(texts))[text] == 0
        numbers, text = numbers[usable], text[usable]
        out = []
        for side in self._sides:
            ids, lengths, counts = side.of(numbers)
            out.append((ids, lengths, np.bincount(text, counts, len(texts)).astype(np.int64)))
        return out


@functools.cache
def _tokens(ranks: str, model: bytes) -> Tokens:
    return Tokens(ranks, model)


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links (a, b) between overlapping tokens, and which of them end together.

    ``ends_a`` and ``ends_b`` are where the tokens of all texts end, counted through.
    ``starts`` has the tokens of A where merging begins: the first of each text at least.
    """
    begins = np.concatenate(([0], ends_a))[starts]
    a, b, stop = starts, np.searchsorted(ends_b, begins, "right"), np.append(starts[1:], len(ends_a))
    links_a, links_b, cuts = [a[:0]], [b[:0]], [np.zeros(0, bool)]
    while len(a):
        off = ends_a[a] - ends_b[b]
        links_a.append(a)
        links_b.append(b)
        cuts.append(off == 0)
        a, b = a + (off <= 0), b + (off >= 0)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return np.concatenate(links_a), np.concatenate(links_b), np.concatenate(cuts)


@functools.cache
def _written(ids: int) -> list[bytes]:
    """Every id followed by each of the three separators."""
    return [b"%d%c" % (i, c) for i in range(ids) for c in b",|;"]


def _groups(ids_a: np.ndarray, ids_b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, starts: np.ndarray) -> list[str]:
    """The SHA-256 of each text's groups; an empty string for a text without tokens."""
    last_a, last_b = np.flatnonzero(cut_a), np.flatnonzero(cut_b)
    group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
    codes = np.empty(len(ids_a) + len(ids_b), np.int64)
    codes[np.arange(len(ids_a)) + np.concatenate(([0], last_b + 1))[group_a]] = 3 * ids_a + cut_a
    codes[np.arange(len(ids_b)) + last_a[group_b] + 1] = 3 * ids_b + 2 * cut_b
    text = _written(int(codes.max(initial=0)) // 3 + 1)
    parts = (codes[s:e].tolist() for s, e in zip(starts[:-1], starts[1:], strict=True))
    return [hashlib.sha256(b"".join(map(text.__getitem__, p))[:-1]).hexdigest() if p else "" for p in parts]


_TEXTS = "block long, id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"
_PAIRS = "a array<int>, b array<int>, documents array<long>"


def align(ids: list[int | None], texts: list[str | None], tokens: Tokens) -> dict[str, list]:
    """The columns of a block: one row per text, then one with the block's pairs."""
    (ids_a, lengths_a, n_a), (ids_b, lengths_b, n_b) = tokens.of(texts)
    from_a = np.concatenate(([0], np.cumsum(n_a)))
    starts = np.unique(np.concatenate([np.arange(s, e, STRIDE) for s, e in zip(from_a[:-1], from_a[1:], strict=True)]))
    a, b, cuts = lockstep(np.cumsum(lengths_a), np.cumsum(lengths_b), starts.astype(int))
    text_of = np.repeat(np.arange(len(texts)), n_a)
    cut_a, cut_b = np.zeros(len(ids_a), bool), np.zeros(len(ids_b), bool)
    cut_a[a[cuts]] = cut_b[b[cuts]] = True
    hashes = _groups(ids_a, ids_b, cut_a, cut_b, from_a + np.concatenate(([0], np.cumsum(n_b))))
    # Each text's pairs as places among the distinct pairs of the block.
    pairs, place = np.unique(ids_a[a] << 32 | ids_b[b], return_inverse=True)
    held, times = np.unique(text_of[a] * max(len(pairs), 1) + place, return_counts=True)
    holder, place = np.divmod(held, max(len(pairs), 1))
    at = np.searchsorted(holder, np.arange(len(texts) + 1))
    place, times = place.astype("<u4"), times.astype("<u4")
    count = functools.partial(np.bincount, minlength=len(texts))
    rows = {
        "id": ids,
        "n_a": n_a.tolist(),
        "n_b": n_b.tolist(),
        "n_groups": count(text_of[a[cuts]]).tolist(),
        "n_links": count(text_of[a]).tolist(),
        "groups_sha256": hashes,
        "pairs": [place[s:e].tobytes() for s, e in zip(at[:-1], at[1:], strict=True)],
        "times": [times[s:e].tobytes() for s, e in zip(at[:-1], at[1:], strict=True)],
    }
    none = [None] * len(texts)
    block = {"a": pairs >> 32, "b": pairs & 0xFFFFFFFF, "documents": np.bincount(place, minlength=len(pairs))}
    return {k: [*v, None] for k, v in rows.items()} | {k: [*none, v] for k, v in block.items()}


def _aligned(ranks: str, model: bytes) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kinds = [("block", pa.int64()), ("id", pa.int64())] + [(n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")]
    kinds += [("groups_sha256", pa.string()), ("pairs", pa.binary()), ("times", pa.binary())]
    schema = pa.schema(kinds + [("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32())), ("documents", pa.list_(pa.int64()))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, number = _tokens(ranks, model), TaskContext.get().partitionId() << 32
        for batch in text_blocks(batches, BLOCK_BYTES):
            ids, texts = batch.column("id").to_pylist(), batch.column("text").to_pylist()
            columns = align(ids, texts, tokens) | {"block": [number] * (len(ids) + 1)}
            yield pa.RecordBatch.from_pydict(columns, schema=schema)
            number += 1

    return run


def _scored(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Add up each text's counts in one block."""
    known = np.zeros((2, counts.num_rows), np.int64)
    places = counts.column("place").to_numpy()
    known[0, places], known[1, places] = counts.column("documents").to_numpy(), counts.column("best").to_numpy().astype(int)
    sums = []
    for pairs, times in zip(texts.column("pairs").to_pylist(), texts.column("times").to_pylist(), strict=True):
        sums.append(known[:, np.frombuffer(pairs, "<u4")] @ np.frombuffer(times, "<u4").astype(np.int64))
    out = texts.select(["id", "n_a", "n_b", "n_groups", "n_links"])
    out = out.append_column("n_best", pa.array([int(s[1]) for s in sums], pa.int64()))
    out = out.append_column("count_sum", pa.array([int(s[0]) for s in sums], pa.int64()))
    return out.append_column("groups_sha256", texts.column("groups_sha256"))


def align_tokenizers(docs: DataFrame, ranks: str, model: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link the tokens of two vocabularies, A and B, in every text and count the linked pairs over all of them.

    ``ranks`` is the path of A's byte-level rank file, ``model`` that of B's
    SentencePiece model.  Both read a text with a space before it; special tokens
    in it are plain text.  Returns per document:

    * ``n_a``, ``n_b``: its tokens; ``n_links``: pairs of overlapping tokens;
      ``n_groups``: parts between places where tokens of both end;
    * ``n_best``: links whose pair is in as many documents as any pair with the
      same token of A (ties included); ``count_sum``: documents that hold the
      pair, summed over links;
    * ``groups_sha256`` of the ids by group, as ``a,a|b;a|b,b``.

    A NULL or empty text, or one whose characters B changes, has zeros and an
    empty string.  Repeated rows count as documents of their own.  Other columns
    are not read.
    """
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
    aligned = saved(rows.mapInArrow(_aligned(Path(ranks).read_text(), Path(model).read_bytes()), f"{_TEXTS}, {_PAIRS}"), "aligned")
    stated = aligned.where("a is not null").select("block", F.posexplode(F.arrays_zip("a", "b", "documents")).alias("place", "pair"))
    stated = stated.select("block", "place", "pair.a", "pair.b", F.col("pair.documents").alias("n"))
    # At most one row per token of B has the same token of A.
    same = Window.partitionBy("a")
    counts = stated.groupBy("a", "b").agg(F.sum("n").alias("documents"))
    counts = counts.withColumn("best", F.col("documents") == F.max("documents").over(same))
    asked = stated.select("block", "place", "a", "b").join(counts, ["a", "b"])
    asked = asked.select(F.col("block").alias("of_block"), "place", "documents", "best")
    texts = aligned.where("a is null").drop("a", "b", "documents")
    shape = "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return texts.groupBy("block").cogroup(asked.groupBy("of_block")).applyInArrow(_scored, shape)
