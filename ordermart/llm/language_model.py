"""Scoring documents by the cross-entropy difference of two language models.

One model is trained on the texts that others should resemble, the other on the
whole corpus.  Both predict every word, and the end of the text, over one
vocabulary: all words of the corpus, each with its own count.  The corpus counts
are scaled to the size of the target texts, so that the same share of the words
means the same probability in both.  A document's score is the mean difference of
the two losses per token: the lower, the closer to the target texts.

A model's loss is the mean of two: of the word by itself, and of the word after
the one before.  With a fixed count added to everything, a token's difference is
then a sum of one term for each word and bigram, which follows from how often the
corpus and the target texts hold it.  Every task has the terms of common words and
bigrams at hand, as their share bounds how many there are.  All others are gathered
by what they are, which counts them, and what they add goes back to their texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.common import saved, text_blocks

# What every word and bigram of the vocabulary counts before any is seen.
ADDED = 0.5
# A word or bigram is common if it is more than one in this many; so fewer than this many are.
COMMON = 2**20
# Bigrams can be common if both words are more than one in this many.  No other bigram gathers more than that share.
FREQUENT = 2**12

# About how many words and as many bigrams are gathered at once.
GATHERED = 1 << 20
# How much text, in bytes, is counted at once.
TEXT = 1 << 22

_EDGE = np.uint64(2)


def tokens(text: str | None) -> np.ndarray:
    """Hashes of the words of ``text`` between two marks of its edges; empty for a text without words.

    A-Z are lower-cased and words are parted by ASCII white space.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    return np.concatenate([[_EDGE], words, [_EDGE]]).astype(np.uint64)


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every two neighbours the keys of the first, of the second and of both, and the place of their text.

    Keys of words are even and those of bigrams odd.  The mark at a text's start counts as a word, that at its end does not.
    """
    found = [tokens(t) for t in texts]
    text = np.repeat(np.arange(len(found)), [len(f) for f in found])
    token = np.concatenate([np.empty(0, np.uint64), *found])
    same = text[:-1] == text[1:]
    before, after = token[:-1][same], token[1:][same]
    both = (before ^ (before >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + after
    word = lambda hashes: (hashes & ~np.uint64(1)).view(np.int64)
    return word(before), word(after), (both | np.uint64(1)).view(np.int64), text[:-1][same]


def _find(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each key in the sorted ``known`` ones, and whether it is among them."""
    at = np.minimum(np.searchsorted(known, keys), max(0, len(known) - 1))
    return at, known[at] == keys if len(known) else np.zeros(len(keys), bool)


def _counts(frequent: np.ndarray | None = None) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count words, or the bigrams of two ``frequent`` words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, TEXT):
            keys, after, bigrams, text = _grams(batch.column("text").to_pylist())
            if frequent is not None:
                both = _find(keys, frequent)[1] & _find(after, frequent)[1]
                keys, text = bigrams[both], text[both]
            target = batch.column("target").to_numpy(zero_copy_only=False)[text]
            key, at = np.unique(keys, return_inverse=True)
            counts = [np.bincount(at, target, len(key)), np.bincount(at, minlength=len(key))]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in (key, *counts)], ["key", "target", "corpus"])

    return run


def _terms(scale: float, words: int) -> Callable[..., np.ndarray]:
    """What words and bigrams add to a token's difference, by their keys and their counts in the corpus and in target texts."""

    def terms(key: np.ndarray, corpus: np.ndarray | int, target: np.ndarray) -> np.ndarray:
        more = lambda added: (np.log(corpus * scale + added) - np.log(target + added)) / 2
        # A word counts once by itself and once as what the next one follows, which may be any of the vocabulary.
        # Texts start as often as they end, so the start's term by itself is the end's.
        return more(ADDED) - np.where(key % 2 == 0, more(ADDED * words), 0.0)

    return terms


def _binaries(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """``values`` cut at ``ends``, each piece as its bytes."""
    offsets = np.concatenate([[0], ends]) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values.tobytes())])


def _joined(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


_TEXTS = pa.struct([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("known", pa.float64())])
_TEXTS_DDL = "array<struct<doc_id: long, n_tokens: long, known: double>>"


def _dealt(common: np.ndarray, common_terms: np.ndarray, terms: Callable[..., np.ndarray], parts: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Deal the words and bigrams of each block of texts into ``parts``, without the sorted ``common`` ones.

    One row of a block also has its texts, each with the sum of its common terms and of what the
    others would add if no other text held them.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for block, batch in enumerate(text_blocks(batches, TEXT), first):
            words, _, bigrams, text = _grams(batch.column("text").to_pylist())
            keys, doc, rows = np.concatenate([words, bigrams]), np.tile(text, 2), batch.num_rows
            at, known = _find(keys, common)
            sums = np.bincount(doc[known], common_terms[at[known]], rows).astype(np.float64)
            keys, doc = keys[~known], doc[~known]
            target = batch.column("target").to_numpy(zero_copy_only=False)[doc]
            sums += np.bincount(doc, terms(keys, 1, target), rows)
            place = (keys >> 1) % parts * rows + doc
            order = np.argsort(place)
            part, ends = np.unique(place[order] // rows, return_counts=True)
            if not len(part):
                part, ends = np.array([block % parts]), np.array([0])
            ends = np.cumsum(ends)
            own = [batch.column("doc_id"), pa.array(np.bincount(text, minlength=rows)), pa.array(sums)]
            offsets = np.where(np.arange(len(part) + 1) > block % len(part), rows, 0)
            columns = {
                "part": pa.array(part.astype(np.int32)),
                "block": pa.array(np.full(len(part), block)),
                "keys": _binaries(keys[order], ends),
                "docs": _binaries((doc * 2 + target)[order].astype(np.int32), ends),
                "texts": pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.StructArray.from_arrays(own, fields=list(_TEXTS))),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _gathered(terms: Callable[..., np.ndarray]) -> Callable[[pa.Table], pa.Table]:
    """Count what one part holds, and sum for each text by how much its terms differ from those of what occurs once."""

    def run(part: pa.Table) -> pa.Table:
        keys, docs = _joined(part["keys"], np.int64), _joined(part["docs"], np.int32)
        row = np.repeat(np.arange(part.num_rows), [len(k) // 8 for k in part["keys"].to_pylist()])
        key, at = np.unique(keys, return_inverse=True)
        corpus = np.bincount(at, minlength=len(key))
        each = terms(key, corpus, np.bincount(at, docs % 2, len(key)))
        again = corpus[at] > 1
        keys, docs, row, at = keys[again], docs[again], row[again], at[again]
        more = each[at] - terms(keys, 1, docs % 2)
        place = row << 32 | docs >> 1
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        sums = np.add.reduceat(more, starts) if len(starts) else more
        ends = np.searchsorted(row[starts], np.arange(part.num_rows), "right")
        docs = _binaries((docs >> 1)[starts], ends)
        return pa.table({"block": part["block"], "docs": docs, "sums": _binaries(sums, ends), "texts": part["texts"]})

    return run


def _scores(block: pa.Table) -> pa.Table:
    """The scores of a block's texts."""
    texts = block["texts"].combine_chunks().flatten()
    doc_id, n_tokens, known = texts.flatten()
    more = np.bincount(_joined(block["docs"], np.int32), _joined(block["sums"], np.float64), len(texts))
    score = (known.to_numpy() + more) / np.maximum(1, n_tokens.to_numpy())
    return pa.table({"doc_id": doc_id, "n_tokens": n_tokens, "score": score})


def cross_entropy_difference(
    docs: DataFrame, targets: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score every document: loss under the target model less loss under the corpus model, per token.

    The first column of ``targets`` has the ids of the documents to learn the target
    model from; the corpus model learns from all.  Returns one row per input row with
    ``doc_id``, ``n_tokens`` (its words and the end) and ``score``.  Texts that
    are NULL or have no words have no tokens and score 0, as do all if there are no
    targets or every row is one.  Rows with equal id and text get equal scores.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    chosen = targets.select(targets[targets.columns[0]].cast("long").alias("target_id")).dropna().distinct()
    # However long the list of ids is, no task holds more than its share of it.
    marked = rows.join(chosen.hint("shuffle_hash"), F.col("doc_id") == F.col("target_id"), "left")
    texts = saved(marked.select("doc_id", "text", F.col("target_id").isNotNull().alias("target")), "texts")

    def counted(frequent: np.ndarray | None = None) -> DataFrame:
        found = texts.mapInArrow(_counts(frequent), "key long, target long, corpus long")
        return found.groupBy("key").agg(F.sum("target").alias("target"), F.sum("corpus").alias("corpus"))

    words = saved(counted(), "words")
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("target", "corpus")]
    whole = words.agg(*sums, F.count("*").alias("words")).first()
    more_than = lambda one_in: F.col("corpus") * one_in > whole["corpus"]
    frequent = np.sort(words.where(more_than(FREQUENT)).toPandas()["key"].to_numpy(np.int64))
    common = words.union(counted(frequent)).where(more_than(COMMON)).toPandas().sort_values("key")
    key, target, corpus = (common[c].to_numpy(np.int64) for c in ("key", "target", "corpus"))
    terms = _terms(whole["target"] / max(1, whole["corpus"]), whole["words"])
    deal = _dealt(key, terms(key, corpus, target), terms, 1 + whole["corpus"] // GATHERED)
    dealt = texts.mapInArrow(deal, f"part int, block long, keys binary, docs binary, texts {_TEXTS_DDL}")
    summed = dealt.groupBy("part").applyInArrow(_gathered(terms), f"block long, docs binary, sums binary, texts {_TEXTS_DDL}")
    return saved(summed, "sums").groupBy("block").applyInArrow(_scores, "doc_id long, n_tokens long, score double")
