"""Finding licences in texts by hundreds of ordered signatures.

A text becomes a line of lower-case words.  The words that signatures are keyed by
decide which of them are tried at all, so most texts meet none.  Where detections
lie within each other, the surest signature decides, then the longest.
"""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame

from ordermart.llm.common import pieces
from ordermart.llm.license_rules import Signature, signatures

# Phrases that are reported wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Lower-cases A-Z and turns all other ASCII characters but digits and letters into spaces.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

Found = tuple[str, int, int, float]


@functools.cache
def _by_key() -> dict[bytes, list[tuple[int, Signature]]]:
    found = defaultdict(list)
    for rank, s in enumerate(signatures()):
        found[s.key.encode()].append((rank, s))
    return dict(found)


def outermost(found: list[tuple[int, int, int, Signature]]) -> list[tuple[int, int, int, Signature]]:
    """Leave out detections (start, end, rank, signature) within the words of an as sure or surer one."""
    kept, reach = [], {}
    for start, end, rank, s in sorted(found, key=lambda f: (f[0], -f[1], f[2])):
        if not any(sureness >= s.sureness and furthest >= end for sureness, furthest in reach.items()):
            kept.append((start, end, rank, s))
        reach[s.sureness] = max(end, reach.get(s.sureness, 0))
    return kept


def scan(text: str | None, phrases: Mapping[str, str]) -> tuple[int, list[tuple[str, int]], list[Found]]:
    """The number of words, the places of ``phrases`` and the licences found."""
    found = (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()
    line = b" %b " % b" ".join(found)
    held = set(found)
    hits = [
        (m.start(), m.end(), rank, s)
        for key in _by_key().keys() & held
        for rank, s in _by_key()[key]
        for m in s.pattern.finditer(line)
    ]
    places = [
        (m.start(), label)
        for phrase, label in phrases.items()
        if held.issuperset(phrase.encode().split())
        for m in re.finditer(b" %b(?= )" % phrase.encode(), line)
    ]
    kept = outermost(hits)
    # Words are counted through once, however many places there are.
    numbers, at, word = {}, 0, 0
    for place in sorted({p for p, _ in places} | {x for start, end, *_ in kept for x in (start, end)}):
        word += line.count(b" ", at, place)
        numbers[place], at = word, place
    detected = [(s.label, numbers[start], numbers[end], s.sureness) for start, end, _, s in kept]
    return len(found), [(label, numbers[p]) for p, label in sorted(places)], detected


def _scanned(phrases: dict[str, str]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    place = pa.struct([("label", pa.string()), ("word", pa.int64())])
    licence = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("sureness", pa.float64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b, 1000)):
            found = [scan(t, phrases) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([n for n, _, _ in found], pa.int64()),
                    pa.array([[dict(zip(("label", "word"), p, strict=True)) for p in ps] for _, ps, _ in found], pa.list_(place)),
                    pa.array([[dict(zip(("label", "start", "end", "sureness"), d, strict=True)) for d in ds] for *_, ds in found], pa.list_(licence)),
                ],
                ["id", "n_words", "phrases", "licences"],
            )

    return run


def find_licences(
    docs: DataFrame, *, phrases: Mapping[str, str] = PHRASES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Find the licences that every text names, grants or carries.

    Words are runs of digits, letters and non-ASCII characters, with A-Z in lower
    case.  Returns per row:

    * ``id`` and ``n_words``;
    * ``phrases``: every place where the words of one of ``phrases`` follow each
      other, as (label, word), counted from 0;
    * ``licences``: detections (label, start, end, sureness) that no as sure or
      surer one surrounds; words from ``start`` to before ``end``.

    NULL and empty texts have no words and nothing found.  Repeated rows are
    scanned each.  Other columns are not read.
    """
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
    shape = "id long, n_words long, phrases array<struct<label: string, word: long>>, "
    shape += "licences array<struct<label: string, start: long, end: long, sureness: double>>"
    return rows.mapInArrow(_scanned(dict(phrases)), shape)
