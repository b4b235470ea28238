import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from ordermart.llm.packing import added_tokens, best_fit, cut, pack

DOCS = "doc_id long, text string, rank string"
FOLDER = os.environ["TOKENIZER_DIR"]


def sequences_one_by_one(sizes, length):
    """Best fit, decreasing, a document at a time."""
    gaps = []
    for size in sorted(sizes, reverse=True):
        fits = [(g, i) for i, g in enumerate(gaps) if g >= size]
        if fits:
            gaps[min(fits)[1]] -= size
        else:
            gaps.append(length - size)
    return len(gaps)


def test_runs_need_as_many_sequences_as_single_documents():
    rng = random.Random(6)
    for _ in range(60):
        length = rng.choice([7, 20, 64])
        sizes = [min(length, 1 + int(rng.expovariate(0.15))) for _ in range(rng.randrange(1, 200))]
        counts = Counter(sizes)
        held, ranks = defaultdict(list), defaultdict(list)
        for size, rank, n, first, offset in best_fit(counts, length):
            ranks[size] += range(rank, rank + n)
            for i in range(n):
                held[first + i].append((offset, size))
        assert {s: sorted(r) for s, r in ranks.items()} == {s: list(range(n)) for s, n in counts.items()}
        for places in held.values():
            at = 0
            for offset, size in sorted(places):
                assert offset == at
                at += size
            assert at <= length
        assert len(held) == sequences_one_by_one(sizes, length)


def test_pieces_hold_the_ids(spark):
    texts = [None, "", "A b.\n\n  C\t d  e's 12,3 ", "wörter  und\r\nmehr \x1c x", "<|endoftext|> z", "a <|endoftext|><|endoftext|>b", " ".join(f"n{i}" for i in range(5_000)), "same", "same"]
    rows = [(i // 2 or None, t, "x") for i, t in enumerate(texts)]
    added = added_tokens(f"{FOLDER}/byte_bpe_50k.json")
    got = pack(spark.createDataFrame(rows, DOCS), f"{FOLDER}/byte_bpe_50k.tiktoken", added=added).collect()
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    want = Counter()
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for i, (at, n) in enumerate(cut(len(ids), 2048)):
            want[doc_id, i, at, n, zlib.crc32(np.array(ids[at : at + n], "<u4").tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in got) == want
    assert len({(r.sequence_id, r.offset) for r in got}) == len(got)
    assert pack(spark.createDataFrame([], DOCS), f"{FOLDER}/byte_bpe_50k.tiktoken").collect() == []
