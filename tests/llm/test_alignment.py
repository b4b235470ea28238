import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from ordermart.llm import alignment
from ordermart.llm.alignment import align_tokenizers, lockstep

SHAPE = "doc_id long, text string, n_a string"
FOLDER = os.environ["TOKENIZER_DIR"]
FILES = f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model"


def byte_letters():
    """The letters that stand for bytes in a byte-level vocabulary: printable ones for themselves, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


def spans(tokens):
    at, out = 0, []
    for i, covered in tokens:
        out.append((at, at + len(covered), i))
        at += len(covered)
    return out


def by_brute_force(rows):
    first = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    letters = byte_letters()
    links, out = [], []
    for _, text, _ in rows:
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = []
        for i in second.encode(text or ""):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        whole = (" " + (text or "")).encode()
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            a = b = []
        a, b = spans(a), spans(b)
        links.append([(i, j) for s, e, i in a for t, f, j in b if s < f and t < e])
        ends = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        parts = [[",".join(str(i) for s, e, i in side if lo < e <= hi) for side in (a, b)] for lo, hi in zip([0, *ends], ends)]
        written = ";".join("|".join(p) for p in parts)
        out.append([len(a), len(b), len(ends), written and hashlib.sha256(written.encode()).hexdigest()])
    counts = Counter(pair for found in links for pair in set(found))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return sorted(
        (row[0], n_a, n_b, n_groups, len(found), sum(counts[p] == best[p[0]] for p in found), sum(counts[p] for p in found), sha)
        for row, (n_a, n_b, n_groups, sha), found in zip(rows, out, links)
    )


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 300)
    rng = random.Random(3)
    parts = ["the", "unbelievable", "größer", "日本語", "x1y2", " ", "\n", "\t", "\r\n", "é", "　", "\xa0", "don't", "!!", "🙂", "\x1c", "1234567", "\x00", "A"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", " ", "  "]) for _ in range(rng.randrange(1, 60))) for _ in range(120)]
    texts += ["", None, " ", "  ", "a", "<|endoftext|> <s> </s> <unk> <0x41>", "▁a", "ﬁ ①", "same text", "same text", "long " * 700, "x" * 900]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(0, texts[0], "clash")]
    got = align_tokenizers(spark.createDataFrame(rows, SHAPE).repartition(3), *FILES).collect()
    assert sorted(map(tuple, got)) == by_brute_force(rows)


def test_merging_from_several_places_finds_the_same_links():
    rng = np.random.default_rng(5)
    a, b = (np.sort(rng.choice(np.arange(1, 4000), n, replace=False)) for n in (900, 700))
    a, b = np.append(a, 4000), np.append(b, 4000)
    whole, parts = lockstep(a, b, np.array([0])), lockstep(a, b, np.arange(0, len(a), 37))
    assert sorted(zip(*(x.tolist() for x in whole))) == sorted(zip(*(x.tolist() for x in parts)))


def test_empty_table(spark):
    assert align_tokenizers(spark.createDataFrame([], SHAPE), *FILES).collect() == []
