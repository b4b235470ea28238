import random
import re

import pytest

from ordermart.llm.license_rules import signatures
from ordermart.llm.license_scan import PHRASES, find_licences, outermost, scan

SHAPE = "doc_id long, text string, phrases string"


def labels(text):
    return [label for label, *_ in scan(text, PHRASES)[2]]


@pytest.mark.parametrize(
    "text, want",
    [
        ("Licensed under the Apache License, Version 2.0 (the “License”)", ["apache-2.0"]),
        ("Released under the MIT License", ["mit"]),
        ("This work is licensed under the GNU General Public License, version 3", ["gpl-3.0"]),
        ("the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1", ["lgpl-2.1"]),
        ("the GNU Lesser General Public License", ["lgpl"]),
        ("Licensed under CC BY-NC-SA 4.0.", ["cc-by-nc-sa-4.0"]),
        ("https://creativecommons.org/licenses/by/3.0/", ["cc-by-3.0"]),
        ("Creative Commons Attribution-ShareAlike 4.0 International", ["cc-by-sa-4.0"]),
        ("# SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2.0-or-later"]),
        ("Copyright (c) 2020 Example Corp. All rights reserved.", ["reserved"]),
        ("Tous droits réservés", ["reserved"]),
        ("Sie kam mit der Bahn, by the way; a public house, a new version 2.0", []),
        ("the apache helicopter; python eats ruby; general public", []),
    ],
)
def test_names_licences(text, want):
    assert labels(text) == want


def test_every_signature_needs_its_key_word():
    found = signatures()
    assert len(found) > 200
    for s in found:
        assert s.key.encode() in s.pattern.pattern, s


def test_surrounded_detections_are_left_out_as_by_comparing_all_pairs():
    rng = random.Random(8)
    known = {s.sureness: s for s in signatures()}
    for _ in range(300):
        spans = [(rng.randrange(12), rng.randrange(1, 8), rank, known[rng.choice(list(known))]) for rank in range(rng.randrange(9))]
        found = sorted(((a, a + n, -s.sureness, rank, s) for a, n, rank, s in spans), key=lambda f: f[:4])
        found = [(a, e, rank, s) for rank, (a, e, _, _, s) in enumerate(sorted(found, key=lambda f: f[2:4]))]
        want = [
            f
            for f in found
            if not any(g[0] <= f[0] and f[1] <= g[1] and g[3].sureness >= f[3].sureness and (g[:2] != f[:2] or g[2] < f[2]) for g in found)
        ]
        assert sorted(outermost(found), key=lambda f: f[2]) == want


def phrases_by_brute_force(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    return len(words), sorted(places)


def test_phrases_equal_brute_force(spark):
    rng = random.Random(4)
    parts = ["CC", "by", "general", "Public", "license", "all", "rights", "RESERVED", "é", "x1", "İ", "\xa0"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "-", ", ", "\n", "\x00"]) for _ in range(rng.randrange(60))) for _ in range(400)]
    texts += [None, "", " ", "cc by cc by", "cc by " * 30_000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(0, texts[0], "clash"), (None, "CC BY", None)]
    got = find_licences(spark.createDataFrame(rows, SHAPE)).collect()
    assert len(got) == len(rows)
    by_id = dict((i, t) for i, t, _ in rows)
    for r in got:
        assert (r["n_words"], [(p["word"], p["label"]) for p in r["phrases"]]) == phrases_by_brute_force(by_id[r["id"]])
    assert find_licences(spark.createDataFrame([], SHAPE)).collect() == []
