"""Repeated passages against a count of all windows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from keyfold.llm.repeats import remove_repeats


def expected(texts: dict[int, str | None], window: int) -> dict[int, tuple]:
    raw = {i: (t or "").encode() for i, t in texts.items()}
    counts = Counter(b[k:k + window] for b in raw.values() for k in range(len(b) - window + 1))
    out = {}
    for i, b in raw.items():
        gone = bytearray(len(b))
        for k in range(len(b) - window + 1):
            if counts[b[k:k + window]] > 1:
                gone[k:k + window] = b"\1" * window
        kept = bytes(c for c, g in zip(b, gone) if not g)
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_removal_equals_window_counts(spark):
    rng = random.Random(8)
    passage = ["".join(rng.choice("abcdé ") for _ in range(n)) for n in (199, 200, 260, 900)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: "short", 3: "x" * 500, 4: "ab" * 150, 5: passage[3], 6: passage[3]}
    while len(texts) < 120:
        parts = ["".join(rng.choice("abcdefé ") for _ in range(rng.randint(0, 300)))]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passage)
            cut = rng.randint(0, 60)
            parts += [p[cut:], "".join(rng.choice("abcdef") for _ in range(rng.randint(0, 90)))]
        texts[len(texts)] = "".join(parts)
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, start int")
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeats(docs).collect()}
    assert got == expected(texts, 200)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_phrase_in_every_text_is_spread_over_tasks(spark):
    rng = random.Random(9)
    some = lambda n: "".join(rng.choice("abcdef ") for _ in range(n))
    phrase, longer = some(120), some(230)
    texts = {i: some(250) + (longer if i % 10 == 0 else phrase) + some(250) for i in range(300)}
    found = remove_repeats(spark.createDataFrame([*texts.items()], "doc_id long, text string"))
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == expected(texts, 200)
    # rows dealt by the anchor alone would put all texts with the phrase into one task
    assert not re.search(r"hashpartitioning\(anchor#\d+L?, \d+\)", found._jdf.queryExecution().toString())
