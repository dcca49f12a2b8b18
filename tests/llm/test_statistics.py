"""Source divergence, fixed phrases and top-k search against brute-force versions on small rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from keyfold.llm import nearest, phrases
from keyfold.llm.divergence import source_divergence
from keyfold.llm.nearest import top_products
from keyfold.llm.phrases import fixed_phrases

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, source string, n long, term string, score int"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with a hot source, odd characters, ties, repeated rows and nulls."""
    rng = random.Random(21)
    words = [f"{a}{b}" for a in ("wa", "Be", "çi", "do", "語") for b in ("r", "st", "", "'n", "9x", "ß")]
    out = []
    for i in range(260):
        text = "".join(rng.choice(words[:20] if i % 3 else words) + rng.choice([" ", " ", "\t", ", ", "\n", ". "]) for _ in range(rng.randint(0, 60)))
        text += " New York city hall." * rng.randint(0, 2)
        out.append((i, text, rng.choice(["en", "en", "EN", None]), rng.choice(["hot", "hot", "s1", "s2", "é", None]), 1, "x", 2))
    return out + [out[5], (900, None, "en", "bare", 1, "x", 2), (901, "", "xx", "s", 1, "x", 2), (902, "12 !", "xx", "t", None, None, None)]


def test_divergence_equals_plain_arithmetic(spark, rows):
    terms, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        terms[lang or "", source or ""].update(found)
        docs[lang or ""].update({*found})
    expected = {}
    for lang, held in docs.items():
        kept = [t for t, n in held.items() if n >= 3]
        share = lambda c: [1 + 10 ** 9 * (c[t] + 1) // (sum(c[t] for t in kept) + len(kept)) for t in kept]
        sources = [s for of, s in terms if of == lang]
        shares, whole = {s: share(terms[lang, s]) for s in sources}, share(sum((terms[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum((p - q) ** 2 // q for p, q in zip(shares[s], shares[o])), o.encode()) for o in sources if o != s]
            over = [(-((p - q) ** 2 // q), t.encode()) for p, q, t in zip(shares[s], whole, kept) if terms[lang, s][t] and p > q]
            for part, listed in (("pair", sorted(pairs)), ("term", sorted(over)[:7])):
                expected |= {(lang, s, part, i + 1): (item.decode(), -value) for i, (value, item) in enumerate(listed)}
    frame = spark.createDataFrame(rows, SCHEMA)
    found = {(r.lang, r.source, r.part, r["rank"]): (r.item, r.value) for r in source_divergence(frame, top=7).collect()}
    assert found == expected
    assert source_divergence(frame.limit(0)).count() == 0


@pytest.mark.parametrize("shard_words", [1, 1 << 20])
def test_phrases_equal_plain_counts(spark, rows, monkeypatch, shard_words):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard_words)
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    expected = {}
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= 5}
        inside = lambda p, q: p != q and any(q[i:i + len(p)] == p for i in range(len(q)))
        listed = []
        for p, a in often.items():
            if not any(inside(p, q) and 100 * b >= 80 * a for q, b in often.items()):
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                listed.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for i, (score, a, p, l, r) in enumerate(sorted(listed)[:40]):
            expected[lang, i + 1] = (p.decode(), -a, l, r, total[lang], -score)
    frame = spark.createDataFrame(rows, SCHEMA)
    found = fixed_phrases(frame, least=5, top=40).collect()
    assert {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found} == expected
    assert any(r.phrase == "new york city hall" for r in found)
    assert fixed_phrases(frame.limit(0)).count() == 0


def test_top_products_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(22)
    centres = 3 * rng.standard_normal((30, 8))
    rows = [(i, (centres[i % 30] + 0.1 * rng.standard_normal(8)).tolist()) for i in range(2000)]
    rows += [(4000 + i, centres[0].tolist()) for i in range(700)] + [(5200, [1.0, 2.0]), (5250, [0.0] * 8), (5300, [])]
    odd = [(6000, None), (6050, [None] * 8), (6100, [float("nan")] * 8), (6150, [float("inf")] * 8), (None, [1.0] * 8)]
    frame = spark.createDataFrame([(*r, 1, 2) for r in rows + odd], "vec_id long, embedding array<double>, score int, cell int")
    ids = np.array([i for i, _ in rows])
    whole = np.array([[int(np.floor(256 * x)) for x in v] + [0] * (8 - len(v)) for _, v in rows])
    expected = set()
    for i, v in zip(ids.tolist(), whole):
        if i % 50 == 0:
            scores = whole @ v
            first = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:5]
            expected |= {(i, n + 1, int(ids[j]), int(scores[j])) for n, j in enumerate(first)}
    found = top_products(frame.filter("vec_id % 50 = 0"), frame).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert top_products(frame, frame.limit(0)).count() == 0
    few = spark.createDataFrame([(0, [1e12, 1.0]), (1, [1e12, 3.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in top_products(few.filter("vec_id = 0"), few).collect()] == [(0, 1, 1, (1 << 63) - 1)]
