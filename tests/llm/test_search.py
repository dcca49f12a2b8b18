"""Benchmark passages, similar vectors and preference pairs against brute force."""

from __future__ import annotations

import random

import numpy as np

from keyfold.llm.chat import format_preferences
from keyfold.llm.decontamination import find_passages
from keyfold.llm.vectors import Filters, random_pairs, similar_vectors


def test_passages_are_found_with_edits_and_clean_texts_left_alone(spark):
    rng = random.Random(6)
    text = lambda n: " ".join("".join(rng.choice("aeiourtnsl") for _ in range(rng.randint(2, 8))) for _ in range(n))
    items = [(i, text(30)) for i in range(12)] + [(90, None), (91, "tiny")]
    docs, planted = [], set()
    for i in range(60):
        body = text(200)
        if i % 3 == 0:
            item, passage = items[i % 12]
            letters = list(passage)
            for _ in range(i % 2 * 6):
                letters[rng.randrange(len(letters))] = "z"
            body = f"{body[:i * 10]} {''.join(letters).upper()} {body[i * 10:]}"
            planted.add((i, item))
        docs.append((i, body, 0))
    frame = spark.createDataFrame(docs + [(70, None, 0), (71, "", 0)], "doc_id long, text string, item_id int")
    found = find_passages(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted and len(found) == len(planted)
    exact = next(r for r in found if r.doc_id == 0)
    assert exact.edits == 0 and docs[0][1][exact.start:exact.end] == items[0][1].upper()
    assert find_passages(frame, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((12, 24))
    rows = [(i, (centres[i % 12] + 0.16 * rng.standard_normal(24)).tolist()) for i in range(300)]
    rows += [(300 + i, rows[5][1]) for i in range(4)]
    odd = [(900, None), (901, []), (902, [0.0] * 24), (903, [float("nan")] * 24), (904, [None] * 24), (905, [1.0, 2.0])]
    found = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    exact = close.sum(axis=1) - 1
    assert sum(found[i].n_links for i, _ in rows) >= 0.99 * exact.sum()
    assert all(found[i].n_links <= n for (i, _), n in zip(rows, exact))
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, _ in odd)


def test_vectors_of_large_tables_share_a_filter():
    left, right = random_pairs(64, 0.95, 2000, np.random.default_rng(9))
    for vectors in (20_000, 1_000_000):
        filters = Filters(64, vectors, 0.95)
        a, b = filters.of(left), filters.of(right)
        assert (a[:, :, None] == b[:, None, :]).any(axis=(1, 2)).mean() > 0.995
        assert a.shape[1] <= 64


def test_preference_pairs(spark):
    # made-up chat turns
    same = [(0, "system", "Be kind."), (1, "user", "Hi <|end|>")]
    rows = [(1, side, *t) for side in ("chosen", "rejected") for t in same]
    rows += [(1, "chosen", 2, "assistant", "Hello!"), (1, "rejected", 2, "assistant", None), (1, "rejected", 3, None, "x")]
    rows += [(2, "chosen", 0, "user", "alone"), (2, "chosen", 0, "user", "alone"), (3, "other", 0, "user", "?")]
    found = {r.pair_id: r for r in format_preferences(spark.createDataFrame(
        rows, "pair_id long, side string, turn int, role string, text string")).collect()}
    assert found.keys() == {1, 2}
    assert found[1].prompt == "<|system|>\nBe kind.<|end|>\n<|user|>\nHi < |end|><|end|>\n"
    assert [tuple(s) for s in found[1].chosen] == [("<|assistant|>\n", False), ("Hello!<|end|>\n", True)]
    assert "".join(s.text for s in found[1].rejected) == "<|assistant|>\n<|end|>\n<|unknown|>\nx<|end|>\n"
    assert [s.learned for s in found[1].rejected] == [False, True, False, False]
    assert found[2].prompt == "" and len(found[2].chosen) == 2 and found[2].rejected == []
