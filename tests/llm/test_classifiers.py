"""Language, toxicity and secrets: held-out accuracy, exact spans and odd rows."""

from __future__ import annotations

import random
import re

import numpy as np

from keyfold.llm.credentials import Automaton, find_secrets, learn_formats
from keyfold.llm.language import identify_languages
from keyfold.llm.toxicity import ToxicityModel, best_segments, fit_toxicity, score_toxicity

# made-up words of two languages and made-up insults, for the test only
NORTH, SOUTH, INSULTS = ["hund", "katze", "wasser", "strasse"], ["perro", "gato", "agua", "calle"], ["blorf", "snarg"]


def test_language_on_held_out_texts_and_odd_rows(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices((NORTH, SOUTH)[i % 2], k=9)), ("n", "s")[i % 2]) for i in range(80)]
    odd = [(100, None, "n"), (101, "", None), (102, "12 !?", "s"), (103, "Hunde, wassers", None), (103, "gatos " * 9000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = identify_languages(docs, docs.filter("doc_id < 40"), carry=("lang",)).collect()
    assert len(found) == 85 and all(r.lang_pred == r.lang for r in found if r.doc_id < 80)
    by_text = {(r.doc_id, r.lang_pred): r.score for r in found if r.doc_id >= 100}
    assert {k for k in by_text} == {(100, "und"), (101, "und"), (102, "und"), (103, "n"), (103, "s")}
    assert by_text[100, "und"] == 0 and 0.5 < by_text[103, "n"] <= 1
    assert {r.lang_pred for r in identify_languages(docs, docs.limit(0)).collect()} == {"und"}


def test_segments_cannot_be_improved():
    rng = np.random.default_rng(2)
    for _ in range(200):
        scores = rng.integers(-4, 5, 14).astype(float)
        found = best_segments(scores)
        top = max([0.0, *(scores[a:b].sum() for a in range(14) for b in range(a + 1, 15))])
        assert max([0.0, *(s for _, _, s in found)]) == top
        covered = {i for a, b, _ in found for i in range(a, b)}
        assert {*np.flatnonzero(scores > 0)} <= covered and len(covered) == sum(b - a for a, b, _ in found)
        for a, b, s in found:  # every beginning and every end of a segment adds to it
            assert s == scores[a:b].sum() and all(scores[a:k].sum() > 0 and scores[k:b].sum() > 0 for k in range(a + 1, b))


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        words = rng.choices(NORTH + SOUTH + ["of", "and"], k=40)
        if i % 4 == 0:
            words[rng.randrange(30):1] = rng.choices(INSULTS, k=3)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    scored = {r.doc_id: r for r in score_toxicity(docs, docs.filter("doc_id < 300")).collect()}
    assert np.mean([(scored[i].score >= 0.5) == bool(y) for i, _, y in rows[300:]]) > 0.95
    assert scored[900].score == scored[901].score < 0.5 and scored[900].passages == []


def test_every_toxic_passage_is_found():
    model = ToxicityModel({w + " ": 4.5 for w in INSULTS}, 0.0, weights=(-4.0, 2.0))
    once, calm = "blorf snarg blorf snarg", "of and " * 40
    found, evidence = model.passages(f"{once} {calm}{once}")
    assert [(a, b) for a, b, _, e in found if e > 0] == [(0, 4), (84, 88)]
    assert found[0][3] == found[1][3] < evidence < 2 * found[0][3]


def test_secret_spans_and_learned_formats(spark):
    rng = random.Random(4)
    key = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))  # made-up keys
    texts = [f"é start token = \"{key(40)}\" end" for _ in range(80)]
    texts += [None, "", "password=token:abcdef", "Secret: abc API_KEY='abcdef'", "AKIA" + "B7" * 8, "AKIA" + "B7" * 7,
              key(20).replace("f", "1") + "a", "plain words only"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in find_secrets(docs, redact=True).collect()}
    for i, text in enumerate(texts[:80]):
        assert [tuple(s) for s in found[i].spans] == [(8, 57, "assign"), (17, 57, "hex")] and text[17:57] not in found[i].clean_text
    assert found[80].spans == [] and found[80].clean_text is None and found[82].spans == []
    assert [tuple(s) for s in found[83].spans] == [(12, 27, "assign")]
    assert [s.kind for s in found[84].spans] == ["access"] and all(s.kind != "access" for s in found[85].spans)
    assert found[86].spans[0].kind.startswith("like_") and found[87].spans == []


def test_automaton_merges_a_repeating_format():
    rng = random.Random(5)
    words = ["id-" + "".join(rng.choice("01") for _ in range(rng.randint(1, 12))) for _ in range(400)]
    model = Automaton(words)
    assert model.log_likelihood("id-0101100101") > model.log_likelihood("di-2222222222") + 1
    assert learn_formats([("few", "abc1")] * 3, {"t": 2, "e": 1}).automata == {}


def test_separate_vocabularies_of_many_texts():
    rng = random.Random(11)
    text = lambda words: " ".join(rng.choice(words) + rng.choice("abcdefgh") for _ in range(12))
    toxic = [i % 2 for i in range(6000)]
    texts = [text(("verminouslike", "wretchedness") if t else ("gardenpath", "riverside")) for t in toxic]
    model = fit_toxicity(texts, toxic)
    score = lambda t: model.probability(model.passages(t)[1])
    assert score("wretchednessa verminouslikeb " * 5) > 0.9 > 0.1 > score("gardenpatha riversideb " * 5)


def test_short_passwords_and_partitioning(spark):
    rng = random.Random(12)
    value = lambda n: "".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghjkmnpqrstuvwxyz23456789") for _ in range(n))  # made-up values
    texts = [f"some words here password: {value(10)} and more of them" for _ in range(300)] + [f"use {value(10)} to enter" for _ in range(60)]
    texts += ["room 12 on 2024-01-05 with john12 at 10.30"] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = [{r.doc_id: r.spans for r in find_secrets(docs.repartition(n)).collect()} for n in (1, 50)]
    assert spans[0] == spans[1]
    mixed = [i for i in range(300, 360) if re.search("[0-9]", texts[i])]  # runs without a digit are taken for words
    assert np.mean([any(s.kind == "like_assign" and (s.start, s.end) == (4, 14) for s in spans[0][i]) for i in mixed]) > 0.8
    assert all(spans[0][i] == [] for i in range(360, 380))
    assert find_secrets(docs.limit(0)).count() == 0
