"""Every stage of the corpus pipeline, and every corpus job, on rows that the test builds."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import corpus_pipeline
import pytest
from tokenizers import Tokenizer

from keyfold.llm import jobs
from keyfold.llm.tokens import tokenizer_file

# made-up words, credentials and insults, for the test only
WORDS = {"en": "the house with water under some older bridge and birds".split(),
         "de": "das haus mit wasser unter einer alten brücke und vögel".split()}
SECRET = "password = hunter2secret"
PASSAGE = " ".join(f"question{i} answer{i}" for i in range(20))
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, spans int, last int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Small tables with nulls, copies, leaks, secrets and clashing column names."""
    rng = random.Random(8)
    rows = []
    for i in range(240):
        lang = ("en", "de")[i % 2]
        text = " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "er", "ish"]) for _ in range(60))
        text += {3: f" {SECRET}", 4: f" {PASSAGE} end"}.get(i, "") + " blorf snarg" * (i % 5 == 1)
        rows.append((i, text, lang, f"s{i % 3}"))
    rows += [(300, rows[10][1], "en", "s0"), (301, None, None, None), (302, "", "en", "s1"), (303, "12 34 !", None, "s1"), rows[7]]
    path = str(tmp_path_factory.mktemp("corpus"))
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    write([(*r, len(r[1] or ""), "x", 1, 2) for r in rows], SCHEMA, "documents")
    write([(1, PASSAGE), (2, None)], "item_id long, text string", "benchmark")
    write([(i, 1, int(i % 5 == 1)) for i in range(240)], "doc_id long, quality int, toxic int", "labels")
    return path, rows


def test_each_stage_takes_effect(spark, folder):
    path, rows = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, path).cache()
        assert docs.columns == columns, name
        kept.append({r.doc_id: r for r in docs.collect()})
    language, copies, leaks, secrets = kept
    assert language.keys() == {*range(240), 300}
    assert len(copies) == 240 and (10 in copies) != (300 in copies)
    assert copies.keys() - leaks.keys() == {4}
    assert secrets.keys() == leaks.keys() and SECRET in leaks[3].text and SECRET not in secrets[3].text
    assert secrets[3].n_chars == len(secrets[3].text) and secrets[5] == leaks[5]
    pieces = corpus_pipeline.run(spark, path).collect()
    assert {p.doc_id for p in pieces} == secrets.keys() and all(len(p.ids) == p.length for p in pieces)
    assert all(p.ids[-1] == 2 for p in pieces if p.start + p.length == p.doc_tokens)


def test_corpus_jobs(spark, folder):
    path, rows = folder
    library = Tokenizer.from_file(tokenizer_file(jobs.VOCABULARY))
    counts = Counter((r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in jobs.token_counts(spark, path).collect())
    sizes = [(i, t or "", len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _, _ in rows]
    assert counts == Counter((i, len(t.encode()), n, n > 2048) for i, t, n in sizes)
    assert sum(r.length for r in jobs.packed_sequences(spark, path).collect()) == sum(n + 1 for _, _, n in sizes)

    languages = jobs.document_languages(spark, path).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in languages)
    assert all(r.lang_pred == ("en", "de")[r.doc_id % 2] for r in languages if r.doc_id < 240)

    toxic = jobs.document_toxicity(spark, path).collect()
    assert all(r.predicted == int(r.score >= 0.5) and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in toxic)
    assert sum(r.predicted == int(r.doc_id % 5 == 1) for r in toxic if r.doc_id < 240) >= 235

    groups = {r.doc_id: r for r in jobs.near_duplicates(spark, path).collect()}
    assert groups[300].component_id == 10 and not groups[300].kept and groups[301].component_id == 301


def test_secret_digests_equal_plain_patterns(spark, folder):
    path, rows = folder
    found = {r.doc_id: r for r in jobs.document_secrets(spark, path).collect()}
    assign = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for i, text, _, _ in rows:
        spans = [(m.start(), "assign", m.end()) for m in assign.finditer(text or "") if len(m[2]) >= 6]
        joined = ",".join(f"{k}:{a}:{b}" for a, k, b in spans)
        assert found[i].n_assign == len(spans) and found[i].base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
