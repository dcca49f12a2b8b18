"""Token counts against the library at every prefix; packing as an exact round trip."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from keyfold.llm.packing import WordEncoder, pack_documents
from keyfold.llm.tokens import PrefixCounter, count_tokens, fit_budget, read_vocabulary, tokenizer_file, tokens_before

# made-up texts for the test: contractions, controls, other scripts, special strings, long runs
TEXTS = ["It's they're 'r 'reef --'ll don't Stop.", "Ünïcode Café İstanbul ΣΑΣ ß", "a\x1cb\x85c　d 12345 3.14", None, "",
         " \n", "x<|endoftext|>y!!<|startoftext|> <|endof", "한국어 日本語 😀 ...!!!", "z" * 700 + " " + "." * 300,
         "word " * 9000, "same text", "same text"]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    """A public lower-casing byte-pair vocabulary, from ``$TOKENIZER_DIR``."""
    return tokenizer_file("word_bpe_49k.json")


def test_counts_match_library_at_every_prefix(vocabulary):
    counter, library = PrefixCounter(read_vocabulary(vocabulary)), Tokenizer.from_file(vocabulary)
    rng = random.Random(1)
    texts = [t for t in TEXTS if t and len(t) < 100]
    texts += ["".join(rng.choice("aab the'sredl.,!1éÀΣ <|>😀한") for _ in range(30)) for _ in range(60)]
    for text in texts:
        exact = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert counter.table(text).tolist() == exact, text


def test_words_that_end_in_marks(vocabulary):
    counter, library = PrefixCounter(read_vocabulary(vocabulary)), Tokenizer.from_file(vocabulary)
    encoder, rng = WordEncoder(read_vocabulary(vocabulary)), random.Random(3)
    texts = ["BELEDİYESİ.", "İ,", "don't.", "x.<|endoftext|>,"] + ["".join(rng.choice("aiİIŞßΣé.,!'s<|>$9 한́") for _ in range(rng.randint(1, 9))) for _ in range(3000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        exact = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, encoder.dtype).tolist() == exact and counter.total(text) == len(exact), text


def test_count_tokens_whole_texts_and_tables(spark, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")
    rows = {r.doc_id: r for r in count_tokens(docs, vocabulary, with_table=True).collect()}
    for i, text in enumerate(TEXTS):
        text = text or ""
        assert rows[i].n_tokens == len(library.encode(text, add_special_tokens=False).ids)
        assert rows[i].n_bytes == len(text.encode())
        assert tokens_before(rows[i].prefix_tokens, len(text)) == rows[i].n_tokens
    assert fit_budget(rows[9].prefix_tokens, 10) == 50
    assert count_tokens(docs.limit(0), vocabulary).count() == 0


def test_packing_round_trip(spark, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    rng = random.Random(2)
    texts = TEXTS + [" ".join(rng.choices(["alpha", "Beta,", "3.5", "gamma."], k=rng.randint(1, 900))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack_documents(docs, vocabulary, 2, partitions=3, with_ids=True).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = []
        for r in sorted(by_doc[i], key=lambda r: r.start):
            assert r.start == len(ids)
            ids += r.ids
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2] and r.doc_tokens == len(ids)
    for pieces in by_sequence.values():
        total = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == total
            total += r.length
        assert total == 4096 or total < 4096 and total & (total - 1) == 0
    assert pack_documents(docs.limit(0), vocabulary, 2).count() == 0
