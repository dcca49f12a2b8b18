"""Near-duplicate groups against brute force over all pairs."""

from __future__ import annotations

import random
import re

from keyfold.llm.groups import connected_components
from keyfold.llm.near_duplicates import near_duplicate_groups


def components(ids, links):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}


def expected_groups(texts: dict[int, str | None], size: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return components(sets, links)


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "two words", 4: "Two  Words", 5: "one", 6: "É one",
                                    7: "é one", 8: "x " * 20_000}
    base = [rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(120)]
    while len(texts) < 160:  # copies of one text with ever more words changed, so that links form chains
        words = list(base)
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(len(words))] = str(rng.random())
        texts[len(texts)] = " ".join(words)
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, component_id int")
    for size, percent in ((3, 85), (5, 80)):
        got = {r.doc_id: r for r in near_duplicate_groups(docs, shingle_words=size, percent=percent).collect()}
        want = expected_groups(texts, size, percent)
        assert {i: r.component_id for i, r in got.items()} == want
        assert all(r.kept == (i == want[i]) for i, r in got.items())
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 180)] + [(7, 7)]
    links += [(rng.randint(200, 400), rng.randint(200, 400)) for _ in range(90)]
    rng.shuffle(links)
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(map(tuple, got)) == components({x for link in links for x in link}, links)
