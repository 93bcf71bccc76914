"""Near duplicates against comparing every pair of sets."""

import re

import numpy as np

from sparkloom.llm import neardup
from sparkloom.llm.neardup import near_duplicates, superminhash
from sparkloom.operators.graphs import connected_components

SCHEMA = "doc_id long, text string, set_id int, key int"


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def brute_force(rows, words, percent):
    sets = {i: shingles(t, words) for i, t in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def corpus():
    """Originals with chains of ever more altered copies, made up from random words."""
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(4000)]
    texts = ["", None, " \n ", "one", "One", "one two", "é É", "É é"]
    for size in (12, 80, 80, 300, 2000):
        original = list(rng.choice(vocabulary, size))
        texts += [" ".join(original)] * 3
        for _ in range(60):
            copy = original if rng.random() < 0.7 else last
            last = [w if rng.random() > rng.choice([0.01, 0.05, 0.07]) else str(rng.choice(vocabulary)) for w in copy]
            texts.append("\t".join(last))
    return list(zip(map(int, rng.permutation(len(texts)) * 3), texts, strict=True))


def test_groups_match_all_pairs(spark):
    rows = corpus()
    for words in (2, 5):
        found = near_duplicates(spark.createDataFrame([(*r, 1, 1) for r in rows], SCHEMA), words).collect()
        assert {r.doc_id: tuple(r)[1:] for r in found} == brute_force(rows, words, 80)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c", 1, 1), (None, "a b c", 1, 1), (4, "a b c", 1, 1), (4, "a b c", 1, 1),
                                  (9, "A B C", 1, 1), (5, None, 1, 1)], SCHEMA)
    found = sorted(map(tuple, near_duplicates(docs, 2).collect()), key=str)
    assert found == sorted([(None, 2, None, True)] * 2 + [(4, 2, 4, True)] * 2 + [(9, 2, 4, False), (5, 0, 5, True)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_pairs_grow_with_a_second_group_not_its_square(spark):
    """Members of a group that is unlike its bucket's centre are compared with one of their own."""
    for size in (50, 100, 200):
        centre = list(range(100))
        second = [list(range(40)) + list(range(1000, 1060)) + [5000 + i] for i in range(size)]
        checked = spark.createDataFrame([(i, -1, s, centre, False) for i, s in enumerate(second)],
                                        "a long, b long, set_a array<long>, set_b array<long>, linked boolean")
        shared = neardup._shared_differences(checked, 80)
        own = neardup._with_own_centre(shared)
        assert own.count() == size - 1
        assert neardup._between_components(shared, connected_components(own), 80).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(2)
    for size in (5, 100, 2000):
        pool = rng.integers(0, 2**63, (200, size), dtype=np.uint64)
        other = pool.copy()
        other[:, : size // 5] = rng.integers(0, 2**63, (200, size // 5), dtype=np.uint64)
        offsets = np.arange(201) * size
        same = superminhash(pool.reshape(-1), offsets, 64) == superminhash(other.reshape(-1), offsets, 64)
        assert abs(same.mean() - 2 / 3) < 0.02
