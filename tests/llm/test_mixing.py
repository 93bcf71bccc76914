"""Source mixing: targets against a plain loop, and taken words against the targets."""

import numpy as np
import pytest

from sparkloom.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, target int"


def plain_targets(sizes, weights, share, most):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, full = dict.fromkeys(names, 0.0), set()
    while True:
        rest = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        for s in names:
            target[s] = most * sizes[s] if s in full else rest * weight[s] / sum(weight[t] for t in names if t not in full)
        over = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("bucket", [1000, 7])
def test_mix_meets_its_targets(spark, monkeypatch, bucket):
    monkeypatch.setattr(mixing, "BUCKET", bucket)
    monkeypatch.setattr(mixing, "FAN_IN", 4)
    rng = np.random.default_rng(1)
    rows = [(i, "w, " * int(rng.integers(1, 40)), ["a", "b", "ß", None, "a"][i % 5], "x", i) for i in range(900)]
    rows += [(1000, None, "a", "x", 1), (1001, " \n", "b", "x", 1), (None, "no key", "b", "x", 1), (1, "long " * 700, "a", "x", 1),
             (1, "long " * 700, "a", "x", 1), (1002, "", "empty", "x", 1), (1003, "a b c", "small", "x", 1)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()
    again = mixing.mix_sources(spark.createDataFrame(rows[::-1], SCHEMA)).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, again)) and len(mixed) == len(rows)
    sizes = {}
    for _, text, source, _, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    target = plain_targets(sizes, (5, 2, 1), 1.5, 2)
    for source, size in sizes.items():
        own = [r for r in mixed if r.source == source]
        assert {(r.source_size, round(r.target, 6)) for r in own} == {(size, round(target[source], 6))}
        assert all(r.taken == r.copies * r["size"] and 0 <= r.copies <= 2 for r in own)
        # With tiny buckets, few documents are left to make up for a long one at the end.
        assert abs(sum(r.taken for r in own) - target[source]) <= (3 if bucket == 1000 else 700)


def test_settling_keeps_words_and_expectations():
    sizes = np.sort(np.random.default_rng(2).integers(1, 50, 30))[::-1].astype(float)
    fractions = np.linspace(0, 1, 30)
    total = np.zeros(30)
    for seed in range(4000):
        rounded, open_one = mixing.settle(sizes, fractions, np.random.default_rng(seed))
        assert abs(rounded @ sizes - fractions @ sizes) < 1e-6
        assert all(x in (0, 1) for i, x in enumerate(rounded) if i != open_one)
        total += rounded
    assert np.abs(total / 4000 - fractions).max() < 0.04


def test_no_documents(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
