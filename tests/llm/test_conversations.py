"""The conversation tree against a plain one built in memory."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from sparkloom.llm import conversations
from sparkloom.llm.conversations import numbered_turns, prefix_tree, with_start_of

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_tree(talks):
    """All nodes of {conv_id: [(role, text), ...]}."""
    members = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(map(str, sorted(c for c in convs if len(talks[c]) == len(node))))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    sum(len(n) == len(node) + 1 for n in below),
                    sum(not any(len(m) > len(n) and m[: len(n)] == n for m in members) for n in below),
                    sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def rows():
    # Turns made up for the test: few different texts, so that beginnings are shared.
    out = []
    for c in (*range(0, 40), 100, 105, 107, 250, 299):
        for turn in range(zlib.crc32(b"%d" % c) % 9 + (c == 3) * 40):
            out.append((c, turn if turn else None, ["user", None][turn % 2], ["a", "béé", None][(c // 4 + turn // 3) % 3], "x"))
    bare = next(c for c in range(401, 499) if zlib.crc32(b"%d" % c) % 6)
    return [*out, (bare, 0, "user", "a", "x"), (None, 1, "user", "lost", "x"), (7, 99, "", "", None), (7, 100, None, None, None)]


@pytest.mark.parametrize("shard", [1 << 14, 20, 1])
def test_tree_of_whole_conversations(spark, monkeypatch, shard):
    monkeypatch.setattr(conversations, "SHARD", shard)
    talks = {}
    for c, _, role, text, _ in rows():
        if c is not None:
            talks.setdefault(c, []).append((role or "", text or ""))
    found = prefix_tree(numbered_turns(spark.createDataFrame(rows(), SCHEMA).repartition(5)))
    assert sorted(map(tuple, found.collect()), key=str) == plain_tree(talks)


def test_tree_with_borrowed_starts(spark, monkeypatch):
    monkeypatch.setattr(conversations, "SHARD", 30)
    monkeypatch.setattr(conversations, "IDS", 2)
    talks = {}
    for c, _, role, text, _ in rows():
        if c is not None:
            talks.setdefault(c, []).append((role or "", text or ""))
    h = {c: zlib.crc32(b"%d" % c) % 6 for c in talks}
    rebuilt = {c: talks.get(c - c % 100, [])[: h[c]] + turns[h[c] :] for c, turns in talks.items()}
    assert not all(rebuilt.values())
    turns = numbered_turns(spark.createDataFrame(rows(), SCHEMA))
    count = F.pmod(F.crc32(F.col("conv_id").cast("string").cast("binary")), F.lit(6))
    found = prefix_tree(with_start_of(turns, F.expr("conv_id - conv_id % 100"), count, 5))
    assert sorted(map(tuple, found.collect()), key=str) == plain_tree(rebuilt)


def test_no_conversations(spark):
    assert prefix_tree(numbered_turns(spark.createDataFrame([], SCHEMA))).count() == 0
