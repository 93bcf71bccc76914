"""The tree of shared conversation beginnings, and what it saves to store or train on each once.

A node stands for all conversations that start with the same turns. Totals of whole subtrees
are found by time-forward processing: nodes are sorted from the deepest level up, and each puts
its totals into a priority queue, from which its parent takes them when its turn comes. Subtrees
of bounded size are dealt to shards first; the few nodes above them follow.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkloom.llm.staging import staged
from sparkloom.operators.relational import cumulative_sums

#: Most turns in the subtrees that one shard holds, on average.
SHARD = 1 << 14
#: Conversation ids that are joined before they are hashed.
IDS = 1 << 14
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def numbered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, position from 0, two hashes of role and text, and the text's code points, for (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first, and those of one number by their hashes. Null
    roles and texts count as empty; rows without conv_id are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role, F.lit(1)).alias("b"),
        F.length(text).cast("long").alias("chars"), F.lit(1).alias("one"))
    return cumulative_sums(hashed, ["conv_id"], ["turn", "a", "b"], ["one"]).select(
        "conv_id", (F.col("cum_one") - 1).alias("position"), "a", "b", "chars")


def with_start_of(turns: DataFrame, other: Column, count: Column, most: int) -> DataFrame:
    """Numbered turns with the first ``count`` (``most`` or fewer) turns of each conversation taken
    from the conversation ``other`` instead, as far as it has them.

    Conversations left without turns have one row without a position.
    """
    turns = staged(turns, "numbered-turns")
    own = turns.groupBy("conv_id").agg(F.count("*").alias("n")).select("conv_id", "n", other.alias("other"), count.alias("count"))
    sizes = own.select(F.col("conv_id").alias("other"), F.col("n").alias("n_other"))
    given = F.least("count", F.coalesce("n_other", F.lit(0)))
    plan = staged(own.join(sizes, "other", "left").select("conv_id", "other", "n", "count", given.alias("given")), "starts")
    lent = turns.where(F.col("position") < most).withColumnRenamed("conv_id", "other")
    borrowed = plan.where("given > 0").join(lent, "other").where("position < given").select("conv_id", "position", "a", "b", "chars")
    kept = turns.join(plan, "conv_id").where("position >= count").select(
        "conv_id", F.expr("position - count + given").alias("position"), "a", "b", "chars")
    bare = plan.where("given = 0 and n <= count").select("conv_id")
    return borrowed.union(kept).unionByName(bare, allowMissingColumns=True)


def pass_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up subtrees of nodes sorted by shard, falling depth and conv_id.

    Gives each node with its totals, and for each parent in another shard rows without n_convs
    that hold what is passed to it.
    """
    queue: list[tuple[int, int, int, int, int]] = []
    shard, out = None, []

    def passed(until: tuple[float, int]) -> Iterator[tuple]:
        """What is left for parents that would have come before ``until``, but are elsewhere."""
        while queue and queue[0][:2] < until:
            up, conv_id, children, leaves, saved = heappop(queue)
            while queue and queue[0][:2] == (up, conv_id):
                children, leaves, saved = (x + y for x, y in zip((children, leaves, saved), heappop(queue)[2:], strict=True))
            yield conv_id, -up, None, None, children, leaves, saved

    def record(rows: list[tuple]) -> pa.RecordBatch:
        names = [c.split()[0] for c in _NODE.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)

    for row in chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches):
        at, conv_id, depth, parent, n_convs, children, leaves, saved = row
        if at != shard:
            out += passed((float("inf"), 0))
            shard = at
        out += passed((-depth, conv_id))
        while queue and queue[0][:2] == (-depth, conv_id):
            children, leaves, saved = (x + y for x, y in zip((children, leaves, saved), heappop(queue)[2:], strict=True))
        leaves = leaves or 1
        out.append((conv_id, depth, parent, n_convs, children, leaves, saved))
        if parent is not None:
            heappush(queue, (1 - depth, parent, 1, leaves, saved))
        if len(out) >= 10_000:
            yield record(out)
            out = []
    out += passed((float("inf"), 0))
    if out:
        yield record(out)


def _member_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of the sorted, comma-joined ``member`` ids of each (conv_id, depth).

    Ids are sorted and joined by many tasks, so that the hash, which needs them in a row, reads few strings.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list] = []
            for conv_id, depth, member in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not rows or rows[-1][:2] != [conv_id, depth] or len(rows[-1][3]) == IDS:
                    rows.append([conv_id, depth, member, []])
                rows[-1][3].append(str(member))
            yield pa.RecordBatch.from_arrays([*(pa.array([r[i] for r in rows], pa.int64()) for i in range(3)),
                                              pa.array([",".join(r[3]) for r in rows], pa.string())], ["conv_id", "depth", "first", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = digest = None
        for batch in batches:
            rows = []
            for conv_id, depth, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key == (conv_id, depth):
                    digest.update(b"," + ids.encode())
                    continue
                if key:
                    rows.append((*key, digest.hexdigest()))
                key, digest = (conv_id, depth), hashlib.sha256(ids.encode())
            yield record(rows)
        if key:
            yield record([(*key, digest.hexdigest())])

    def record(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))],
                                          ["conv_id", "depth", "ends_sha256"])

    keys = ["conv_id", "depth", "member"]
    strings = ends.select(*keys).repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(joined, "conv_id long, depth long, first long, ids string")
    return (strings.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "first")
            .mapInArrow(hashed, "conv_id long, depth long, ends_sha256 string"))


def prefix_tree(turns: DataFrame) -> DataFrame:
    """All different beginnings of the conversations in numbered turns, from the empty one on.

    Returns for each: conv_id, the smallest of its members, the conversations that begin so; depth, its number of
    turns; parent_conv_id, null for the root; n_convs, its members; n_children; n_leaves, the nodes
    without children in its subtree, itself included; saved_tokens, the code points that its subtree's
    turns would take again for all members but one; and ends_sha256, of the sorted, comma-joined ids of
    the members that end there. No conversations give no rows.
    """
    turns = staged(turns, "tree-turns")
    lengths = turns.groupBy("conv_id").agg(F.count("position").alias("length"))
    size = lengths.agg(F.min("conv_id"), F.count("*"), F.sum("length")).first()
    root = F.lit(size[0]).cast("long")
    depth = (F.col("position") + 1).alias("depth")
    # Sums of hashes that depend on the place name a beginning, whichever task adds them up.
    placed = turns.where("position is not null").select("conv_id", depth, "chars", *[
        F.xxhash64(*order, "position").cast("decimal(20,0)").alias(name) for name, order in (("x", "ab"), ("y", "ba"))])
    begun = staged(cumulative_sums(placed, ["conv_id"], ["depth"], ["x", "y"])
                   .join(lengths, "conv_id").select("conv_id", "depth", "length", "chars", "cum_x", "cum_y"), "beginnings")
    key = ["depth", "cum_x", "cum_y"]
    nodes = begun.groupBy(*key).agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs"),
                                    F.sum(F.expr("length - depth + 1")).alias("turns_below"))
    known = staged(begun.join(nodes, key).drop("cum_x", "cum_y"), "beginnings-known")
    small = F.col("turns_below") <= SHARD
    tops = known.where(small).groupBy("conv_id").agg(F.min(F.struct("depth", "node")).alias("top"))
    above = known.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("above"))
    shards = F.lit(max(1, -(-(size[2] or 0) // SHARD)))
    tree = staged(known.where("conv_id = node").join(above, ["conv_id", "depth"], "left").join(tops, "conv_id", "left").select(
        F.when(small, F.pmod(F.xxhash64("top"), shards)).alias("shard"), "conv_id", "depth", F.coalesce("above", root).alias("parent_conv_id"),
        "n_convs", F.lit(0).cast("long").alias("n_children"), F.lit(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")), "tree")
    order = ["shard", F.desc("depth"), "conv_id"]
    lower = staged(tree.where("shard is not null").repartition("shard").sortWithinPartitions(*order).mapInArrow(pass_up, _NODE), "subtrees")
    gained = lower.where("n_convs is null").groupBy("conv_id", "depth").agg(
        *[F.sum(c).alias(f"more_{c}") for c in ("n_children", "n_leaves", "saved_tokens")])
    first = lengths.sparkSession.range(1 if size[1] else 0).select(
        F.lit(None).cast("long").alias("shard"), root.alias("conv_id"), F.lit(0).cast("long").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), F.lit(size[1]).cast("long").alias("n_convs"),
        *[F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    upper = (tree.where("shard is null").union(first).join(gained, ["conv_id", "depth"], "left")
             .select("shard", "conv_id", "depth", "parent_conv_id", "n_convs", *[
                 (F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
             .repartition(1).sortWithinPartitions(*order).mapInArrow(pass_up, _NODE))
    last = known.where("depth = length").select(F.col("node").alias("conv_id"), "depth", F.col("conv_id").alias("member"))
    bare = lengths.where("length = 0").select(root.alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.col("conv_id").alias("member"))
    return (lower.where("n_convs is not null").union(upper).join(_member_hashes(last.union(bare)), ["conv_id", "depth"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
