"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source starts with the same expected number of copies, which is rarely
whole. A document passes words to or from the fractions of others, in a random direction that keeps
all expectations, until it is whole. A source's words thus stay the same to the last document. Small buckets are settled at once; the one document that each leaves open goes on to
the next level, where it meets those of other buckets, until a source has one left.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkloom.llm.staging import staged
from sparkloom.operators.relational import row_index

#: Documents in a bucket, on average, and buckets whose open documents meet on the next level.
BUCKET, FAN_IN = 1000, 256


def settle(sizes: np.ndarray, fractions: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, int | None]:
    """Round fractions of copies, of documents from the largest to the smallest, to 0 or 1 but for
    one at most, whose place is returned too.

    The sum of ``sizes * fractions`` stays the same, and so does each expected fraction. A document
    swaps words with all smaller ones together if they have the room, else with the one left open.
    """
    left, open_one = fractions.copy(), None
    draws = rng.random(len(sizes))
    for i in np.flatnonzero((left > 0) & (left < 1)):
        rest = slice(i + 1, None)
        room = sizes[rest] * np.minimum(left[rest], 1 - left[rest])
        if sizes[i] * max(left[i], 1 - left[i]) < room.sum():
            whole = float(draws[i] < left[i])
            words, left[i] = (whole - left[i]) * sizes[i], whole
            left[rest] -= words * room / room.sum() / np.maximum(sizes[rest], 1)
            continue
        if open_one is None:
            open_one = i
            continue
        j = open_one
        to_i = min((1 - left[i]) * sizes[i], left[j] * sizes[j])
        to_j = min(left[i] * sizes[i], (1 - left[j]) * sizes[j])
        gain, give, words = (i, j, to_i) if draws[i] * (to_i + to_j) < to_j else (j, i, to_j)
        full = (1 - left[gain]) * sizes[gain] <= left[give] * sizes[give]
        left[gain] += words / sizes[gain]
        left[give] -= words / sizes[give]
        done, other = (gain, give) if full else (give, gain)
        left[done] = float(full)
        open_one = other if 1e-9 < left[other] < 1 - 1e-9 else None
        if open_one is None:
            left[other] = round(left[other])
    return left, open_one


def close(sizes: np.ndarray, rounded: np.ndarray, last: int, rng: np.random.Generator) -> None:
    """Round the last open document by chance, and make up for its words with smaller documents."""
    whole = float(rng.random() < rounded[last])
    over, rounded[last] = (whole - rounded[last]) * sizes[last], whole
    for i in range(len(sizes)):
        if i != last and 0 < sizes[i] <= abs(over) and (rounded[i] == 1) == (over > 0):
            over += (1 - 2 * rounded[i]) * sizes[i]
            rounded[i] = 1 - rounded[i]


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to rows of (source, source_size): ``share`` of all sizes, dealt by weight.

    Sources in order, null last, get the weights in turn. No target is above ``most`` times its
    source's size; what is cut off is dealt out again among the others.
    """
    ordered = row_index(sources.withColumn("unnamed", F.col("source").isNull()), ["unnamed", "source"], "number")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("number") % len(weights) + 1).cast("int"))
    weighed = staged(ordered.select("source", "source_size", F.col("number"), weight.alias("weight"),
                                    (F.col("source_size") * most).alias("limit")), "source-weights")
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    level = before = 0.0
    while True:
        full = F.col("limit") <= F.lit(level) * F.col("weight")
        row = weighed.agg(F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not row[1]:
            break
        before, level = level, (share * total - (row[0] or 0)) / row[1]
        if level <= before:
            break
    return weighed.select("source", "source_size", "number", F.least("limit", F.lit(level) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 7) -> DataFrame:
    """How often a mix takes each document of (doc_id, text, source).

    A document's size is its number of words; null texts have none. The mix has ``share`` times the
    words of all documents. See ``source_targets`` for each source's part. Returns one row per input row:
    doc_id, source, size, source_size, target (its source's), copies (whole, ``most`` at most) and taken, the
    words in them. Each source's taken words are its target, as near as the documents left to the end allow. The same
    rows give the same mix. Equal rows are told apart by chance only; other columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = staged(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", "text").alias("hash")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    buckets = F.ceil(F.col("rows") / BUCKET)
    targets = source_targets(sources.select("source", "source_size"), weights, share, most)
    counted = targets.alias("t").join(sources.select("source", buckets.alias("buckets")).alias("b"), F.expr("t.source <=> b.source"))
    table = staged(counted.select("t.*", "buckets"), "targets")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    joined = sized.alias("d").join(table.alias("s"), F.expr("d.source <=> s.source")).select(
        "doc_id", "d.source", "size", "source_size", "target", "number", "hash",
        F.floor(expected).alias("copies"), (expected - F.floor(expected)).alias("fraction"),
        F.pmod("hash", "buckets").alias("bucket"))
    # An empty document adds no words, however often it is taken.
    level = joined.withColumn("fraction", F.when(F.col("size") > 0, F.col("fraction")).otherwise(0.0))
    schema = T.StructType([*level.schema.fields]).add("open", "boolean")

    def settled(number: int, last: bool):
        def settle_bucket(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([("size", "descending"), ("hash", "ascending")])
            rng = np.random.default_rng([seed, number, rows["number"][0].as_py(), rows["bucket"][0].as_py()])
            fractions, open_one = settle(rows["size"].to_numpy().astype(float), rows["fraction"].to_numpy(), rng)
            if last and open_one is not None:
                close(rows["size"].to_numpy(), fractions, open_one, rng)
            still = np.arange(len(fractions)) == (-1 if last or open_one is None else open_one)
            copies = rows["copies"].to_numpy() + np.where(still, 0, fractions).astype(np.int64)
            rows = rows.set_column(rows.schema.get_field_index("copies"), "copies", pa.array(copies))
            rows = rows.set_column(rows.schema.get_field_index("fraction"), "fraction", pa.array(np.where(still, fractions, 0.0)))
            return rows.append_column("open", pa.array(still))

        return settle_bucket

    most_buckets = table.agg(F.max("buckets")).first()[0] or 1
    done, number = None, 0
    while True:
        last = most_buckets == 1
        rows = level.groupBy("number", "bucket").applyInArrow(settled(number, last), schema)
        rows = staged(rows, "settled")
        whole = rows.where("not open")
        done = whole if done is None else done.union(whole)
        if last:
            break
        most_buckets, number = -(-most_buckets // FAN_IN), number + 1
        level = rows.where("open").drop("open").withColumn("bucket", F.floor(F.col("bucket") / FAN_IN))
    return done.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
