"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A 64-bit code is cut into four segments. Codes within distance 4r + 3 of each other differ by
at most r bits in some segment, so looking up all segment values within r bits finds them all.
The radius grows until the k-th best verified distance is covered. The query codes meet the
indexed codes in blocks of bounded size, and the blocks' best k are merged.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS, SEGMENT_BITS = 4, 16
_VALUES = np.arange(1 << SEGMENT_BITS)
_FLIPS = [np.flatnonzero(np.bitwise_count(_VALUES) == r) for r in range(SEGMENT_BITS + 1)]


def sign_code(vector: str) -> Column:
    """A 64-bit code with a bit for each positive dimension; further dimensions fold onto the same bits."""
    bits = F.transform(vector, lambda x, i: F.when(x > 0, F.expr("1L")).otherwise(F.expr("0L")) * F.call_function(
        "shiftleft", F.expr("1L"), i))
    return F.aggregate(bits, F.expr("0L"), lambda a, b: a.bitwiseOR(b))


def nearest(ids: np.ndarray, codes: np.ndarray, query_ids: Sequence[int], queries: np.ndarray,
            k: int) -> list[tuple[int, int, int]]:
    """(query, neighbour, distance) of each query's k nearest other ids; ties go to smaller ids."""
    tables = []
    for s in range(SEGMENTS):
        segment = (codes >> np.uint64(s * SEGMENT_BITS) & np.uint64(0xFFFF)).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        tables.append((order, np.searchsorted(segment[order], np.arange(len(_VALUES) + 1))))
    found = []
    for query_id, query in zip(query_ids, queries, strict=True):
        seen = np.zeros(len(codes), bool)
        for radius, flips in enumerate(_FLIPS):
            for s, (order, starts) in enumerate(tables):
                values = int(query) >> s * SEGMENT_BITS & 0xFFFF ^ flips
                first, sizes = starts[values], starts[values + 1] - starts[values]
                ends = np.cumsum(sizes)
                seen[order[np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1])]] = True
            rows = np.flatnonzero(seen & (ids != query_id))
            distance = np.bitwise_count(codes[rows] ^ query)
            if len(rows) >= k and np.partition(distance, k - 1)[k - 1] < SEGMENTS * (radius + 1) or seen.all():
                break
        best = np.lexsort((ids[rows], distance))[:k]
        found += [(query_id, int(ids[rows[i]]), int(distance[i])) for i in best]
    return found


def hamming_top_k(index: DataFrame, queries: DataFrame, k: int = 10, block: int = 1 << 13,
                  query_block: int = 1 << 10) -> DataFrame:
    """The k nearest rows of ``index`` for each row of ``queries``, both of (id long, code long).

    Returns query_id, rank from 1, neighbour_id and distance in bits. A row isn't its own
    neighbour, ties go to smaller ids, and rows that lack an id or a code are left out. A
    repeated id counts once, with its smallest code.
    """
    index, queries = (df.where("id is not null and code is not null").groupBy("id").agg(F.min("code").alias("code"))
                      for df in (index, queries))
    blocks = -(-index.count() // block) or 1
    query_blocks = -(-queries.count() // query_block) or 1
    cell = F.col("row") * query_blocks + F.col("column")
    left = (index.withColumn("row", F.pmod(F.xxhash64("id"), F.lit(blocks)))
            .withColumn("column", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))).select(cell.alias("cell"), "id", "code"))
    right = (queries.withColumn("column", F.pmod(F.xxhash64("id"), F.lit(query_blocks)))
             .withColumn("row", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(cell.alias("cell"), "id", "code"))

    def search(codes: pa.Table, asked: pa.Table) -> pa.Table:
        ids, known = (codes[c].to_numpy() for c in ("id", "code"))
        found = nearest(ids, known.view(np.uint64), asked["id"].to_pylist(),
                        asked["code"].to_numpy().view(np.uint64), k) if len(ids) and len(asked) else []
        columns = np.array(found, np.int64).reshape(-1, 3).T
        return pa.table({n: c for n, c in zip(("query_id", "neighbour_id", "distance"), columns, strict=True)})

    near = left.groupBy("cell").cogroup(right.groupBy("cell")).applyInArrow(
        search, "query_id long, neighbour_id long, distance long")
    best = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "neighbour_id", F.col("distance").cast("int").alias("distance")))
