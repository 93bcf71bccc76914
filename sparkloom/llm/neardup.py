"""Near-duplicate documents: SuperMinHash signatures, banding, verification on full sets, grouping.

Documents with equal shingle sets form one class, and only classes are compared. Classes that
share a band of their signatures meet in a bucket. A bucket of near copies isn't expanded into
pairs: each member is compared with the bucket's centre, the member that meets most others.
Two members can be similar without either being similar to the centre only if they share
differences from it. So members that share differences get a centre of their own among them, and
then only those that are still unconnected are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkloom.llm.staging import staged
from sparkloom.llm.textarrays import mix, shingle_hashes, text_chunks, word_hashes
from sparkloom.operators.graphs import connected_components

#: Two sets of similarity 0.8 share no band in 5 of 100 million cases, and of 0.9 in practice never.
BANDS, BAND_ROWS = 32, 4


def superminhash(hashes: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """SuperMinHash signatures (rows of ``size`` values) of consecutive sets of 64-bit hashes.

    Every element visits the slots in its own random order, and its j-th visit leaves a value
    in [j, j + 1), here in units of 2**32. A set is finished as soon as no slot holds more
    than the next visit would bring: for sets larger than the signature, after one or two.
    """
    sets = len(offsets) - 1
    owner = np.repeat(np.arange(sets), np.diff(offsets))
    signature = np.full((sets, size), np.iinfo(np.uint64).max)
    order = None
    for j in range(size):
        if j:
            going = (signature.max(axis=1) >= np.uint64(j << 32))[owner]
            if not going.any():
                break
            hashes, owner, order = hashes[going], owner[going], None if order is None else order[going]
        draw = mix(hashes + np.uint64((j + 1) * 0x9E3779B97F4A7C15 % 2**64))
        swap = j + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(size - j) >> np.uint64(32)).astype(np.int64)
        if j == 0:
            slot = first = swap
        else:
            row = np.arange(len(hashes))
            if order is None:
                first = first[going]
                order = np.tile(np.arange(size, dtype=np.int16), (len(hashes), 1))
                order[row, first], order[:, 0] = 0, first
            slot = order[row, swap].astype(np.int64)
            order[row, swap] = order[:, j]
        np.minimum.at(signature.reshape(-1), owner * size + slot, np.uint64(j << 32) + (draw >> np.uint64(32)))
    return signature


def _distinct(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct hashes in ascending order."""
    found = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return np.concatenate(found), np.cumsum([0, *map(len, found)])


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashes, offsets) of the documents' sets of word shingles."""
    for first, _, data, offsets in text_chunks(texts):
        yield first, *_distinct(*shingle_hashes(*word_hashes(data, offsets), words))


def _signed(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal sets) and band keys of every document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_shingles", "set_id", "bands"]
        for batch in batches:
            for first, hashes, offsets in shingle_sets(batch.column(1), words):
                n = len(offsets) - 1
                rows = superminhash(hashes, offsets, BANDS * BAND_ROWS).reshape(n, BANDS, BAND_ROWS)
                keys = np.tile(np.arange(BANDS, dtype=np.uint64), (n, 1))
                for i in range(BAND_ROWS):
                    keys = mix(keys * np.uint64(31) + rows[:, :, i])
                sums = np.zeros((len(hashes) + 1, 2), np.uint64)
                np.cumsum(mix(hashes[:, None] + np.array([1, 2], np.uint64)), axis=0, out=sums[1:])
                sums = sums[offsets[1:]] - sums[offsets[:-1]]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, n), pa.array(np.diff(offsets)),
                    pa.array([s.tobytes() for s in sums]),
                    pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()),
                                             pa.array(keys.reshape(-1).view(np.int64)))], names)

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType)])
    schema = schema.add("n_shingles", "long").add("set_id", "binary").add("bands", T.ArrayType(T.LongType()))
    return docs.select("doc_id", "text").mapInArrow(sign, schema)


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and its set of shingle hashes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, offsets in shingle_sets(batch.column(1), words):
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(lists)), lists], ["node", "shingles"])

    schema = T.StructType([T.StructField("node", docs.schema["doc_id"].dataType)])
    return docs.select("doc_id", "text").mapInArrow(collect, schema.add("shingles", T.ArrayType(T.LongType())))


def _linked(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) with both sets and whether they are similar."""
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
            .withColumn("common", F.size(F.array_intersect("set_a", "set_b"))))
    return both.withColumn("linked", 100 * F.col("common")
                           >= percent * (F.size("set_a") + F.size("set_b") - F.col("common")))


def _shared_differences(checked: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles in which members differ from their centre b, where another member shares them.

    Let d(x) be the shingles in which x and the centre c differ. If a and b are similar and a
    and c are not, d(a) and d(b) share more elements than half of d(b), give or take the sizes
    of b and c. So the rarest elements of both, all but that many, have one in common: a is
    ``probed`` and b ``indexed`` up to these ranks.
    """
    near, far = 100 - percent, 100 + percent
    differing, size_a, size_b = F.size("differences"), F.size("set_a"), F.size("set_b")
    shared = F.ceil((far * differing + near * (size_b - size_a) + 1) / (2 * far))
    shared_at_least = F.ceil((far * differing - near * (size_a + F.ceil(100 * size_a / percent))) / (2 * far))
    differences = (
        checked.withColumn("differences", F.concat(F.array_except("set_a", "set_b"), F.array_except("set_b", "set_a")))
        .select("b", "a", "linked", F.explode("differences").alias("shingle"),
                differing.alias("differing"), size_a.alias("size"),
                (differing - F.greatest(shared, F.lit(1)) + 1).alias("indexed"),
                (differing - F.greatest(shared_at_least, F.lit(1)) + 1).alias("probed")))
    members = differences.groupBy("b", "shingle").agg(F.count("*").alias("members"))
    rarest = Window.partitionBy("b", "a").orderBy("members", "shingle")
    ranked = (differences.join(members.where("members > 1"), ["b", "shingle"], "left")
              .withColumn("rank", F.row_number().over(rarest)).where("members > 1"))
    return staged(ranked.withColumn("probe", F.expr("not linked and rank <= probed"))
                  .withColumn("index", F.expr("rank <= indexed")).where("probe or index"), "differences")


def _with_own_centre(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) of each member and one that is unlike the old centre and shares a difference from it."""
    centres = (shared.where("probe").groupBy("b", "shingle").agg(F.min("a").alias("centre")))
    return (shared.join(centres, ["b", "shingle"]).where("a != centre")
            .select(F.greatest("a", "centre").alias("a"), F.least("a", "centre").alias("b")).distinct())


def _between_components(shared: DataFrame, grouped: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of members that may be similar but aren't connected yet.

    A shared difference whose members are all connected makes no pairs. Otherwise those outside
    its largest component meet the others: of two members in different components, at least
    one is outside the largest.
    """
    near, far = 100 - percent, 100 + percent
    known = shared.join(grouped.select(F.col("node").alias("a"), "component"), "a", "left").withColumn(
        "component", F.coalesce("component", "a"))
    largest = (known.groupBy("b", "shingle", "component").agg(F.count("*").alias("n"))
               .groupBy("b", "shingle").agg(F.count("*").alias("components"), F.max_by("component", "n").alias("largest")))
    apart = staged(known.join(largest.where("components > 1"), ["b", "shingle"]), "apart")
    others = apart.select("b", "shingle", *[
        F.col(c).alias(f"other_{c}") for c in ("a", "rank", "differing", "size", "component", "probe", "index")])
    common_at_most = 1 + F.least(F.expr("differing - rank"), F.expr("other_differing - other_rank"))
    possible = 2 * far * common_at_most >= F.expr(
        f"{far} * (differing + other_differing) - {near} * (size + other_size)")
    met = apart.where("component != largest").join(others, ["b", "shingle"]).where(
        F.expr("component != other_component and (probe and other_index or index and other_probe)") & possible)
    return met.select(F.greatest("a", "other_a").alias("a"), F.least("a", "other_a").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents of (doc_id, text) whose sets of ``words``-word shingles are similar.

    Words are lower-cased (A-Z) runs between white space. Two documents are linked when their
    sets' intersection is at least ``percent`` per cent of the union. Returns one row per
    input row: doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and
    kept (whether that is the document itself). Texts without words, null texts and rows
    without a doc_id are linked with nothing; rows that share a doc_id count as one document.
    """
    signed = staged(_signed(docs, words), "signatures")
    linkable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = staged(linkable.groupBy("set_id").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")), "classes")
    keys = classes.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    met = staged(keys.join(shared, "key"), "buckets")
    popular = met.groupBy("node").agg(F.sum("members").alias("meets"))
    centres = (met.join(popular, "node").groupBy("key")
               .agg(F.max(F.struct("meets", "node")).alias("centre")).select("key", "centre.node"))
    pairs = (met.select("key", F.col("node").alias("a")).join(centres.withColumnRenamed("node", "b"), "key")
             .where("a != b").select("a", "b").distinct())
    pairs = staged(pairs, "pairs")
    needed = met.select(F.col("node").alias("doc_id")).distinct()
    sets = staged(_sets(docs.select("doc_id", "text").join(needed, "doc_id", "left_semi"), words), "sets")
    checked = _linked(sets, pairs, percent)
    shared = _shared_differences(checked, percent)
    own = _linked(sets, _with_own_centre(shared), percent)
    links = staged(checked.where("linked").select("a", "b").union(own.where("linked").select("a", "b")), "links")
    rest = _linked(sets, _between_components(shared, connected_components(links), percent), percent)
    grouped = connected_components(links.union(rest.where("linked").select("a", "b")))
    members = (linkable.select("doc_id", "set_id").join(classes.select("set_id", "node"), "set_id")
               .join(grouped, "node", "left").groupBy("doc_id")
               .agg(F.min(F.coalesce("component", "node")).alias("component_id")))
    component = F.coalesce("component_id", "doc_id")
    return signed.join(members, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
