"""Pack tokenized documents into fixed-length training sequences with little padding.

Documents longer than a sequence are cut into whole sequences and a rest. The histogram of
piece lengths, which has at most ``capacity`` entries however large the corpus, is packed
shortest-pack-first: lengths are placed longest first, each into the pack with the most room,
and whole counts of equal packs move at once. The resulting patterns say which ranks of each
length go where, so every piece finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkloom.llm.staging import staged
from sparkloom.llm.tokens import encoded_chunks

Pattern = tuple[int, ...]


def pack_patterns(histogram: Mapping[int, int], capacity: int) -> dict[Pattern, int]:
    """Patterns of lengths that share a sequence, and how many sequences follow each.

    At most two patterns arise for each distinct length, so this stays small.
    """
    by_room: dict[int, Counter[Pattern]] = defaultdict(Counter)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max(by_room, default=0)
            if room < length:
                by_room[capacity - length][(length,)] += left
                break
            pattern, count = next(iter(by_room[room].items()))
            moved = min(left, count)
            by_room[room][pattern] -= moved
            if moved == count:
                del by_room[room][pattern]
            if not by_room[room]:
                del by_room[room]
            by_room[room - length][(*pattern, length)] += moved
            left -= moved
    return {pattern: count for packs in by_room.values() for pattern, count in packs.items()}


def _slots(patterns: Mapping[Pattern, int]) -> Iterator[tuple[int, int, int, int, int]]:
    """(length, first rank, end rank, first sequence, offset) of every place in the patterns."""
    used: Counter[int] = Counter()
    sequence = 0
    for pattern, count in patterns.items():
        offset = 0
        for length in pattern:
            yield length, used[length], used[length] + count, sequence, offset
            used[length] += count
            offset += length
        sequence += count


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, keep_ids: bool) -> DataFrame:
    """Each document's ids, ending in ``end_id``, cut into pieces of at most ``capacity``."""
    key = docs.schema["doc_id"].dataType
    fields = [T.StructField("doc_id", key)]
    fields += [T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "doc_tokens")]
    fields += [T.StructField("ids", T.BinaryType())] * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ids, offsets in encoded_chunks(batch.column(1), tokenizer, end_id):
                sizes = np.diff(offsets)
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
                length = np.minimum(sizes[row] - start, capacity)
                at = offsets[row] + start
                raw = [ids[a : a + n].astype("<u4").tobytes() for a, n in zip(at, length, strict=True)]
                columns = [batch.column(0).take(pa.array(first + row)), start, length,
                           [zlib.crc32(x) for x in raw], sizes[row], *[raw] * keep_ids]
                yield pa.RecordBatch.from_arrays(
                    [x if isinstance(x, pa.Array) else pa.array(x) for x in columns], [f.name for f in fields])

    return docs.select("doc_id", "text").mapInArrow(cut, T.StructType(fields))


def place(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``start`` and a ``length``.

    Ranks within a length come from buckets of about the square root of its pieces, so a
    length shared by a third of all documents is still ranked by many tasks.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = pieces.sparkSession.createDataFrame(
        list(_slots(pack_patterns(histogram, capacity))),
        "length long, _rank_from long, _rank_to long, _sequence long, offset long")
    buckets = int(max(histogram.values(), default=1) ** 0.5) + 1
    bucketed = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = (bucketed.groupBy("length", "_bucket").count()
             .select("length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy("length", "_bucket").orderBy("doc_id", "start", "ids_crc32")
    ranked = (bucketed.withColumn("_rank", F.row_number().over(within) - 1)
              .join(first, ["length", "_bucket"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    here = (F.col("_rank") >= F.col("_rank_from")) & (F.col("_rank") < F.col("_rank_to"))
    placed = ranked.join(F.broadcast(slots).withColumnRenamed("length", "_length"),
                         (F.col("length") == F.col("_length")) & here)
    return placed.select(*pieces.columns, (F.col("_sequence") + F.col("_rank") - F.col("_rank_from"))
                         .alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1,
                   keep_ids: bool = False) -> DataFrame:
    """Pack every document of (doc_id, text) into sequences of at most ``capacity`` ids.

    Returns one row per piece: doc_id, start (its document's ids before it), length,
    ids_crc32, doc_tokens, ``ids`` as little-endian unsigned 32-bit integers if asked for,
    sequence_id, and its offset there. Null and empty texts are documents of the end id
    alone. Rows with a null or repeated doc_id are packed like any other. Other columns are
    ignored, and no documents give no rows.
    """
    pieces = staged(token_pieces(docs, tokenizer, capacity, end_id, keep_ids), "packing")
    return place(pieces, capacity)
