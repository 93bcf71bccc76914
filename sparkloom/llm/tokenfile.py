"""Token ids in compact binary files, one run of documents after another.

A file is a series of segments, each closed by a newline byte. A segment holds whole
documents: a header, the document table, the start of every block, then the blocks. A block
of ids is stored as its minimum plus differences packed at the width that most of them need
(patched frame of reference); the few wider ones stand in full in the block's exception list.
All numbers are little-endian. Spark's own writer and reader move the bytes, so the files can
be in any store that Spark reaches, and a failed task leaves nothing behind.

    header      magic, segment bytes, shard, segment number, documents, ids, blocks
    documents   id (int64), known (uint8), number of ids (int64)
    blocks      start (int64), minimum (uint32), width (uint8), exceptions (uint32)
    payload     per block: packed words (uint32), exception positions and values (uint32)
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkloom.llm.staging import staged
from sparkloom.llm.tokens import encoded_chunks

MAGIC = b"TOKS"
_HEADER = struct.Struct("<4sqqqqqq")
BLOCK = 4096
LANES = 32
SEGMENT_IDS = 1 << 20
SEGMENTS_PER_FILE = 8
#: Share of a block's differences that fit its width; the rest are exceptions.
FITTING = 0.98


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Blocks of values below 2**width as rows of words; lane i of every column is bit i * width on."""
    lanes = values.reshape(len(values), LANES, -1)
    words = np.zeros((len(values), width, lanes.shape[2]), np.uint32)
    for i in range(LANES if width else 0):
        word, shift = divmod(i * width, 32)
        words[:, word] |= lanes[:, i] << np.uint32(shift)
        if shift + width > 32:
            words[:, word + 1] |= lanes[:, i] >> np.uint32(32 - shift)
    return words.reshape(len(values), -1)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    """The inverse of ``_pack``."""
    words = words.reshape(len(words), width, BLOCK // LANES)
    values = np.zeros((len(words), LANES, BLOCK // LANES), np.uint32)
    mask = np.uint32((1 << width) - 1)
    for i in range(LANES if width else 0):
        word, shift = divmod(i * width, 32)
        values[:, i] = words[:, word] >> np.uint32(shift)
        if shift + width > 32:
            values[:, i] |= words[:, word + 1] << np.uint32(32 - shift)
    return values.reshape(len(words), BLOCK) & mask


def encode_segment(documents: list[int | None], sizes: np.ndarray, ids: np.ndarray,
                   shard: int = 0, number: int = 0) -> bytes:
    """One segment of whole documents, without its closing newline."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.concatenate((ids, np.full(blocks * BLOCK - len(ids), ids[-1] if len(ids) else 0))).astype(np.uint32)
    grid = padded.reshape(blocks, BLOCK)
    least = grid.min(axis=1, initial=0xFFFFFFFF)
    grid = grid - least[:, None]
    usual = np.partition(grid, int(FITTING * (BLOCK - 1)), axis=1)[:, int(FITTING * (BLOCK - 1))]
    widths = np.frexp(usual.astype(np.float64))[1].astype(np.uint8)
    payload: list[bytes] = [b""] * blocks
    exceptions = np.zeros(blocks, np.uint32)
    for width in np.unique(widths):
        which = np.flatnonzero(widths == width)
        large = grid[which] >> np.uint64(width) > 0
        packed = _pack(np.where(large, 0, grid[which]).astype(np.uint32), int(width))
        for i, block in enumerate(which):
            at = np.flatnonzero(large[i]).astype(np.uint32)
            exceptions[block] = len(at)
            payload[block] = packed[i].tobytes() + at.tobytes() + grid[block][at].tobytes()
    starts = np.cumsum([0, *map(len, payload)])[:blocks].astype(np.int64)
    body = b"".join((
        np.array([0 if d is None else d for d in documents], np.int64).tobytes(),
        np.array([d is not None for d in documents], np.uint8).tobytes(), sizes.astype(np.int64).tobytes(),
        starts.tobytes(), least.astype(np.uint32).tobytes(), widths.tobytes(), exceptions.tobytes(), *payload))
    return _HEADER.pack(MAGIC, _HEADER.size + len(body), shard, number, len(documents), len(ids), blocks) + body


def decode_segments(content: bytes) -> Iterator[tuple[int, int, list[int | None], np.ndarray, np.ndarray]]:
    """(shard, segment number, documents, sizes, ids) of each segment of a file."""
    at = 0
    while at < len(content):
        magic, length, shard, number, n, total, blocks = _HEADER.unpack_from(content, at)
        if magic != MAGIC or content[at + length : at + length + 1] != b"\n":
            raise ValueError(f"not a segment of token ids at byte {at}")
        place = at + _HEADER.size

        def take(kind: type, count: int) -> np.ndarray:
            nonlocal place
            out = np.frombuffer(content, kind, count, place)
            place += out.nbytes
            return out

        keys, known, sizes = take(np.int64, n), take(np.uint8, n), take(np.int64, n)
        starts, least = take(np.int64, blocks), take(np.uint32, blocks)
        widths, exceptions = take(np.uint8, blocks), take(np.uint32, blocks)
        grid = np.zeros((blocks, BLOCK), np.uint32)
        for width in np.unique(widths):
            which = np.flatnonzero(widths == width)
            words = int(width) * BLOCK // 32
            packed = np.array([np.frombuffer(content, np.uint32, words, place + starts[b]) for b in which])
            grid[which] = _unpack(packed, int(width))
            for b in which[exceptions[which] > 0]:
                extra = np.frombuffer(content, np.uint32, 2 * exceptions[b], place + starts[b] + 4 * words)
                grid[b][extra[: exceptions[b]]] = extra[exceptions[b] :]
        ids = (grid + least[:, None]).reshape(-1)[:total]
        yield shard, number, [int(k) if ok else None for k, ok in zip(keys, known, strict=True)], sizes, ids
        at += length + 1


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode all documents of (doc_id, text) and write their ids to ``path`` in doc_id order.

    Null and empty texts hold the end id alone. Null doc_ids come first and stay null.
    Repeated rows are written as often as they come. ``path`` must not exist.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = TaskContext.get().partitionId(), 0
        documents: list[int | None] = []
        sizes: list[np.ndarray] = []
        ids: list[np.ndarray] = []

        def closed() -> pa.RecordBatch:
            nonlocal number
            made = encode_segment(documents, np.concatenate(sizes), np.concatenate(ids), shard, number)
            number += 1
            documents.clear(), sizes.clear(), ids.clear()
            return pa.RecordBatch.from_arrays([pa.array([made])], ["segment"])

        for batch in batches:
            keys = batch.column(0).to_pylist()
            for first, found, offsets in encoded_chunks(batch.column(1), tokenizer, end_id):
                documents += keys[first : first + len(offsets) - 1]
                sizes.append(np.diff(offsets))
                ids.append(found)
                if sum(map(len, ids)) >= SEGMENT_IDS:
                    yield closed()
        if documents:
            yield closed()

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(segments, "segment binary").select(F.col("segment").cast("string"))
     .write.option("maxRecordsPerFile", SEGMENTS_PER_FILE).option("compression", "none").text(path))


def read_token_files(spark: SparkSession, path: str, keep_ids: bool = False) -> DataFrame:
    """Documents read back from token files: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before this one. With ``keep_ids`` the ids
    follow as little-endian unsigned 32-bit integers.
    """
    schema = "doc_id long, _shard long, _segment long, _start long, n_tokens long, ids_crc32 long"
    schema += ", ids binary" * keep_ids

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in schema.split(", ")]
        for batch in batches:
            for content in batch.column(0):
                for shard, number, keys, sizes, ids in decode_segments(content.as_py()):
                    starts = np.cumsum(sizes) - sizes
                    raw = [ids[a : a + n].astype("<u4").tobytes() for a, n in zip(starts, sizes, strict=True)]
                    columns = [pa.array(keys, pa.int64()), np.full(len(keys), shard), np.full(len(keys), number),
                               starts, sizes, [zlib.crc32(x) for x in raw], *[raw] * keep_ids]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    files = spark.read.format("binaryFile").load(path).select("content")
    found = staged(files.mapInArrow(documents, schema), "token-documents")
    segments = found.groupBy("_shard", "_segment").agg(F.sum("n_tokens").alias("_ids"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    shards = (segments.groupBy("_shard").agg(F.sum("_ids").alias("_ids"))
              .select("_shard", F.coalesce(F.sum("_ids").over(earlier.orderBy("_shard")), F.lit(0)).alias("_base")))
    within = earlier.partitionBy("_shard").orderBy("_segment")
    bases = (segments.join(shards, "_shard")
             .select("_shard", "_segment", (F.col("_base") + F.coalesce(F.sum("_ids").over(within), F.lit(0))).alias("_base")))
    return found.join(bases, ["_shard", "_segment"]).select(
        "doc_id", (F.col("_base") + F.col("_start")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * keep_ids)
