"""Remove passages that repeat across or within documents, found as windows of three lines.

A line is a sentence or what a newline ends; long ones are also cut after words whose hash is
the least around, so a passage falls into the same lines wherever it stands, and one of 50
words almost always spans three of them. Each three consecutive lines are hashed. A window seen before, in doc_id order, marks its lines, and marked stretches
are removed, so the first occurrence stays. Stretches of few words may repeat by chance and stay,
except for windows whose lines all end in newlines, such as those of a menu.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkloom.llm.staging import staged
from sparkloom.llm.textarrays import WHITESPACE, mix, span_hashes, spans, text_chunks

WINDOW = 3
#: Lines of more words are cut, after each word whose hash is below those of so many on both sides.
LONG_LINE, AROUND = 12, 3
#: A repeated stretch of fewer words may be chance if its lines don't end in newlines.
LEAST_WORDS = 10
_STOPS = np.isin(np.arange(256), [ord(c) for c in ".!?"])


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines with words: first byte, line hash, number of words, whether a newline or the text's end ends them, and line offsets by document."""
    starts, ends, by_document = spans(~WHITESPACE[data], offsets)
    if not len(starts):
        return starts, starts.astype(np.uint64), starts, starts.astype(bool), np.zeros(len(offsets), np.int64)
    words = span_hashes(data, starts, ends)
    newlines = np.concatenate(([0], np.cumsum(data == 10)))
    last = np.zeros(len(starts), bool)
    last[:-1] = newlines[starts[1:]] > newlines[ends[:-1]]
    last[by_document[1:][np.diff(by_document) > 0] - 1] = True
    broken = last.copy()
    last |= _STOPS[data[ends - 1]]

    def cut() -> tuple[np.ndarray, np.ndarray]:
        first = np.concatenate(([0], np.flatnonzero(last[:-1]) + 1))
        return first, np.diff(np.concatenate((first, [len(starts)])))

    first, counts = cut()
    least = np.repeat(counts > LONG_LINE, counts)
    document = np.repeat(np.arange(len(offsets) - 1), np.diff(by_document))
    for i in range(1, AROUND + 1):
        apart = document[i:] != document[:-i]
        least[i:] &= (words[i:] < words[:-i]) | apart
        least[:-i] &= (words[:-i] <= words[i:]) | apart
    last |= least
    first, counts = cut()
    place = np.arange(len(starts)) - np.repeat(first, counts)
    hashes = np.add.reduceat(mix(words + place.astype(np.uint64)), first)
    return starts[first], hashes, counts, broken[first + counts - 1], np.searchsorted(first, by_document)


def line_windows(docs: DataFrame, *keep: str) -> DataFrame:
    """hash, doc_id, position and the columns ``keep`` of every three consecutive lines of a document."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_chunks(batch.column(1)):
                _, lines, _, _, by_document = line_spans(data, offsets)
                document = np.repeat(np.arange(len(offsets) - 1), np.diff(by_document))
                n = max(len(lines) - WINDOW + 1, 0)
                hashes = np.full(n, WINDOW, np.uint64)
                for i in range(WINDOW):
                    hashes = mix(hashes * np.uint64(31) + lines[i : n + i])
                whole = np.flatnonzero(document[:n] == document[WINDOW - 1 :][:n])
                rows = pa.array(first + document[whole])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[whole].view(np.int64)), batch.column(0).take(rows),
                     pa.array((whole - by_document[document[whole]]).astype(np.int32)), *(c.take(rows) for c in batch.columns[2:])],
                    schema.names)

    schema = T.StructType().add("hash", "long").add("doc_id", docs.schema["doc_id"].dataType).add("position", "integer")
    schema = T.StructType([*schema, *[docs.schema[c] for c in keep]])
    return docs.select("doc_id", "text", *keep).where("doc_id is not null").mapInArrow(windows, schema)


def covered_lines(positions: np.ndarray, words: np.ndarray, broken: np.ndarray) -> np.ndarray:
    """Which lines lie in repeated windows, given each line's words and whether a newline ends it.

    Stretches of few words don't count, but for windows whose lines all end in newlines.
    """
    covered, always = np.zeros((2, len(words)), bool)
    whole = positions[np.all([broken[positions + i] for i in range(WINDOW)], axis=0)]
    for i in range(WINDOW):
        covered[positions + i] = True
        always[whole + i] = True
    edges = np.flatnonzero(np.diff(covered, prepend=False, append=False))
    for start, end in edges.reshape(-1, 2):
        covered[start:end] = words[start:end].sum() >= LEAST_WORDS
    return covered | always


def remove_repeated_lines(docs: DataFrame, group: str | None = None) -> DataFrame:
    """``docs`` with each repeated passage of ``text`` removed but for its first occurrence.

    Adds n_lines and n_removed. The other columns stay. Documents are ordered by doc_id, then
    lines by position. Texts of fewer than three lines, null texts and rows without a doc_id
    are unchanged, and so are repeated stretches of fewer than ten words, unless three lines in a
    row end in newlines. Of rows with the same doc_id each loses the lines that repeat in any.

    ``group`` names a column of the smallest doc_id among near copies. Such documents keep what they share,
    so that none is left in pieces, and lose what the documents of earlier groups have.
    """
    order = [*[group] * bool(group), "doc_id", "position"]
    windows = line_windows(docs, *order[:-2])
    firsts = (windows.groupBy("hash").agg(F.count("*").alias("times"), F.min(F.struct(*order)).alias("first"))
              .where("times > 1").select("hash", "first"))
    apart = (F.col(group) != F.col(f"first.{group}")) | (F.col("doc_id") == F.col("first.doc_id")) if group else F.lit(True)
    later = (windows.join(staged(firsts, "repeated-lines"), "hash")
             .where((F.struct(*order) > F.col("first")) & apart)
             .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("position").alias("_repeated")))
    # Written first, so that the shuffled lines are gone before whole texts are shuffled.
    later = staged(later, "repeated-positions")
    plain = docs.drop("n_lines", "n_removed", *order[:-2])
    names, at = [*plain.columns, "n_lines", "n_removed"], plain.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeated = batch.column(batch.num_columns - 1)
            texts, lines, removed = batch.column(at).to_pylist(), np.zeros(len(repeated), int), np.zeros(len(repeated), int)
            for first, end, data, offsets in text_chunks(batch.column(at)):
                starts, _, words, broken, by_document = line_spans(data, offsets)
                lines[first:end] = np.diff(by_document)
                for i in range(first, end):
                    if repeated[i].as_py():
                        at_lines = slice(*by_document[i - first : i - first + 2])
                        own = np.concatenate((starts[at_lines], [offsets[i - first + 1]]))
                        gone = covered_lines(repeated[i].values.to_numpy(), words[at_lines], broken[at_lines])
                        removed[i] = gone.sum()
                        texts[i] = b"".join(data[a:b].tobytes() for a, b, g in zip(own[:-1], own[1:], gone, strict=True) if not g).decode()
            columns = [*batch.columns[:-1], pa.array(lines), pa.array(removed)]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    joined = plain.join(later, plain["doc_id"] == later["_id"], "left").drop("_id")
    return joined.mapInArrow(cut, T.StructType([*plain.schema.fields]).add("n_lines", "long").add("n_removed", "long"))
