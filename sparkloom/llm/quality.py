"""Document quality from supervised subword embeddings.

Words and character sequences are hashed into rows of an embedding
table. A document is the mean of its rows, and a softmax layer turns it into a probability.
Both are trained by stochastic gradient descent in numpy. As a document's value is linear in
its rows, scoring needs one number for each row of the table, so whole texts of any length
are scored in a few vector operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sparkloom.llm.sampling import bounded_sample
from sparkloom.llm.textarrays import WHITESPACE, gram_buckets, span_hashes, spans, text_chunks

BITS = 16
GRAM_SIZES = (2, 3, 4)


@dataclass(frozen=True)
class QualityModel:
    """``values`` has each table row's part of the difference between the two classes."""

    values: np.ndarray
    bias: float


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(document, table row) of the words and the byte sequences."""
    starts, ends, by_document = spans(~WHITESPACE[data], offsets)
    words = span_hashes(data, starts, ends)
    document = np.repeat(np.arange(len(offsets) - 1), np.diff(by_document))
    yield document, (words >> np.uint64(64 - BITS)).astype(np.int64)
    for size in GRAM_SIZES:
        yield gram_buckets(data, offsets, size, BITS)


def fit(texts: pa.Array, labels: np.ndarray, size: int = 16, epochs: int = 12, rate: float = 2.0,
        seed: int = 7) -> QualityModel:
    """Train on texts labelled 0 or 1."""
    rows: list[np.ndarray] = []
    shares: list[np.ndarray] = []
    for _, _, data, offsets in text_chunks(texts, most_rows=256):
        found = list(features(data, offsets))
        document, bucket = (np.concatenate(x) for x in zip(*found, strict=True))
        keys, counts = np.unique(document << BITS | bucket, return_counts=True)
        cuts = np.searchsorted(keys, np.arange(len(offsets)) << BITS)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            rows.append((keys[a:b] & ((1 << BITS) - 1)).astype(np.int32))
            shares.append((counts[a:b] / max(counts[a:b].sum(), 1)).astype(np.float32))
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / size, 1 / size, (1 << BITS, size)).astype(np.float32)
    output, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    steps = epochs * len(rows)
    for step, i in enumerate(np.concatenate([rng.permutation(len(rows)) for _ in range(epochs)])):
        mean = shares[i] @ table[rows[i]]
        odds = np.exp((z := mean @ output + bias) - z.max())
        error = odds / odds.sum()
        error[labels[i]] -= 1
        now = rate * (1 - step / steps)
        table[rows[i]] -= np.outer(now * shares[i], output @ error)
        output -= now * np.outer(mean, error)
        bias -= 0.1 * now * error
    return QualityModel(table @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> QualityModel:
    """Fit on the texts of (doc_id, text) for about ``sample`` rows of (doc_id, label) with label 0 or 1."""
    chosen = bounded_sample(labels.select("doc_id", "label").where("label in (0, 1)"), "doc_id", sample)
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").orderBy("doc_id").toArrow()
    return fit(rows["text"].combine_chunks(), rows["label"].to_numpy().astype(int))


def score(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """doc_id, score (probability of label 1) and predicted (1 from ``threshold`` on) for each whole text.

    Null and empty texts get the score of a document without features. Every row is scored,
    whatever its doc_id.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(1)):
                total, count = np.zeros(end - first), np.zeros(end - first)
                for document, row in features(data, offsets):
                    total += np.bincount(document, model.values[row], end - first)
                    count += np.bincount(document, minlength=end - first)
                chance = 1 / (1 + np.exp(-(total / np.maximum(count, 1) + model.bias)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(chance),
                     pa.array((chance >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType)])
    return docs.select("doc_id", "text").mapInArrow(scored, schema.add("score", "double").add("predicted", "integer"))
