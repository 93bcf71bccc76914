"""Language identification with string kernels.

Two texts are alike as far as they have the same short byte sequences (a blended-spectrum
presence kernel, normalised by length). Long texts are compared piece by piece, and the values
of all their pieces averaged. Kernel ridge regression, one language against the
rest, is fitted on the kernel's values at landmark documents (the Nyström approximation). As
everything after the presence of sequences is linear, the fitted model is one matrix, and
texts are scored by multiplying batches of presence vectors with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkloom.llm.sampling import bounded_sample
from sparkloom.llm.textarrays import gram_buckets, lower_ascii, text_chunks

GRAM_SIZES = (1, 2, 3, 4)
BITS = 13
#: Most bytes of text in one presence vector, as more would fill its buckets, and most vectors at once.
PIECE, PIECES = 4096, 512
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` turns a normalised presence vector into one value for each language."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def scores(self, presence: np.ndarray) -> np.ndarray:
        """Shares of belief in each language, adding up to 1."""
        values = np.exp(6 * np.clip(presence @ self.weights, -2, 2))
        return values / values.sum(axis=1, keepdims=True)


def presence_rows(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, mean of the unit vectors of the sequences present in each piece) for runs of texts."""
    for first, end, data, offsets in text_chunks(texts, most_rows=512):
        data, sizes = lower_ascii(data), np.diff(offsets)
        pieces = np.maximum(-(-sizes // PIECE), 1)
        text = np.repeat(np.arange(end - first), pieces)
        place = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = offsets[text] + sizes[text] * place // pieces[text]
        # Sequences that begin in a piece may end in the next.
        ends = np.minimum(offsets[text] + sizes[text] * (place + 1) // pieces[text] + max(GRAM_SIZES) - 1, offsets[text + 1])
        rows = np.zeros((end - first, 1 << BITS), np.float32)
        for i in range(0, len(text), PIECES):
            run = slice(i, i + PIECES)
            part = np.concatenate([data[a:b] for a, b in zip(starts[run], ends[run], strict=True)])
            bounds = np.concatenate(([0], np.cumsum(ends[run] - starts[run])))
            present = np.zeros((len(bounds) - 1, 1 << BITS), np.float32)
            for size in GRAM_SIZES:
                present[gram_buckets(part, bounds, size, BITS)] = 1
            present /= np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
            owners, firsts = np.unique(text[run], return_index=True)
            rows[owners] += np.add.reduceat(present, firsts)
        yield first, rows / pieces[:, None].astype(np.float32)


def fit(texts: pa.Array, languages: list[str], landmarks: int = 256, ridge: float = 1e-3) -> LanguageModel:
    """Fit on labelled texts, with evenly spaced texts as landmarks."""
    names = tuple(sorted(set(languages)))
    if not names:
        return LanguageModel((), np.zeros((1 << BITS, 0), np.float32))
    marks = np.unique(np.linspace(0, len(texts) - 1, landmarks).astype(int))
    base = np.concatenate([rows for _, rows in presence_rows(texts.take(pa.array(marks)))])
    values, vectors = np.linalg.eigh(base @ base.T)
    kept = values > 1e-4 * values[-1]
    to_features = base.T @ (vectors[:, kept] / np.sqrt(values[kept]))
    targets = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    square, product = ridge * len(texts) * np.eye(kept.sum()), np.zeros((kept.sum(), len(names)))
    for first, rows in presence_rows(texts):
        features = rows @ to_features
        square += features.T @ features
        product += features.T @ targets[first : first + len(rows)]
    return LanguageModel(names, (to_features @ np.linalg.solve(square, product)).astype(np.float32))


def train(labelled: DataFrame, sample: int = 4000) -> LanguageModel:
    """Fit on about ``sample`` rows of (doc_id, text, lang); rows without lang are left out."""
    rows = bounded_sample(labelled.select("doc_id", "text", "lang").where("lang is not null"), "doc_id", sample).orderBy("doc_id").toArrow()
    return fit(rows["text"].combine_chunks(), rows["lang"].to_pylist())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``score`` (0 to 1) for each whole text.

    Texts that are null or have no letter get ``und`` and 0, as do all texts if the model was
    fitted on no rows.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            found, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            lettered = np.array([any(map(str.isalpha, t.as_py() or "")) for t in texts], bool)
            for first, rows in presence_rows(texts) if model.languages else ():
                shares = model.scores(rows)
                for i in np.flatnonzero(lettered[first : first + len(rows)]):
                    best = shares[i].argmax()
                    found[first + i], scores[first + i] = model.languages[best], shares[i, best]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(scores)],
                                             [*batch.schema.names, "lang_pred", "score"])

    plain = docs.drop("lang_pred", "score")
    return plain.mapInArrow(predict, T.StructType([*plain.schema.fields]).add("lang_pred", "string").add("score", "double"))


def is_known(minimum: float = 0.5) -> Column:
    """Whether an identified document has a language that the model is fairly sure of."""
    return (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= minimum)
