"""Align the tokens that two tokenizers make of the same text, and count which ids end together.

Offsets where tokens of both end are shared cuts. They are found by divide and conquer: a cut
near the middle of an interval splits it, and an interval without one is a group of tokens
that correspond only as a whole. All intervals are split at once, with a few vector operations for
each depth. Both tokenizers cut a text before every single space between words, so each worker
aligns a word once and remembers it.

Where tokens end together, one is the end of the other. The two vocabularies thus bound the
pairs of ids that can ever be linked, and a table of such pairs is small enough for every task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkloom.llm.staging import staged
from sparkloom.llm.tokens import Remembered, gathered, load_tokenizer

#: Words a worker remembers before it drops the rare ones: some 150 MB.
REMEMBERED_WORDS = 300_000
_between_words = re.compile(r"(?<=\S) (?=\S)")
_aligners: dict[tuple[str, str], Aligner] = {}


def shared_cuts(a: Sequence[int], b: Sequence[int]) -> np.ndarray:
    """Rows (i, j) with ``a[i] == b[j]``, in order, of two rising sequences that have the same last value."""
    a, b = np.asarray(a, np.int64), np.asarray(b, np.int64)
    if not len(a):
        return np.zeros((0, 2), np.int64)
    cuts = [np.array([[len(a) - 1, len(b) - 1]])]
    first, last, tried = np.array([0]), np.array([len(a) - 1]), np.array([0])
    while (left := tried < last - first).any():
        first, last, tried = first[left], last[left], tried[left]
        # Each interval tries places around its middle (0, -1, 1, -2, 2 and so on), each time twice as many.
        wide = np.minimum(tried + 1, last - first - tried)
        of = np.repeat(np.arange(len(wide)), wide)
        step = np.arange(len(of)) + (tried + wide - np.cumsum(wide))[of]
        i = ((first + last) // 2)[of] + np.where(step % 2, -(step + 1) // 2, step // 2)
        j = np.searchsorted(b, a[i])
        shared = np.flatnonzero(b[j] == a[i])
        split, nearest = np.unique(of[shared], return_index=True)
        i, j = i[shared[nearest]], j[shared[nearest]]
        cuts.append(np.column_stack((i, j)))
        whole = np.delete(np.arange(len(first)), split)
        first, last, tried = (np.concatenate(x) for x in (
            (first[whole], first[split], i + 1), (last[whole], i, last[split]), ((tried + wide)[whole], np.zeros(2 * len(i), np.int64))))
    found = np.concatenate(cuts)
    return found[np.argsort(found[:, 0])]


def possible_pairs(a: Sequence[bytes], b: Sequence[bytes]) -> np.ndarray:
    """Sorted keys ``i * len(b) + j`` of all tokens a[i] and b[j] of which one ends with the other."""
    keys = set()
    for left, right, of_left, of_right in ((a, b, len(b), 1), (b, a, 1, len(b))):
        by_bytes: dict[bytes, list[int]] = {}
        for j, token in enumerate(right):
            by_bytes.setdefault(token, []).append(j)
        for i, token in enumerate(left):
            for start in range(len(token)):
                keys.update(i * of_left + j * of_right for j in by_bytes.get(token[start:], ()))
    return np.array(sorted(keys), np.int64)


def _joined(texts: pa.Array, ends: np.ndarray, between: str) -> pa.Array:
    """Consecutive runs of texts, of which each ends before the given place, as one text each."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), texts), between)


def _byte_level_characters() -> dict[str, int]:
    """The printable character by which a byte-level vocabulary names each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns a byte-level tokenizer (A) with a sentencepiece one (B) that puts a space before each text."""

    def __init__(self, path_a: str, path_b: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = load_tokenizer(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True
        named = _byte_level_characters()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        special = {i for i, t in self.a.get_added_tokens_decoder().items() if t.special}
        self.bytes_a = [b"" if i in special else bytes(named[c] for c in t) for i, t in enumerate(names)]
        self.bytes_b = []
        for i in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(i)
            plain = b"" if self.b.is_control(i) or self.b.is_unknown(i) else piece.replace("▁", " ").encode()
            self.bytes_b.append(bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else plain)
        self.lengths_a, self.lengths_b = (np.array(list(map(len, known))) for known in (self.bytes_a, self.bytes_b))
        self.pairs = possible_pairs(self.bytes_a, self.bytes_b)
        self.words = Remembered()
        self.links, self.starts = np.zeros(0, np.uint32), np.zeros(2, np.int64)
        self.sizes = np.zeros((1, 2), np.int64)
        self.groups = [""]

    def _encode_a(self, waiting: list[str], words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """A's tokens of all words in a row, and how many each has.

        Words go in runs, as an encoding costs more than its tokens. One with white space at an edge stands alone.
        """
        loose = [i for i, w in enumerate(waiting) if w != w.strip()]
        starts = sorted({*range(0, len(waiting), 64), *loose, *[i + 1 for i in loose], len(waiting)})
        runs = [f" {' '.join(waiting[x:y])}" for x, y in pairwise(starts)]
        ids = np.array([*chain.from_iterable(e.ids for e in self.a.encode_batch_fast(runs, add_special_tokens=False))], np.int64)
        made, ends = np.cumsum(self.lengths_a[ids]), np.cumsum(list(map(len, words)))
        last = np.searchsorted(made, ends)
        if made[-1:] == ends[-1] and np.array_equal(made[last], ends):
            return ids, np.diff(last, prepend=-1)
        found = [e.ids for e in self.a.encode_batch_fast([f" {w}" for w in waiting], add_special_tokens=False)]
        return np.array([*chain.from_iterable(found)], np.int64), np.array(list(map(len, found)))

    def _kept(self, ids: np.ndarray, sizes: np.ndarray, known: list[bytes], words: list[bytes]) -> np.ndarray:
        """Which words a tokenizer keeps byte for byte, given their tokens in a row and how many each has."""
        made = [known[t] for t in ids.tolist()]
        if b"".join(made) == b"".join(words):
            lengths = np.concatenate(([0], np.cumsum(np.fromiter(map(len, made), np.int64, len(made)))))
            if np.array_equal(lengths[np.cumsum(sizes)], np.cumsum([len(w) for w in words])):
                return np.ones(len(words), bool)
        ends = np.cumsum(sizes).tolist()
        return np.array([b"".join(made[x:y]) == w for x, y, w in zip([0, *ends[:-1]], ends, words, strict=True)])

    def _learn(self) -> None:
        """Align the waiting words, all at once, as each ends at a shared cut.

        A word that either tokenizer doesn't keep byte for byte has no tokens.
        """
        waiting, self.words.waiting = self.words.waiting, []
        words = [f" {w}".encode() for w in waiting]
        flat_a, sizes_a = self._encode_a(waiting, words)
        found_b = self.b.encode(waiting, num_threads=1)
        flat_b, sizes_b = np.array([*chain.from_iterable(found_b)], np.int64), np.array(list(map(len, found_b)))
        kept = self._kept(flat_a, sizes_a, self.bytes_a, words) & self._kept(flat_b, sizes_b, self.bytes_b, words)
        flat_a, flat_b = flat_a[np.repeat(kept, sizes_a)], flat_b[np.repeat(kept, sizes_b)]
        sizes = np.column_stack((sizes_a, sizes_b))
        sizes[~kept] = 0
        cuts = shared_cuts(np.cumsum(self.lengths_a[flat_a]), np.cumsum(self.lengths_b[flat_b]))
        keys = flat_a[cuts[:, 0]] * len(self.bytes_b) + flat_b[cuts[:, 1]]
        links = np.searchsorted(cuts[:, 0], np.cumsum(sizes[:, 0]))
        ids_a, ids_b = (_joined(pa.array(ids).cast(pa.string()), ends + 1, ",") for ids, ends in zip((flat_a, flat_b), cuts.T, strict=True))
        self.groups += _joined(pc.binary_join_element_wise(ids_a, ids_b, "|"), links, ";").to_pylist()
        self.links = np.concatenate((self.links, np.searchsorted(self.pairs, keys).astype(np.uint32)))
        self.starts = np.concatenate((self.starts, self.starts[-1] + links))
        self.sizes = np.concatenate((self.sizes, sizes))

    def align(self, texts: Sequence[str | None]) -> Iterator[tuple[int, int, str, np.ndarray]]:
        """(A tokens, B tokens, groups as ``a1,a2|b1;a3|b2``, pair number of each link) of every text.

        Null and empty texts, and those that a tokenizer doesn't keep byte for byte, have no tokens.
        """
        kept = self.words.drop_rare(REMEMBERED_WORDS)
        if kept is not None:
            kept = np.concatenate(([0], kept))
            self.links, self.starts = gathered(self.links, self.starts, kept)
            self.sizes, self.groups = self.sizes[kept], [self.groups[i] for i in kept.tolist()]
        found = [np.array(list(map(self.words.__getitem__, _between_words.split(text))) if text else [], np.int64) for text in texts]
        if self.words.waiting:
            self._learn()
        self.words.count(np.concatenate(found))
        for numbers in found:
            sizes = self.sizes[numbers]
            if not sizes[:, 0].all():
                numbers, sizes = numbers[:0], sizes[:0]
            a, b = sizes.sum(axis=0).tolist()
            yield a, b, ";".join([self.groups[n] for n in numbers.tolist()]), gathered(self.links, self.starts, numbers)[0]


def _aligner(path_a: str, path_b: str) -> Aligner:
    """This worker's aligner, with the words that it remembers."""
    if (path_a, path_b) not in _aligners:
        _aligners[path_a, path_b] = Aligner(path_a, path_b)
    return _aligners[path_a, path_b]


def _runs(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """First and end row of runs of about a million characters; a longer text stands alone."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size > 1 << 20 and i > first:
            yield first, i
            first, size = i, len(text or "")
    if texts:
        yield first, len(texts)


def align_tokens(docs: DataFrame, tokenizer_a: str, tokenizer_b: str, keep_groups: bool = False) -> DataFrame:
    """Align every whole text of (doc_id, text) between two tokenizers.

    ``tokenizer_a`` is a file of the ``tokenizers`` library with a byte-level vocabulary, which gets
    a space and the text; ``tokenizer_b`` is a sentencepiece model, which adds that space itself.
    Special tokens' names in a text are plain text. Returns one row per input row: doc_id, n_a and
    n_b (tokens), n_groups, n_links (pairs of tokens that end at the same byte), n_best (links of the
    pair that all documents link most with its B id, ties included), count_sum (how often all
    documents link the pairs of its links), groups_sha256 and, if asked for, ``groups``: the ids as
    ``a1,a2|b1;a3|b2``. Texts that are null, empty or not kept byte for byte by a tokenizer have zeros
    and empty strings. Other columns are ignored.
    """
    key = T.StructField("doc_id", docs.schema["doc_id"].dataType)
    schema = T.StructType([key]).add("n_a", "long").add("n_b", "long").add("groups_sha256", "string")
    texts = ["groups"] * keep_groups
    schema = T.StructType([*schema, *[T.StructField(c, T.StringType()) for c in texts]]).add("links", "binary")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer_a, tokenizer_b)
        for batch in batches:
            column = batch.column(1).to_pylist()
            for first, end in _runs(column):
                rows = [(a, b, hashlib.sha256(groups.encode()).hexdigest() if groups else "", *[groups] * keep_groups, links.tobytes())
                        for a, b, groups, links in aligner.align(column[first:end])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), *map(pa.array, zip(*rows, strict=True))], schema.names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint32), minlength=len(counts))
            found[: len(counts)] += counts
            counts = found
        pairs = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts[pairs])], ["pair", "n"])

    aligned = staged(docs.select("doc_id", "text").mapInArrow(align, schema), "aligned-tokens")
    # At most as many rows as the vocabularies have pairs that can end together.
    totals = (aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast((totals["pair"].to_numpy(), totals["n"].to_numpy()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n = shared.value
        aligner = _aligner(tokenizer_a, tokenizer_b)
        counts = np.zeros(len(aligner.pairs), np.int64)
        counts[pairs] = n
        id_b = aligner.pairs % len(aligner.bytes_b)
        most = np.zeros(len(aligner.bytes_b), np.int64)
        np.maximum.at(most, id_b, counts)
        best = counts == most[id_b]
        for batch in batches:
            found = [np.frombuffer(x, np.uint32) for x in batch.column(batch.num_columns - 1).to_pylist()]
            columns = [[len(x) for x in found], [len(x) for x in found], [int(best[x].sum()) for x in found],
                       [int(counts[x].sum()) for x in found]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *[pa.array(c, pa.int64()) for c in columns], *batch.columns[3:-1]], result.names)

    result = T.StructType([key])
    for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"):
        result = result.add(name, "long")
    result = T.StructType([*result, *[T.StructField(c, T.StringType()) for c in ("groups_sha256", *texts)]])
    return aligned.mapInArrow(compare, result)
