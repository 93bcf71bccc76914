"""Token ids of whole documents, encoded inside Spark tasks with the ``tokenizers`` library.

Web-scale text repeats most of its words, and encoding a word costs far more than looking
it up. When a tokenizer drops white space, a text's ids are those of its words in order, so
each Python worker encodes a word once and keeps its ids across tasks. If the tokenizer allows
it, a word counts as the same in capitals or with punctuation behind it, and one of plain letters
goes straight to the tokenizer's model, as nothing is left to normalise or split. Other tokenizers
get every text whole.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from itertools import chain
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa

from sparkloom.llm.textarrays import WHITESPACE, text_chunks

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Words a worker remembers before it drops the rare ones: some 100 MB.
REMEMBERED_WORDS = 500_000
_encoders: dict[tuple[str, int], Encoder] = {}
_CAPITAL, _MARK, _LETTER_OR_DIGIT = (np.isin(np.arange(256), list(x.encode())) for x in (
    string.ascii_uppercase, string.punctuation, string.ascii_letters + string.digits))


class Remembered(dict):
    """Piece of text to number, from 1 on; a new piece gets the next number and waits to be worked out."""

    def __init__(self) -> None:
        super().__init__()
        self.waiting: list = []
        self.uses = np.zeros(1, np.int64)

    def __missing__(self, piece: bytes | str) -> int:
        number = self[piece] = len(self) + 1
        self.waiting.append(piece)
        return number

    def count(self, numbers: np.ndarray) -> None:
        """Note which pieces were used, once nothing waits."""
        uses = np.bincount(numbers, minlength=len(self) + 1)
        uses[: len(self.uses)] += self.uses
        self.uses = uses

    def drop_rare(self, most: int) -> np.ndarray | None:
        """If there are over ``most`` pieces, keep the half used most, but none used once, and number
        them anew. Returns the old numbers of those kept, or None if nothing changed."""
        if len(self) <= most:
            return None
        uses = self.uses[1:]
        least = max(2, int(np.partition(uses, -most // 2)[-most // 2]) + 1)
        kept = np.flatnonzero(uses >= least) + 1
        pieces = list(self)
        self.clear()
        self.update((pieces[old - 1], new) for new, old in enumerate(kept.tolist(), 1))
        self.uses = np.concatenate(([0], self.uses[kept] // 2))
        return kept


def gathered(values: np.ndarray, starts: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[starts[n] : starts[n + 1]]`` of all numbers n in a row, and where each begins."""
    sizes = starts[numbers + 1] - starts[numbers]
    total = np.concatenate(([0], np.cumsum(sizes)))
    return values[np.repeat(starts[numbers] - total[:-1], sizes) + np.arange(total[-1])], total


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents in lower case, with a space before each punctuation mark that follows a letter or digit.

    Only ASCII changes, and a letter keeps its case before other characters, as an accent that follows may
    merge with it.
    """
    letters = np.flatnonzero(_CAPITAL[data])
    padded = np.append(data, np.uint8(ord(" ")))
    letters = letters[padded[letters + 1] < 128]
    marks = np.flatnonzero(_MARK[data[1:]] & _LETTER_OR_DIGIT[data[:-1]]) + 1
    padded[letters] += 32
    return np.insert(padded[:-1], marks, ord(" ")), offsets + np.searchsorted(marks, offsets)


def load_tokenizer(path: str) -> Tokenizer:
    """A tokenizer of the ``tokenizers`` library that uses one thread, as Spark gives each task one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class Encoder:
    """Encodes documents to ids, each document followed by ``end_id``."""

    def __init__(self, path: str, end_id: int) -> None:
        self.tokenizer, self.end_id = load_tokenizer(path), end_id
        both, one, two = self._ids([" \n a b,\tc ", "a", "b,"])
        self.by_word = both == one + two + self._ids(["c"])[0] and self._ids(["\n \t"]) == [[]]
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.plain = self.by_word and self._takes_plain_words()
        self.model = self.tokenizer.model
        tried = [a + b + c for a in string.ascii_lowercase for b in string.ascii_lowercase for c in ("", "ing")]
        self.direct = self.by_word and self._ids(tried) == [self._model_ids(w) for w in tried]
        self.words = Remembered()
        self.ids = np.array([end_id], np.uint32)
        self.starts = np.array([0, 1], np.int64)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _model_ids(self, word: str) -> list[int]:
        return [t.id for t in self.model.tokenize(word)]

    def _takes_plain_words(self) -> bool:
        """Whether ``plain_words`` leaves the ids as they are, tried with every letter, digit and mark."""
        if not all(re.search(r"[A-Za-z0-9][!-/:-@\[-`{-~]", t) for t in self.added):
            return False  # Plain text could hold an added token that the text doesn't.
        text = " ".join(f"{x}n{x}{m}{x}{m}{m} {m}{x}" for x in string.ascii_letters + string.digits for m in string.punctuation)
        plain, _ = plain_words(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))
        whole, apart = self._ids([text, plain.tobytes().decode()])
        return whole == apart

    def _learn(self) -> None:
        """Encode the waiting words and append their ids."""
        waiting, self.words.waiting = self.words.waiting, []
        direct = [self.direct and w.isalpha() and w.islower() for w in waiting]
        others = iter(self._ids([w.decode("utf-8", "replace") for w, d in zip(waiting, direct, strict=True) if not d]))
        found = [self._model_ids(w.decode()) if d else next(others) for w, d in zip(waiting, direct, strict=True)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))
        self.ids = np.concatenate((self.ids, flat))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(lengths)))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of consecutive documents given as bytes, and id offsets by document."""
        if self.plain and not any(t.encode() in data.tobytes() for t in self.added):
            data, offsets = plain_words(data, offsets)
        texts = [data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        if not self.by_word:
            found = [ids + [self.end_id] for ids in self._ids([t.decode("utf-8", "replace") for t in texts])]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            return np.concatenate([np.array(x, np.uint32) for x in found]), np.concatenate(([0], np.cumsum(sizes)))
        kept = self.words.drop_rare(REMEMBERED_WORDS)
        if kept is not None:
            self.ids, self.starts = gathered(self.ids, self.starts, np.concatenate(([0], kept)))
        numbers: list[int] = []
        ends = []
        for text in texts:
            numbers.extend(map(self.words.__getitem__, text.split()))
            numbers.append(0)
            ends.append(len(numbers))
        if self.words.waiting:
            self._learn()
        number = np.array(numbers, np.int64)
        self.words.count(number)
        ids, total = gathered(self.ids, self.starts, number)
        return ids, total[np.concatenate(([0], ends))]


def encoder(path: str, end_id: int) -> Encoder:
    """This worker's encoder for a tokenizer file, with the words that it remembers."""
    if (path, end_id) not in _encoders:
        _encoders[path, end_id] = Encoder(path, end_id)
    return _encoders[path, end_id]


def encoded_chunks(texts: pa.Array, path: str, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, ids, id offsets) for bounded runs of documents; null text counts as empty."""
    for first, _, data, offsets in text_chunks(texts):
        yield first, *encoder(path, end_id).encode(data, offsets)
