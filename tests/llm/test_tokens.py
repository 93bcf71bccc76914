"""Packing and token files against plain per-document encoding."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sparkloom.llm.packing import pack_documents, pack_patterns
from sparkloom.llm.tokenfile import BLOCK, decode_segments, encode_segment, read_token_files, write_token_files
from sparkloom.llm.tokens import Encoder
from sparkloom.session import work_dir

SCHEMA = "doc_id long, text string, length int, offset int"
ROWS = [(5, "Hello, world! hello again", 1, 1), (2, None, 1, 1), (9, "", 1, 1), (1, "naïve CAFÉ ΣΑΣ\n\t x", 1, 1),
        (7, "word " * 3000 + "end", 1, 1), (5, "Hello, world! hello again", 1, 1), (None, "no key", None, None)]


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def expected(tokenizer, rows=ROWS):
    t = Tokenizer.from_file(tokenizer)
    return [(r[0], np.array([*t.encode(r[1] or "", add_special_tokens=False).ids, 1], "<u4")) for r in rows]


def test_words_are_encoded_once_whatever_stands_around_them():
    made = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1)
    text = b"River, a River. A river , River, a river."
    made.encode(np.frombuffer(text * 2, np.uint8), np.array([0, len(text), 2 * len(text)]))
    assert sorted(made.words) == [b",", b".", b"a", b"river"]


def test_capitals_and_punctuation_make_no_new_words():
    made = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1)
    text = b"RIVER river### River!! rIver,*** river"
    made.encode(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    assert sorted(made.words) == [b"!!", b"###", b",***", b"river"]


def test_plain_words_keep_all_ids(tokenizer):
    # Made-up texts: letters that merge with accents, runs of marks, look-alikes of special tokens.
    texts = ["x J\u030car, T\u0308. H\u0331", " It's, 5. a.b, c., d,. (E), F", ", . A", "A", "", ".", " <|EndOfText|>, <|endoftext|>. ",
             ", b", "\u0130x, I\u0307. \u03a3\u0391\u03a3, A\u03a3. K", " Ab,\u00a0c.\u2003D,\tE.\nF,\x0bG.\x1cH", "1,000. 2.5, 'S. x'S, y'll. ",
             "DON'T!! I'LL'VE a'b 'sabc x''s R2-D2###", "xJ\u030cY\u0301 OK\u2026, \u03a3A \u03a3, A=\u0338b", "x<|ENDOFTEXT|>Y"]
    made = Encoder(tokenizer, 1)
    found = []
    for some in texts, ["A special<|endoftext|>TOKEN, x", "B"], texts:
        data = [t.encode() for t in some]
        ids, offsets = made.encode(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
        found += [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    texts = [*texts, "A special<|endoftext|>TOKEN, x", "B", *texts]
    assert found == [x.tolist() for _, x in expected(tokenizer, [(0, t) for t in texts])]


def test_every_id_is_packed_once(spark, tokenizer):
    rows = pack_documents(spark.createDataFrame(ROWS, SCHEMA), tokenizer, 64, keep_ids=True).collect()
    whole = expected(tokenizer)
    assert sum(r.length for r in rows) == sum(len(ids) for _, ids in whole)
    for key, ids in whole:
        pieces = {r.start: bytes(r.ids) for r in rows if r.doc_id == key}
        assert b"".join(pieces[s] for s in sorted(pieces)) == ids.tobytes()
    assert all(r.ids_crc32 == zlib.crc32(bytes(r.ids)) for r in rows)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64 and sorted(sequences) == list(range(len(sequences)))


def test_patterns_use_every_length_and_waste_little():
    rng = np.random.default_rng(3)
    lengths, counts = np.unique(rng.integers(1, 2049, 50_000), return_counts=True)
    histogram = dict(zip(lengths.tolist(), counts.tolist(), strict=True))
    patterns = pack_patterns(histogram, 2048)
    used = dict.fromkeys(histogram, 0)
    for pattern, count in patterns.items():
        assert sum(pattern) <= 2048
        for length in pattern:
            used[length] += count
    assert used == histogram
    assert sum(patterns.values()) * 2048 < 1.02 * sum(k * v for k, v in histogram.items())


def test_no_documents(spark, tokenizer):
    none = spark.createDataFrame([], SCHEMA)
    assert pack_documents(none, tokenizer).count() == 0
    path = f"{work_dir(spark, 'test')}/none"
    write_token_files(none, path, tokenizer)
    assert read_token_files(spark, path).count() == 0


def test_token_files_round_trip(spark, tokenizer):
    path = f"{work_dir(spark, 'test')}/ids"
    write_token_files(spark.createDataFrame(ROWS, SCHEMA), path, tokenizer)
    rows = read_token_files(spark, path, keep_ids=True).orderBy("start").collect()
    whole = sorted(expected(tokenizer), key=lambda x: -1 if x[0] is None else x[0])
    assert [(r.doc_id, bytes(r.ids), r.ids_crc32) for r in rows] == [(k, x.tobytes(), zlib.crc32(x.tobytes())) for k, x in whole]
    assert [r.start for r in rows] == np.cumsum([0, *(len(x) for _, x in whole)])[:-1].tolist()


@pytest.mark.parametrize("high", [1, 2, 300, 50_000, 2**32])
@pytest.mark.parametrize("n", [0, 1, BLOCK, 3 * BLOCK + 7])
def test_segments_hold_any_ids(high, n):
    ids = np.random.default_rng(n).integers(0, high, n).astype(np.uint32)
    ids[::500] = 2**32 - 1
    made = encode_segment([4, None], np.array([n, 0]), ids, 3, 8) + b"\n"
    (shard, number, keys, sizes, back), (_, _, _, _, again) = decode_segments(made * 2)
    assert (shard, number, keys, sizes.tolist()) == (3, 8, [4, None], [n, 0])
    assert np.array_equal(back, ids) and np.array_equal(again, ids)
