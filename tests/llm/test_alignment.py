"""Token alignment against whole-text encoding and a plain walk over the byte offsets."""

import os
from collections import Counter

import numpy as np
import pytest

from sparkloom.llm import alignment

# Made up for the test: odd spacing, a special token's name, a sentencepiece space mark and control characters.
TEXTS = ["Hello, world! It's 2024.", None, "", " ", "  two  spaces \n\n new\tline ", "<|endoftext|> in <s> text </s>",
         "has ▁ in it", "naïve CAFÉ ΣΑΣ 漢字 \U0001f600\U0001f600", "a\x00b \x1c c\xa0d 　e", "x", "Hello, world! It's 2024.",
         "word " * 3000 + "end", "supercalifragilistic" * 400, "'s 't . , !? ... --"]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def expected(paths, texts):
    """Groups and links of each text by walking over both tokenizations of the whole text."""
    aligner = alignment.Aligner(*paths)
    out = []
    for text in texts:
        a = aligner.a.encode(" " + (text or ""), add_special_tokens=False).ids
        b = aligner.b.encode(text or "")
        whole = (" " + (text or "")).encode()
        if not text or b"".join(aligner.bytes_a[i] for i in a) != whole or b"".join(aligner.bytes_b[i] for i in b) != whole:
            out.append((0, 0, [], []))
            continue
        ends = [np.cumsum([len(known[i]) for i in ids]).tolist() for ids, known in ((a, aligner.bytes_a), (b, aligner.bytes_b))]
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            x, y = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(f"{','.join(map(str, a[i:x]))}|{','.join(map(str, b[j:y]))}")
            links.append((a[x - 1], b[y - 1]))
            i, j = x, y
        out.append((len(a), len(b), groups, links))
    return out


def test_alignment_of_whole_texts(spark, paths):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "no key", 1), (0, "same key", 1)]
    found = alignment.align_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_a int").repartition(3), *paths, keep_groups=True).collect()
    whole = expected(paths, [r[1] for r in rows])
    counts = Counter(link for _, _, _, links in whole for link in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    want = sorted((str(r[0]), a, b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links),
                   sum(counts[x] for x in links), ";".join(groups)) for r, (a, b, groups, links) in zip(rows, whole, strict=True))
    assert sorted((str(r.doc_id), r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in found) == want
    assert sum(w[3] > 0 for w in want) >= 11


def test_alignment_when_rare_words_are_dropped(paths, monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED_WORDS", 4)
    aligner = alignment.Aligner(*paths)
    for _ in range(3):
        for text, (a, b, groups, _) in zip(TEXTS, expected(paths, TEXTS), strict=True):
            (found,) = aligner.align([text])
            assert found[:3] == (a, b, ";".join(groups))


def test_new_words_share_encodings(paths):
    aligner = alignment.Aligner(*paths)
    tokenizer, encoded = aligner.a, []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            encoded.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    aligner.a = Recorder()
    text = " ".join(f"word{i}," for i in range(1000))
    ((a, b, groups, _),) = aligner.align([text])
    assert len(encoded) < 20
    assert (a, b, groups.split(";")) == expected(paths, [text])[0][:3]


def test_shared_cuts():
    rng = np.random.default_rng(5)
    for _ in range(300):
        a, b = ({*rng.integers(1, 60, rng.integers(0, 50)).tolist(), 60} for _ in range(2))
        x, y = sorted(a), sorted(b)
        assert [x[i] for i, j in alignment.shared_cuts(x, y) if x[i] == y[j]] == sorted(a & b)


def test_no_documents(spark, paths):
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *paths).count() == 0
