"""Classifiers on held-out texts, and exact search against comparing all codes."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkloom.llm import hamming, language, quality
from sparkloom.llm.sampling import fold
from sparkloom.sources.tables import read_table


@pytest.fixture(scope="module")
def documents(spark, small):
    return read_table(spark, small, "documents")


def test_language_of_held_out_texts(documents):
    model = language.train(documents.where(fold("doc_id", 4) != 2))
    found = language.identify(documents.where(fold("doc_id", 4) == 2), model).select("lang", "lang_pred", "score").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_language_of_long_held_out_texts(spark, documents):
    model = language.train(documents.where(fold("doc_id", 4) != 2))
    held_out = documents.where((fold("doc_id", 4) == 2) & F.col("lang").isNotNull()).select("lang", "text").toPandas()
    joined = {lang: "\n".join(texts) for lang, texts in held_out.groupby("lang")["text"]}
    rows = [(lang, (text * (500_000 // len(text) + 1))[:500_000]) for lang, text in joined.items()]
    found = language.identify(spark.createDataFrame(rows, "lang string, text string"), model).collect()
    assert all(r.lang == r.lang_pred and r.score > 0.9 for r in found)


def test_language_of_long_texts_with_many_sequences(spark):
    # Made-up languages of the same letters, each with its own frequencies.
    rng = np.random.default_rng(2)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz"))
    shares = {lang: rng.dirichlet(np.full(26, 4.0)) for lang in ("aa", "bb", "cc", "dd")}

    def prose(lang, n):
        drawn = rng.choice(letters, n, p=shares[lang])
        drawn[rng.random(n) < 0.17] = " "
        return "".join(drawn)

    labelled = [(prose(lang, int(n)), lang) for n in rng.integers(500, 6000, 60) for lang in shares]
    model = language.fit(pa.array([t for t, _ in labelled]), [lang for _, lang in labelled])
    rows = [(lang, prose(lang, n)) for lang in shares for n in (3000, 50_000, 500_000, 3_000_000)]
    found = language.identify(spark.createDataFrame(rows, "lang string, text string"), model).collect()
    assert all(r.lang == r.lang_pred and r.score > 0.5 for r in found)


def test_odd_texts_have_no_language(spark):
    model = language.fit(pa.array(["the cat and the dog", "der Hund und die Katze"]), ["en", "de"])
    docs = spark.createDataFrame([(1, None, 3, "x"), (None, "", 3, "x"), (3, "12 + 4 !", 3, "x"), (4, "und die", 3, "x")],
                                 "doc_id long, text string, score int, lang_pred string")
    assert [r.lang_pred for r in language.identify(docs, model).orderBy("doc_id").collect()] == ["und", "und", "und", "de"]
    assert language.identify(docs, language.fit(pa.array([], pa.string()), [])).where("lang_pred != 'und'").count() == 0


def test_quality_of_held_out_texts(spark, documents, small):
    labels = read_table(spark, small, "labels").withColumn("label", F.col("quality"))
    model = quality.train(documents, labels.where(fold("doc_id", 5) != 0))
    held_out = documents.join(labels, "doc_id").where(fold("doc_id", 5) == 0)
    found = quality.score(held_out, model).join(held_out.select("doc_id", "label"), "doc_id").collect()
    assert np.mean([r.predicted == r.label for r in found]) > 0.9
    odd = spark.createDataFrame([(None, None), (1, ""), (1, " \n")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality.score(odd, model).collect())


def test_search_matches_comparing_all_codes(spark):
    rng = np.random.default_rng(4)
    codes = rng.integers(-(2**63), 2**63 - 1, 700)
    codes[100:300] = codes[0] ^ (1 << rng.integers(0, 62, 200)) * (rng.random(200) < 0.7)
    rows = [(int(i), int(c)) for i, c in enumerate(codes)]
    index = spark.createDataFrame([*rows, (None, 5), (9999, None), rows[3]], "id long, code long")
    found = hamming.hamming_top_k(index, index.where("id % 50 = 0"), 7, block=200, query_block=5).collect()
    for q in range(0, 700, 50):
        expected = sorted((int(c ^ codes[q]).bit_count() if c ^ codes[q] >= 0 else 64 - int(~(c ^ codes[q])).bit_count(), i)
                          for i, c in rows if i != q)[:7]
        assert sorted((r["rank"], r.distance, r.neighbour_id) for r in found if r.query_id == q) == [
            (n + 1, *e) for n, e in enumerate(expected)]
    assert hamming.hamming_top_k(index.limit(0), index, 3).count() == 0


def test_sign_codes(spark):
    row = spark.sql("select array(1.0, -1.0, null, 0.5) a, cast(null as array<double>) b, array(1.0) c").select(
        *[hamming.sign_code(c) for c in "abc"]).first()
    assert tuple(row) == (9, None, 1)
