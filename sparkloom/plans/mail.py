"""Mail jobs over ``mail_messages``."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.operators import mail as ops
from sparkloom.session import work_dir
from sparkloom.sources.files import (
    read_sequence_file, write_delimited, write_sequence_file,
)
from sparkloom.sources.tables import read_table


def _mail(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "mail_messages")


def word_count(spark: SparkSession, base: str) -> DataFrame:
    return ops.word_count(_mail(spark, base))


def line_frequency(spark: SparkSession, base: str) -> DataFrame:
    return ops.line_frequency(_mail(spark, base))


def frequent_words(spark: SparkSession, base: str, above: int = 20) -> DataFrame:
    return ops.frequent_words(_mail(spark, base), above)


def _class_table(spark: SparkSession, base: str, above: int, job: str) -> DataFrame:
    """Count ham and spam as two tagged sources, keep each as a word/count sequence file,
    then join the two on word."""
    mail = _mail(spark, base)
    folder = work_dir(spark, job)
    sources = {}
    for label in ("ham", "spam"):
        path = f"{folder}/{label}_counts"
        write_sequence_file(ops.class_word_counts(mail, label, above), "word", "n", path)
        sources[label] = read_sequence_file(spark, path, "word", "n") \
            .select("word", F.col("n").cast("bigint").alias("n"))
    return ops.class_word_table(sources["ham"], sources["spam"])


def class_word_table(spark: SparkSession, base: str, above: int = 20) -> DataFrame:
    """Words frequent in both classes; written as ``word,ham_n,spam_n`` lines."""
    table = _class_table(spark, base, above, "class_word_table")
    out = work_dir(spark, "class_word_table") + "/table"
    write_delimited(table, out)
    return table


def class_token_totals(spark: SparkSession, base: str, above: int = 20) -> DataFrame:
    return ops.class_token_totals(_class_table(spark, base, above, "class_token_totals"))


def class_word_ppm(spark: SparkSession, base: str, above: int = 20) -> DataFrame:
    return ops.class_word_ppm(_class_table(spark, base, above, "class_word_ppm"))


def class_word_likelihood(spark: SparkSession, base: str, above: int = 500) -> DataFrame:
    """Per-class word likelihoods; written as ``word,p_ham,p_spam`` lines in one file."""
    result = ops.class_word_likelihood(_mail(spark, base), above)
    write_delimited(result, work_dir(spark, "class_word_likelihood") + "/likelihood",
                    single_file=True)
    return result


def mail_hashed_tf(spark: SparkSession, base: str, width: int = 10000) -> DataFrame:
    return ops.hashed_term_counts(_mail(spark, base), width)


def token_matches(spark: SparkSession, base: str, word: str = "free",
                  pattern: str | None = None) -> DataFrame:
    return ops.token_matches(_mail(spark, base), word, pattern)


def line_keyword_counts(spark: SparkSession, base: str,
                        keywords: tuple[str, ...] = ("a", "b")) -> DataFrame:
    return ops.keyword_line_counts(_mail(spark, base), keywords)


_WORDS = """words AS (
  SELECT folder, w AS word
  FROM (SELECT folder, unnest(regexp_extract_all(lower(body), '[a-z0-9_]+')) AS w FROM mail_messages)
  WHERE length(w) <= 20)"""

WORD_COUNT_SQL = """
SELECT w AS word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(regexp_extract_all(body, '[^ \\t\\n\\r\\f]+')) AS w FROM mail_messages)
GROUP BY w
"""

LINE_FREQUENCY_SQL = """
SELECT body AS line, CAST(count(*) AS BIGINT) AS n FROM mail_messages GROUP BY body
"""

FREQUENT_WORDS_SQL = f"""
WITH {_WORDS}
SELECT word, CAST(count(*) AS BIGINT) AS n FROM words GROUP BY word HAVING count(*) > 20
"""

CLASS_WORD_TABLE_SQL = f"""
WITH {_WORDS},
c AS (SELECT word, count_if(folder = 'ham') AS h, count_if(folder = 'spam') AS s FROM words GROUP BY word)
SELECT word, CAST(h AS BIGINT) AS ham_n, CAST(s AS BIGINT) AS spam_n FROM c WHERE h > 20 AND s > 20
"""

CLASS_TOKEN_TOTALS_SQL = f"""
WITH t AS ({CLASS_WORD_TABLE_SQL})
SELECT 'ham' AS class, CAST(coalesce(sum(ham_n), 0) AS BIGINT) AS total FROM t
UNION ALL
SELECT 'spam', CAST(coalesce(sum(spam_n), 0) AS BIGINT) FROM t
"""

CLASS_WORD_PPM_SQL = f"""
WITH t AS ({CLASS_WORD_TABLE_SQL}),
tot AS (SELECT sum(ham_n) AS h, sum(spam_n) AS s FROM t)
SELECT word, CAST((ham_n * 1000000) // h AS BIGINT) AS ham_ppm,
       CAST((spam_n * 1000000) // s AS BIGINT) AS spam_ppm
FROM t, tot
"""

CLASS_WORD_LIKELIHOOD_SQL = """
WITH w AS (
  SELECT folder, x AS word
  FROM (SELECT folder, unnest(regexp_extract_all(lower(body), '[a-z]+')) AS x FROM mail_messages)
  WHERE length(x) <= 20 AND x NOT IN ('a', 'the')),
c AS (SELECT word, count_if(folder = 'ham') AS h, count_if(folder = 'spam') AS s FROM w GROUP BY word),
k AS (SELECT * FROM c WHERE h > 500 OR s > 500),
tot AS (SELECT sum(h) AS th, sum(s) AS ts FROM k)
SELECT word, CAST(h AS DOUBLE) / nullif(th, 0) AS p_ham, CAST(s AS DOUBLE) / nullif(ts, 0) AS p_spam
FROM k, tot
"""

_SPACE_TOKENS = """toks AS (
  SELECT msg_id, body,
    CASE WHEN body = '' THEN [''] 
         WHEN regexp_replace(body, ' +$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(body, ' +$', ''), ' ') END AS t
  FROM mail_messages)"""

TOKEN_MATCHES_SQL = f"""
WITH {_SPACE_TOKENS},
e AS (SELECT msg_id, unnest(t) AS token, unnest(range(len(t))) AS pos FROM toks)
SELECT msg_id, CAST(pos AS INTEGER) AS pos, token FROM e WHERE token = 'free'
"""

LINE_KEYWORD_COUNTS_SQL = """
SELECT 'a' AS keyword, CAST(count_if(contains(body, 'a')) AS BIGINT) AS n FROM mail_messages
UNION ALL
SELECT 'b', CAST(count_if(contains(body, 'b')) AS BIGINT) FROM mail_messages
"""


def spam_classifier(spark: SparkSession, base: str, width: int = 10000,
                    model_path: str | None = None) -> DataFrame:
    """Train on labelled mail (spam and ham unioned with labels 1 and 0), keep the fitted
    pipeline at ``model_path`` for scoring new mail, and predict every message."""
    mail = _mail(spark, base)
    train = ops.labelled_union(mail.where(F.col("folder") == "spam"),
                               mail.where(F.col("folder") == "ham"))
    path = model_path or work_dir(spark, "spam_classifier") + "/model"
    ops.spam_pipeline(width).fit(train).write().overwrite().save(path)
    return PipelineModel.load(path).transform(train).select("msg_id", "label", "prediction")


def load_mail_files(spark: SparkSession, path: str) -> DataFrame:
    """One labelled row per message of the ``ham-*.txt`` and ``spam-*.txt`` files at ``path``."""
    lines = spark.read.option("lineSep", "\n").text(path, pathGlobFilter="{ham,spam}-*.txt")
    return ops.parse_mail_lines(lines.select(F.col("_metadata.file_name"), F.col("value").alias("line")))


def score_new_mail(spark: SparkSession, base: str, cutoff: str = "2026-01-01 00:00:00Z",
                   model_path: str | None = None) -> DataFrame:
    """Train a spam model on mail received before ``cutoff``, keep it at ``model_path``, and
    score all other mail with the kept model."""
    mail = _mail(spark, base)
    model_path = model_path or work_dir(spark, "score_new_mail") + "/model"
    earlier = F.coalesce(F.col("received_at") < F.lit(cutoff).cast("timestamp"), F.lit(False))
    ops.train_spam_model(mail.where(earlier), model_path)
    return ops.score_mail(mail.where(~earlier), model_path)
