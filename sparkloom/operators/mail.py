"""Mail text jobs: token and body counts, frequent words, per-class word tables and
likelihoods, hashed term counts, token matches and keyword counts.

Messages carry a ``folder`` label (``ham`` or ``spam``) and a one-line ``body``. Tokens are
exploded on the JVM and counted with aggregates that combine map-side, so a word repeated
across the whole corpus never concentrates its occurrences in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkloom.functions.tokens import (
    letter_tokens, space_tokens, whitespace_tokens, word_tokens,
)


def _count_tokens(df: DataFrame, tokens, name: str = "word") -> DataFrame:
    return (df.select(F.explode(tokens).alias(name))
            .groupBy(name).agg(F.count(F.lit(1)).alias("n")))


def word_count(mail: DataFrame) -> DataFrame:
    """Occurrences of each whitespace-separated token, case and punctuation kept."""
    return _count_tokens(mail, whitespace_tokens("body"))


def line_frequency(mail: DataFrame) -> DataFrame:
    """How often each exact body occurs."""
    return mail.groupBy(F.col("body").alias("line")).agg(F.count(F.lit(1)).alias("n"))


def frequent_words(mail: DataFrame, above: int = 20) -> DataFrame:
    """Lower-cased words with more than ``above`` occurrences in total."""
    return _count_tokens(mail, word_tokens("body")).where(F.col("n") > above)


def class_word_counts(mail: DataFrame, folder: str, above: int = 20) -> DataFrame:
    """Frequent words of one class as its own tagged source: ``word, n``."""
    return frequent_words(mail.where(F.col("folder") == folder), above)


def class_word_table(ham_counts: DataFrame, spam_counts: DataFrame) -> DataFrame:
    """Words frequent in both classes with each class count (an inner join on word)."""
    h = ham_counts.select("word", F.col("n").cast("bigint").alias("ham_n"))
    s = spam_counts.select("word", F.col("n").cast("bigint").alias("spam_n"))
    return h.join(s, "word", "inner")


def class_token_totals(table: DataFrame) -> DataFrame:
    """Two rows: the summed ham and spam counts of a class word table."""
    sums = table.agg(F.coalesce(F.sum("ham_n"), F.lit(0)).cast("bigint").alias("ham"),
                     F.coalesce(F.sum("spam_n"), F.lit(0)).cast("bigint").alias("spam"))
    return sums.select(F.expr("stack(2, 'ham', ham, 'spam', spam) AS (class, total)"))


def class_word_ppm(table: DataFrame) -> DataFrame:
    """Occurrences per million class tokens, truncated, on 64-bit integers.

    The two class totals are one aggregate row, read to the driver as two numbers and
    folded into the expression as constants.
    """
    totals = table.agg(F.sum("ham_n").alias("h"), F.sum("spam_n").alias("s")).first()
    ham_total, spam_total = totals["h"], totals["s"]

    def ppm(col, total):
        if not total:
            return F.lit(None).cast("bigint")
        return F.expr(f"({col} * 1000000L) div {total}L")

    return table.select("word", ppm("ham_n", ham_total).alias("ham_ppm"),
                        ppm("spam_n", spam_total).alias("spam_ppm"))


def class_word_likelihood(mail: DataFrame, above: int = 500) -> DataFrame:
    """Per-class likelihood of each letter word frequent in either class, divided by the
    class totals over the kept words; no smoothing or priors."""
    counts = (mail.select("folder", F.explode(letter_tokens("body")).alias("word"))
              .groupBy("word").agg(
                  F.count_if(F.col("folder") == "ham").cast("bigint").alias("ham_n"),
                  F.count_if(F.col("folder") == "spam").cast("bigint").alias("spam_n"))
              .where((F.col("ham_n") > above) | (F.col("spam_n") > above)))
    totals = counts.agg(F.sum("ham_n").alias("h"), F.sum("spam_n").alias("s")).first()

    def p(col, total):
        if not total:
            return F.lit(None).cast("double")
        return (F.col(col) / F.lit(float(total))).cast("double")

    return counts.select("word", p("ham_n", totals["h"]).alias("p_ham"),
                         p("spam_n", totals["s"]).alias("p_spam"))


def hashed_term_counts(mail: DataFrame, width: int = 10000, id_col: str = "msg_id",
                       text_col: str = "body") -> DataFrame:
    """Per message, counts of space tokens hashed into ``width`` buckets.

    The bucket is ``pmod(murmur3(token), width)``, the same hash the ML term-frequency
    transformer uses, so these rows line up with its vectors.
    """
    toks = mail.select(id_col, F.explode(space_tokens(text_col)).alias("token"))
    return (toks.groupBy(id_col, F.pmod(F.hash("token"), F.lit(width)).cast("int")
                         .alias("bucket"))
            .agg(F.count(F.lit(1)).cast("double").alias("tf")))


def token_matches(mail: DataFrame, word: str | None = "free",
                  pattern: str | None = None) -> DataFrame:
    """Every space token equal to ``word`` (or wholly matching ``pattern``) with its position."""
    toks = mail.select("msg_id", F.posexplode(space_tokens("body")).alias("pos", "token"))
    if pattern is not None:
        cond = F.col("token").rlike("^(?:" + pattern + r")\z")
    else:
        cond = F.col("token") == F.lit(word)
    return toks.where(cond).select("msg_id", F.col("pos").cast("int"), "token")


def keyword_line_counts(mail: DataFrame, keywords: Sequence[str] = ("a", "b"),
                        text_col: str = "body") -> DataFrame:
    """Per keyword, the number of texts containing it; one pass over the data."""
    aggs = [F.count_if(F.col(text_col).contains(k)).cast("bigint").alias(f"k{i}")
            for i, k in enumerate(keywords)]
    counts = mail.agg(*aggs)
    pairs = ", ".join(f"{_sql_string(k)}, k{i}" for i, k in enumerate(keywords))
    return counts.select(F.expr(f"stack({len(keywords)}, {pairs}) AS (keyword, n)"))


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


# SQL form of the space tokenizer, used inside a saved pipeline so the model carries its
# own tokenization when it scores new mail.
SPACE_TOKENS_SQL = ("CASE WHEN body = '' THEN array('') "
                    "WHEN regexp_replace(body, '[ ]+\\\\z', '') = '' THEN CAST(array() AS array<string>) "
                    "ELSE split(regexp_replace(body, '[ ]+\\\\z', ''), '[ ]', -1) END")


def labelled_union(spam: DataFrame, ham: DataFrame) -> DataFrame:
    """Bag union of the two sources with label 1 for spam and 0 for ham."""
    return (spam.select("msg_id", "body", F.lit(1.0).alias("label"))
            .unionByName(ham.select("msg_id", "body", F.lit(0.0).alias("label"))))


def spam_pipeline(width: int = 10000, iterations: int = 100):
    """Tokenize on single spaces, hash term counts into ``width`` buckets, then logistic
    regression; the fitted pipeline scores raw ``body`` text."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, SQLTransformer

    tok = SQLTransformer(statement=f"SELECT *, {SPACE_TOKENS_SQL} AS tokens FROM __THIS__")
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=width)
    lr = LogisticRegression(featuresCol="tf", labelCol="label", maxIter=iterations)
    return Pipeline(stages=[tok, tf, lr])


def parse_mail_lines(lines: DataFrame) -> DataFrame:
    """``msg_id, label, body`` from (file_name, line): an id, a tab and the escaped body.

    Files named ``spam-...`` hold spam (label 1), ``ham-...`` ham (0). In bodies ``\\\\`` stands
    for a backslash, ``\\n`` for a line feed and ``\\r`` for a carriage return.
    """
    tab = F.instr("line", "\t")
    between_backslashes = F.split(F.expr("substring(line, instr(line, '\t') + 1)"), r"\\\\")
    plain = F.transform(between_backslashes, lambda x: F.replace(
        F.replace(x, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    kind = F.substring_index("file_name", "-", 1)
    return lines.where(tab > 0).select(
        F.substring_index("line", "\t", 1).cast("bigint").alias("msg_id"),
        F.when(kind == "spam", 1).when(kind == "ham", 0).alias("label"),
        F.array_join(plain, "\\").alias("body"))


def train_spam_model(mail: DataFrame, path: str, width: int = 10000) -> None:
    """Fit the spam pipeline to mail filed as ham or spam and keep it at ``path``."""
    known = mail.withColumn("body", F.coalesce("body", F.lit("")))
    train = labelled_union(known.where("folder = 'spam'"), known.where("folder = 'ham'"))
    spam_pipeline(width).fit(train).write().overwrite().save(path)


def score_mail(mail: DataFrame, path: str) -> DataFrame:
    """``msg_id``, spam ``probability`` and ``prediction`` by the model kept at ``path``."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array

    bodies = mail.select("msg_id", F.coalesce("body", F.lit("")).alias("body"))
    chance = vector_to_array("probability")[1]
    scored = PipelineModel.load(path).transform(bodies).select("msg_id", chance.alias("probability"))
    return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("double"))
