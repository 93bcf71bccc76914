"""Find benchmark items in documents, whole or in part, with built-in functions alone.

A benchmark item is a set of windows of ten words. A window can only occur where all of its
words do, so looking for the rarest one is enough: documents are joined with the windows on
that word alone, its place must leave room for the whole window, and what remains is compared
word by word. The tables of wanted words are written first, so that Spark knows their size and
broadcasts them if they are small, as they are unless a benchmark is very large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkloom.llm.staging import staged

_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: ASCII characters that are neither letters nor digits stand between words.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: str | Column) -> Column:
    """The words of a text in their own case; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN), "")


def lowered(text: str | Column) -> Column:
    """The text with A-Z in lower case; the much faster ``lower`` does that where all is ASCII."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _LETTERS, _LETTERS.lower()))


def folded(text: str | Column) -> Column:
    """Lower case that doesn't depend on what follows: a sigma at a word's end is like any other."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Each distinct window of (item_id, text) with its items; an item of fewer words is one window."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(lowered(F.col("text"))).alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - size + 1, F.lit(1)))
    return (items.where("size(all) > 0 and item is not null")
            .select("item", F.explode(F.transform(starts, lambda i: F.slice("all", i, F.lit(size)))).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items")))


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """How much of each document of (doc_id, text) stands in benchmark items.

    Returns one row per input row: doc_id, n_words, n_hit (words inside any occurrence of a
    window), n_items (items with such windows), items_sha256 (of their sorted ids, joined with
    commas) and contaminated (n_hit > 0). Null texts have no words, and items without words or
    id match nothing.
    """
    loose = docs.select("doc_id", words(folded("text")).alias("all"))
    windows = staged(item_windows(benchmark, size).withColumn("key", F.xxhash64("window")), "windows")
    places = windows.select("key", F.size("window").alias("length"),
                            F.posexplode(F.transform("window", folded)).alias("at", "word"))
    wanted = staged(places.select("word").distinct(), "wanted-words")
    common = loose.select(F.explode("all").alias("word")).join(wanted, "word", "left_semi").groupBy("word").count()
    rarest = (places.join(common, "word").groupBy("key", "length")
              .agg(F.count("*").alias("known"), F.min(F.struct("count", "word", "at")).alias("least"))
              .where("known = length").select("key", "length", "least.word", "least.at"))
    met = (loose.select("doc_id", F.size("all").alias("n"), F.posexplode("all").alias("position", "word"))
           .join(staged(rarest, "rarest-words"), "word").where("position >= at and position - at + length <= n")
           .select("doc_id", "key", (F.col("position") - F.col("at")).alias("start")).join(windows, "key")
           .groupBy("doc_id").agg(F.collect_set(F.struct("start", "window", "items")).alias("met")))
    own = words(lowered(F.col("text")))
    joined = docs.select("doc_id", "text").alias("d").join(met.alias("m"), F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")), "left")
    # The generator keeps the optimizer from splitting the text again for each place compared.
    checked = joined.select("d.doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"), "met",
                            F.explode(F.array(F.when(F.col("met").isNotNull(), own))).alias("own"))
    hits = F.array_sort(F.filter("met", lambda m: F.slice("own", m["start"] + 1, F.size(m["window"])) == m["window"]))
    found = checked.select("doc_id", "n_words", F.coalesce(hits, F.array()).alias("hits"))
    covered = F.aggregate(
        "hits", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, h: F.struct(
            (a["n"] + F.greatest(F.lit(0), h["start"] + F.size(h["window"]) - F.greatest(h["start"], a["end"]))).alias("n"),
            F.greatest(a["end"], h["start"] + F.size(h["window"])).alias("end")), lambda a: a["n"].cast("long"))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda h: h["items"]))))
    return (found.select("doc_id", "n_words", covered.alias("n_hit"), items.alias("items"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")))
