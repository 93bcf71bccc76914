"""Firewall log jobs: token counts, vocabulary, term statistics, TF-IDF, anomaly scores,
k-means clusters, connection graphs, keyword counts, grep and a skewed aggregation.

A line delivered twice repeats its ``log_id``; each distinct ``log_id`` is one document.
Tokenizing happens once per job into the long form ``(log_id, term, tf)``; everything
after that is joins and aggregates, with no collected vocabulary or dense vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from sparkloom.functions.network import dot_edge_line, endpoints
from sparkloom.functions.tokens import log_terms, log_tokens
from sparkloom.operators.relational import hash_uniform, weighted_choice
from sparkloom.sources.files import stage
from sparkloom.sources.tables import one_per_key


def log_lines(raw: DataFrame) -> DataFrame:
    """One row per distinct ``log_id``."""
    return one_per_key(raw, "log_id")


def tokens(lines: DataFrame) -> DataFrame:
    """``(log_id, token)``: every log token of every line."""
    return lines.select("log_id", F.explode(log_tokens("line")).alias("token"))


def distinct_token_count(lines: DataFrame) -> DataFrame:
    """Exact number of distinct tokens (the empty token counts as one value)."""
    return tokens(lines).agg(F.count_distinct("token").cast("bigint").alias("n"))


def approx_distinct_token_count(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct tokens; ``rsd`` is the relative standard
    error, so the default stays well inside a 5% bound. Each task keeps a fixed-size sketch,
    whatever the data size."""
    return tokens(lines).agg(
        F.approx_count_distinct("token", rsd=rsd).cast("bigint").alias("n_approx"))


def keyword_token_counts(token_counts: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Per keyword, the number of token occurrences containing it; one pass over the
    materialised distinct tokens ``(token, n)`` serves every keyword."""
    aggs = [F.coalesce(F.sum(F.when(F.col("token").contains(k), F.col("n"))), F.lit(0)).cast("bigint").alias(f"k{i}")
            for i, k in enumerate(keywords)]
    pairs = ", ".join(f"'{k.replace(chr(39), chr(92) + chr(39))}', k{i}"
                      for i, k in enumerate(keywords))
    return token_counts.agg(*aggs).select(
        F.expr(f"stack({len(keywords)}, {pairs}) AS (keyword, n)"))


def term_counts(lines: DataFrame) -> DataFrame:
    """``(log_id, term, tf)``: how often each term occurs in each line.

    A line's sorted terms are counted within its row, so no task groups the terms of many lines.
    """
    terms = lines.select("log_id", F.sort_array(log_terms("line")).alias("terms")).where(F.size("terms") > 0)
    firsts = F.filter(F.sequence(F.lit(0), F.size("terms") - 1),
                      lambda i: (i == 0) | (F.get("terms", i) != F.get("terms", i - 1)))
    counted = F.transform("firsts", lambda at, i: F.struct(
        F.get("terms", at).alias("term"), (F.coalesce(F.get("firsts", i + 1), F.size("terms")) - at).cast("bigint").alias("tf")))
    return terms.withColumn("firsts", firsts).select("log_id", F.inline(counted))


def vocabulary(tf: DataFrame) -> DataFrame:
    return tf.select("term").distinct()


def document_frequency(tf: DataFrame) -> DataFrame:
    """``(term, df)``: lines containing each term (rows of ``tf`` are unique per line/term)."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def document_count(lines: DataFrame) -> int:
    """N: distinct lines, including lines without any term (reads only ``log_id``)."""
    return int(lines.select("log_id").agg(F.count(F.lit(1)).alias("n")).first()["n"])


def persisted_term_counts(lines: DataFrame) -> DataFrame:
    """:func:`term_counts` kept in memory and on disk for jobs that read it several times;
    the long form is far smaller than the text it comes from. Lost blocks are recomputed."""
    from pyspark import StorageLevel
    return term_counts(lines).persist(StorageLevel.MEMORY_AND_DISK)


def with_document_frequency(tf: DataFrame, n_docs: int) -> DataFrame:
    """``tf`` with the number ``df`` of lines that hold the term.

    Terms of more than one line in a thousand are few, so their numbers go to every task, and
    no task has to take all lines that hold such a term.
    """
    dfs = document_frequency(tf)
    frequent = F.broadcast(dfs.where(F.col("df") * 1000 > n_docs))
    rare = tf.join(frequent.select("term"), "term", "left_anti").join(dfs.where(F.col("df") * 1000 <= n_docs), "term")
    return tf.join(frequent, "term").unionByName(rare)


def tfidf_exact(tf: DataFrame, n_docs: int) -> DataFrame:
    """``tf * ln(N / df)``: unsmoothed, unnormalised; a term in every line weighs 0."""
    return with_document_frequency(tf, n_docs).select(
        "log_id", "term",
        (F.col("tf") * F.log(F.lit(float(n_docs)) / F.col("df"))).alias("weight"))


def tfidf_smoothed(tf: DataFrame, n_docs: int, min_df: int = 0) -> DataFrame:
    """``tf * ln((N + 1) / (df + 1))``, and 0 for terms in fewer than ``min_df`` lines."""
    weight = F.col("tf") * F.log(F.lit(float(n_docs + 1)) / (F.col("df") + 1))
    return with_document_frequency(tf, n_docs).select(
        "log_id", "term",
        F.when(F.col("df") < min_df, F.lit(0.0)).otherwise(weight).alias("weight"))


def term_profiles(raw: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Lines and weighted terms by profile: the sorted alphabetic terms that a line holds.

    Machines write most lines from few templates, so far fewer profiles than lines need to be
    compared. Returns ``(log_id, profile)`` for each distinct ``log_id``, and ``(profile, n, term,
    weight)`` with the number of lines that have the profile and the weights of :func:`tfidf_exact`.
    A profile without terms has one row with a null term. The log is read once.
    """
    split = raw.select("log_id", F.sort_array(log_terms("line")).alias("terms"))
    read = stage(split.select("log_id", F.md5(F.array_join("terms", " ")).alias("profile"), "terms"), f"{folder}/terms")
    lines = stage(read.select("log_id", "profile").distinct(), f"{folder}/lines")
    sizes = lines.groupBy("profile").agg(F.count(F.lit(1)).alias("n"))
    counted = (read.groupBy("profile").agg(F.first("terms").alias("terms")).join(sizes, "profile")
               .select("profile", "n", F.explode_outer("terms").alias("term"))
               .groupBy("profile", "n", "term").agg(F.count("term").alias("tf")))
    counted = stage(counted, f"{folder}/counts")
    dfs = counted.where("term is not null").groupBy("term").agg(F.sum("n").alias("df"))
    weight = F.coalesce(F.col("tf") * F.log(F.lit(float(max(lines.count(), 1))) / F.col("df")), F.lit(0.0))
    return lines, counted.join(dfs, "term", "left").select("profile", "n", "term", weight.alias("weight"))


def anomaly_scores(weights: DataFrame) -> DataFrame:
    """``(profile, score)``: log density of each profile's standardised TF-IDF vector under
    independent per-term normal models of all lines, computed without dense vectors.

    Per term: ``mu = S1/N`` and ``var = (S2 - S1*mu)/(N-1)`` from the sums over the lines
    that hold it (absent terms are 0). Over the V terms with positive variance,
    ``score = -(V ln 2pi + C + D)/2`` with ``C = sum mu^2/var`` (a constant) and
    ``D = sum over the profile's own terms of (x^2 - 2 x mu)/var``. A term present in every
    line has weight 0 everywhere, hence zero variance, and is skipped.
    """
    profiles = weights.groupBy("profile").agg(F.first("n").alias("n"))
    n = float(profiles.agg(F.sum("n")).first()[0] or 0)
    if n < 2:
        return profiles.select("profile", F.lit(0.0).alias("score"))
    x = F.col("weight")
    stats = (weights.where("term is not null").groupBy("term")
             .agg(F.sum(x * F.col("n")).alias("s1"), F.sum(x * x * F.col("n")).alias("s2"))
             .withColumn("mu", F.col("s1") / n)
             .withColumn("var", (F.col("s2") - F.col("s1") * F.col("mu")) / (n - 1))
             .where(F.col("var") > 0))
    v, c = stats.agg(F.count(F.lit(1)), F.sum(F.col("mu") ** 2 / F.col("var"))).first()
    d = weights.join(stats, "term", "left").groupBy("profile").agg(
        F.sum((x * x - 2 * x * F.col("mu")) / F.col("var")).alias("d"))
    base = v * math.log(2 * math.pi) + (c or 0.0)
    return d.select("profile", (-(F.lit(base) + F.coalesce("d", F.lit(0.0))) / 2).alias("score"))


def least_likely(scores: DataFrame, threshold: float | None = -745.13,
                 k: int | None = None) -> DataFrame:
    """Lines scoring below ``threshold``, or the ``k`` lowest (ties by smaller log_id)."""
    if k is not None:
        return scores.orderBy(F.col("score").asc(), F.col("log_id").asc()).limit(k)
    return scores.where(F.col("score") < threshold)


def edge_counts(lines: DataFrame, key: str | None = None) -> DataFrame:
    """Connection count per (src, dst); the (NULL, NULL) pair holds lines lacking a field.

    Rows that repeat ``key`` are one line; without it every row counts. Only keys and addresses
    are shuffled to drop repeated lines; hot sources and DNS destinations are then combined
    map-side by the partial aggregate.
    """
    src, dst = endpoints("line")
    ends = [src.alias("src"), dst.alias("dst")]
    rows = lines.select(key, *ends).distinct() if key else lines.select(*ends)
    return rows.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def edges_to_dot(edges: DataFrame) -> DataFrame:
    """Graph-description lines ``ipA -> ipB [ label = "n" ] ;``."""
    return edges.select(dot_edge_line("src", "dst", "n").alias("line"))


def grep(lines: DataFrame, needle: str = "error") -> DataFrame:
    """Lines containing ``needle`` as a case-sensitive substring."""
    return lines.where(F.col("line").contains(needle))


def assign_weighted_keys(df: DataFrame, weights: Mapping[str, float], row_key: str,
                         seed: int = 11, key_col: str = "key") -> DataFrame:
    """Give every row one key drawn independently with probability weight / total;
    uniform draws on [0, 1), hashed from ``row_key``, map to keys by half-open cumulative
    intervals."""
    return df.withColumn(key_col, weighted_choice(weights, hash_uniform(row_key, seed=seed)))


def sum_squared_lengths(keyed: DataFrame, key_col: str = "key",
                        text_col: str = "line") -> DataFrame:
    """Rows and the sum of squared text lengths per key. However skewed the keys, each task
    sends one partial row per key to the shuffle."""
    return keyed.groupBy(key_col).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.length(text_col).cast("double") ** 2).alias("total"))


def _each(expression: str, width: int) -> Column:
    """An array of one SQL expression for each ``{i}`` below ``width``."""
    return F.expr(f"array({', '.join(expression.format(i=i) for i in range(width))})")


def _doubles(values: Iterable[float]) -> Column:
    """A constant array. Spark keeps it out of generated code, which thus serves every pass."""
    return F.expr(f"array({', '.join(f'{float(v)!r}D' for v in values)})")


def cluster_profiles(weights: DataFrame, folder: str, k: int = 3, max_iter: int = 30,
                     seed: int = 1, starts: int = 8, tol: float = 1e-4) -> tuple[DataFrame, float]:
    """K-means over all lines' TF-IDF vectors, given the weighted terms of their profiles.

    Centres are rows of (term, coordinates) that join the weights by term, so neither the
    vocabulary nor a centre has to fit in one machine; the driver sees only norms and sizes.
    Several starts, each from ``k`` lines drawn by their squared distance from those drawn before, share every
    pass over the data, and the one of the least cost wins. Passes end when no cost falls by more than ``tol`` of it.
    Returns ``(profile, cluster, sqdist)`` for the last centres, and the cost.
    """
    x = F.col("weight")
    weights = stage(weights, f"{folder}/weights")
    profiles = stage(weights.groupBy("profile").agg(F.first("n").alias("n"), F.sum(x * x).alias("xx")), f"{folder}/profiles")

    def assign(centres: DataFrame, name: str, width: int) -> tuple[DataFrame, list[float], list[int]]:
        """Each profile's nearest centre in every start (``near``), each start's cost and each cluster's lines."""
        norms = Observation()
        centres = stage(centres.observe(norms, *[F.expr(f"sum(c[{i}] * c[{i}]) AS n{i}") for i in range(width * starts)]),
                        f"{folder}/centres-{name}")
        dots = weights.join(centres, "term").groupBy("profile").agg(
            _each("sum(weight * c[{i}])", width * starts).alias("xc"))

        squares = F.zip_with(F.coalesce("xc", F.array_repeat(F.lit(0.0), width * starts)), _doubles(norms.get[f"n{i}"] or 0.0 for i in range(width * starts)),
                             lambda dot, norm: F.greatest(F.lit(0.0), F.col("xx") - 2 * dot + norm))
        marked = F.transform(squares, lambda d, i: F.struct(d.alias("sqdist"), i.alias("cluster")))
        near = F.transform(F.sequence(F.lit(0), F.lit(starts - 1)), lambda s: F.array_min(F.slice("marked", s * width + 1, width)))
        sums = Observation()
        placed = profiles.join(dots, "profile", "left").withColumn("marked", marked).select("profile", "n", near.alias("near")).observe(
            sums, *[F.expr(f"sum(n * near[{s}].sqdist) AS cost{s}") for s in range(starts)],
            *[F.expr(f"sum(if(near[{i // width}].cluster = {i}, n, NULL)) AS s{i}") for i in range(width * starts)])
        placed = stage(placed, f"{folder}/assigned-{name}")
        return (placed, [sums.get[f"cost{s}"] or 0.0 for s in range(starts)],
                [sums.get[f"s{i}"] or 1 for i in range(width * starts)])

    def draw(s: int, distance: Column | float) -> Column:
        """Smallest for a line drawn with a chance in proportion to its squared distance."""
        return F.min_by("profile", -F.log(1 - hash_uniform("profile", seed=seed * starts + s)) / (F.col("n") * (distance + 1e-9)))

    chosen = [[p] for p in profiles.agg(*[draw(s, F.lit(1.0)).alias(f"p{s}") for s in range(starts)]).first()]
    if chosen[0][0] is None:
        return profiles.select("profile", F.lit(0).alias("cluster"), F.lit(0.0).alias("sqdist")), 0.0
    for i in range(1, k + 1):
        marks = [p for start in chosen for p in start]
        first = weights.where(F.col("profile").isin(marks)).groupBy("term").agg(
            F.expr(f"""array({", ".join(f"coalesce(sum(if(profile = '{p}', weight, NULL)), 0D)" for p in marks)}) AS c"""))
        placed, costs, sizes = assign(first, f"start-{i}", i)
        if i < k:
            drawn = placed.agg(*[draw(s, F.col("near")[s]["sqdist"]).alias(f"p{s}") for s in range(starts)]).first()
            chosen = [[*start, p] for start, p in zip(chosen, drawn, strict=True)]
    for i in range(max_iter):
        means = weights.join(placed.select("profile", "near"), "profile").groupBy("term").agg(
            _each("coalesce(sum(if(near[{i} div %d].cluster = {i}, weight * n, NULL)), 0D)" % k, k * starts).alias("sums")).select("term", F.zip_with("sums", _doubles(sizes), lambda a, b: a / b).alias("c"))
        before = costs
        placed, costs, sizes = assign(means, str(i), k)
        if all(now >= then * (1 - tol) for now, then in zip(costs, before, strict=True)):
            break
    best = costs.index(min(costs))
    near = F.col("near")[best]
    return placed.select("profile", (near["cluster"] - best * k).alias("cluster"), near["sqdist"].alias("sqdist")), costs[best]
