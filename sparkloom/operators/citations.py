"""Citation graph jobs: in/out lists, degree counts and histogram, keyed joins with their
row accounting, attribute maxima, sampling, external-program pipes and PageRank.

Each row of the edge table is one edge ``citing -> cited``; repeated rows are parallel
edges and all count. In-degree is heavily skewed (a few old patents are cited everywhere),
so every per-node count is a plain aggregate that Spark combines map-side before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkloom.operators.graphs import connected_components
from sparkloom.operators.relational import hash_uniform

from sparkloom.functions.parsing import DIGITS_PATTERN


def cited_by_list(edges: DataFrame) -> DataFrame:
    """Per cited node: its citing nodes joined by commas in ascending order, and how many.

    The list of a node is part of its single output row, so a hub's row holds all of its
    in-edges by definition; partial lists are still merged map-side first.
    """
    return edges.groupBy("cited").agg(
        F.array_join(F.array_sort(F.collect_list("citing")), ",").alias("citing_csv"),
        F.count(F.lit(1)).alias("n_citing"))


def adjacency_list(edges: DataFrame) -> DataFrame:
    """Per citing node: its cited nodes in ascending order (parallel edges kept) and out-degree."""
    return edges.groupBy("citing").agg(
        F.array_sort(F.collect_list("cited")).alias("cited_list"),
        F.count(F.lit(1)).alias("out_degree"))


def citation_count(edges: DataFrame) -> DataFrame:
    """In-degree of every cited node."""
    return edges.groupBy("cited").agg(F.count(F.lit(1)).alias("n"))


def citation_histogram(edges: DataFrame) -> DataFrame:
    """Number of cited nodes per in-degree."""
    return citation_count(edges).groupBy("n").agg(F.count(F.lit(1)).alias("nodes"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column."""
    return df.select(column).distinct()


def percent_sample(df: DataFrame, row_key: str, percent: float = 10.0, seed: int = 7) -> DataFrame:
    """Independent Bernoulli sample: each row, repeats included, kept with probability
    ``percent / 100``. The draw is hashed from ``row_key``, which is dropped."""
    return df.where(hash_uniform(row_key, seed=seed) < percent / 100.0).drop(row_key)


def max_plain_number(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Largest value of a text column among values made only of ASCII digits, or 0."""
    c = F.col(column)
    value = F.when(c.rlike(DIGITS_PATTERN), c.try_cast("bigint"))
    return df.agg(F.coalesce(F.max(value), F.lit(0).cast("bigint")).alias(alias))


def keyed_join(left: DataFrame, left_key: str, right: DataFrame, right_key: str,
               right_columns: list[str]) -> DataFrame:
    """Inner join of two keyed sources: every pair of rows sharing a key gives one row.

    No cap applies to large keys. The right side is broadcast when a count proves it small;
    otherwise a shuffle join runs and adaptive execution splits skewed keys.
    """
    dim = right.select(F.col(right_key).alias("__key"), *right_columns)
    return left.join(dim, left[left_key] == dim["__key"], "inner").drop("__key")


def join_audit(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Row accounting for an inner keyed join, in one row: total rows read, NULL keys,
    rows whose key is in one source only, keys in both, the largest key's output and the
    output size. Counts per key are aggregated before the keys are matched."""
    lc = left.groupBy(F.col(left_key).alias("k")).agg(F.count(F.lit(1)).alias("nl"))
    rc = right.groupBy(F.col(right_key).alias("k")).agg(F.count(F.lit(1)).alias("nr"))
    both = lc.join(rc, "k", "full")
    nl = F.coalesce("nl", F.lit(0))
    nr = F.coalesce("nr", F.lit(0))
    matched = F.col("nl").isNotNull() & F.col("nr").isNotNull()
    product = F.when(matched, F.col("nl") * F.col("nr"))
    return both.agg(
        F.sum(nl + nr).cast("bigint").alias("total"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), nl + nr)), F.lit(0)).cast("bigint")
         .alias("null_keys"),
        F.coalesce(F.sum(F.when(F.col("k").isNotNull() & ~matched, nl + nr)), F.lit(0))
         .cast("bigint").alias("discarded"),
        F.count_if(matched & F.col("k").isNotNull()).cast("bigint").alias("groups"),
        F.coalesce(F.max(F.when(F.col("k").isNotNull(), product)), F.lit(0)).cast("bigint")
         .alias("largest_group"),
        F.coalesce(F.sum(F.when(F.col("k").isNotNull(), product)), F.lit(0)).cast("bigint")
         .alias("output_rows"),
    )


def pipe_through(lines: DataFrame, column: str, mapper: str, reducer: str | None = None,
                 partitions: int | None = None) -> DataFrame:
    """Run text lines through an external mapper program and, optionally, a reducer.

    Between the two, mapper output is hash-partitioned on its key (the text before the
    first tab) and sorted within each partition, so the reducer sees every key's lines
    together and in key order. The JVM feeds the programs; NULL is an empty line.
    """
    spark = lines.sparkSession

    def through(rows: DataFrame, program: str) -> DataFrame:
        command = program.replace("\\", "\\\\").replace("'", "\\'")
        # With a field mark that text lines don't hold, lines with tabs stay whole.
        marks = "ROW FORMAT DELIMITED FIELDS TERMINATED BY '\\001'"
        return spark.sql(f"SELECT TRANSFORM (line) {marks} USING '{command}' AS (line STRING) {marks} FROM {{rows}}", rows=rows)

    out = through(lines.select(F.coalesce(column, F.lit("")).alias("line")), mapper)
    if reducer is None:
        return out
    n = partitions or spark.sparkContext.defaultParallelism
    key = F.split("line", "\t", 2)[0]
    return through(out.repartition(n, key).sortWithinPartitions(key, "line"), reducer)


def pagerank(edges: DataFrame, iterations: int = 2, keep_all_nodes: bool = False,
             src: str = "citing", dst: str = "cited", checkpoint_every: int = 1,
             partitions: int | None = None) -> DataFrame:
    """Unnormalised PageRank: ``rank = 0.15 + 0.85 * sum(rank(u) / out_degree(u))``.

    Sources start at 1.0. A node that receives nothing in a round loses its rank; rank sent
    to a node without out-edges is lost. Parallel edges are folded into a multiplicity once,
    the edge table is hash-partitioned by source and cached, and the rank table is
    checkpointed to the shared checkpoint folder every ``checkpoint_every`` rounds so the
    lineage stays short and a lost executor does not replay earlier rounds.
    """
    from pyspark import StorageLevel

    from sparkloom.session import checkpoint_dir

    spark = edges.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    weighted = (e.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))
                .join(deg, "src")
                .select("src", "dst", (F.col("mult") / F.col("out_degree")).alias("share"))
                .repartition(n, "src")
                .persist(StorageLevel.MEMORY_AND_DISK))
    ranks = deg.select(F.col("src").alias("node"), F.lit(1.0).alias("rank"))
    for i in range(iterations):
        contrib = (weighted.join(ranks, weighted["src"] == ranks["node"])
                   .select("dst", (F.col("rank") * F.col("share")).alias("c")))
        ranks = contrib.groupBy(F.col("dst").alias("node")).agg(
            (F.lit(0.15) + F.lit(0.85) * F.sum("c")).alias("rank"))
        if checkpoint_every and (i + 1) % checkpoint_every == 0:
            ranks = ranks.checkpoint(eager=True)
    if keep_all_nodes:
        nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))) \
            .distinct()
        ranks = nodes.join(ranks, "node", "left") \
            .select("node", F.coalesce("rank", F.lit(0.15)).alias("rank"))
    return ranks


def co_cited(edges: DataFrame, at_least: int = 3) -> DataFrame:
    """Pairs of patents ``a < b`` that at least ``at_least`` patents cite together: ``n`` and
    the cosine ``similarity`` of their sets of citing patents.

    A patent with fewer citations than that can't be in such a pair, so those go before
    the pairs are made; pairs are counted map-side.
    """
    one = edges.where("citing IS NOT NULL AND cited IS NOT NULL").select("citing", "cited").distinct()
    cites = one.groupBy("cited").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") >= at_least)
    known = one.join(cites, "cited")
    pairs = known.select("citing", F.col("cited").alias("a"), F.col("c").alias("ca")).join(
        known.select("citing", F.col("cited").alias("b"), F.col("c").alias("cb")), "citing").where("a < b")
    counted = pairs.groupBy("a", "b", "ca", "cb").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= at_least).select(
        "a", "b", "n", (F.col("n") / F.sqrt(F.col("ca").cast("double") * F.col("cb"))).alias("similarity"))


def research_fronts(edges: DataFrame, at_least: int = 3, min_similarity: float = 0.1) -> DataFrame:
    """Groups of patents held together by being cited together: ``patent, front, size``.

    Patents are linked when at least ``at_least`` patents cite both and the cosine of their
    sets of citing patents reaches ``min_similarity``. A front is everything that links
    connect, named by its smallest patent number.
    """
    links = co_cited(edges, at_least).where(F.col("similarity") >= min_similarity).select("a", "b")
    members = connected_components(links).select(F.col("node").alias("patent"), F.col("component").alias("front"))
    sizes = members.groupBy("front").agg(F.count(F.lit(1)).alias("size"))
    return members.join(sizes, "front").select("patent", "front", "size")


def patent_impact(citations: DataFrame, patents: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` patents cited most often compared with patents of their grant year and category.

    ``citations`` holds (citing, cited); repeated rows and self-citations don't count.
    ``expected`` is the mean number of citations over all patents of the year and category,
    uncited ones included, and ``impact`` the patent's own number divided by it. The counts
    are summed by group before they meet the patents again, and only the ranked rows are
    numbered in one task.
    """
    received = (citations.where("citing != cited").select("citing", "cited").distinct()
                .groupBy(F.col("cited").alias("patent")).agg(F.count(F.lit(1)).alias("citations")))
    counted = patents.select("patent", "gyear", "cat").join(received, "patent", "left").fillna(0, ["citations"])
    groups = counted.groupBy("gyear", "cat").agg(F.avg("citations").alias("expected"))
    cited = counted.where("citations > 0").alias("p").join(
        groups.alias("g"), F.expr("p.gyear <=> g.gyear AND p.cat <=> g.cat"))
    order = [F.col("impact").desc(), F.col("patent")]
    top = cited.select("patent", "p.gyear", "p.cat", "citations", "expected",
                       F.round(F.col("citations") / F.col("expected"), 6).alias("impact")).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")
