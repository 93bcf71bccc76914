"""Relational building blocks shared by several jobs: skew-safe cumulative sums and row
indexes, seeded random assignment, hash-based draws and holdout splits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cumulative_sums(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str],
                    sum_cols: Sequence[str], partitions: int | None = None,
                    prefix: str = "cum_") -> DataFrame:
    """Inclusive running sums of ``sum_cols`` within each group, in ``order_cols`` order.

    ``order_cols`` must be unique within a group. Rows are range-partitioned on
    (group, order), so one group may span many tasks: each task sums its slice, the small
    table of slice totals is turned into per-slice offsets, and offsets are added back.
    No group is ever gathered into a single task, however large.

    The sliced rows are persisted before their two uses: range bounds come from sampling,
    so both the slice sums and the slice totals must read one evaluation of the range
    shuffle. Lost cached blocks are rebuilt from that same shuffle.
    """
    from pyspark import StorageLevel

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_exprs = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    groups = list(group_cols)
    ranged = df.repartitionByRange(n, *[F.col(g) for g in groups], *order_exprs) \
        .withColumn("__slice", F.spark_partition_id()).persist(StorageLevel.MEMORY_AND_DISK)
    w = (Window.partitionBy("__slice", *groups).orderBy(*order_exprs)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.select("*", *[F.sum(c).over(w).alias(f"__l_{c}") for c in sum_cols])
    totals = ranged.groupBy("__slice", *groups).agg(*[F.sum(c).alias(f"__t_{c}") for c in sum_cols])
    wo = (Window.partitionBy(*groups).orderBy("__slice")
          .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("__slice", *groups, *[
        F.coalesce(F.sum(f"__t_{c}").over(wo), F.lit(0)).alias(f"__o_{c}") for c in sum_cols])
    joined = local.join(offsets, ["__slice", *groups])
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"__l_{c}") + F.col(f"__o_{c}")).alias(prefix + c) for c in sum_cols])


def row_index(df: DataFrame, order_cols: Sequence[Column | str], name: str = "idx",
              partitions: int | None = None) -> DataFrame:
    """Consecutive zero-based index in ``order_cols`` order (which must be unique)."""
    with_one = df.withColumn("__one", F.lit(1).cast("bigint"))
    out = cumulative_sums(with_one, [], order_cols, ["__one"], partitions, prefix="__cum")
    return out.withColumn(name, F.col("__cum__one") - 1).drop("__one", "__cum__one")


def weighted_choice(weights: Mapping[str, float], u: Column) -> Column:
    """Map a uniform draw ``u`` in [0, 1) to a key by half-open cumulative intervals."""
    total = float(sum(weights.values()))
    items = list(weights.items())
    expr = None
    acc = 0.0
    for i, (key, w) in enumerate(items):
        acc += w / total
        cond = u < F.lit(acc) if i < len(items) - 1 else F.lit(True)
        expr = F.when(cond, F.lit(key)) if expr is None else expr.when(cond, F.lit(key))
    return expr


def hash_uniform(*cols: Column | str, seed: int = 42) -> Column:
    """A repeatable uniform draw in [0, 1) from the values of ``cols`` and a seed,
    independent of partitioning."""
    h = F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols], F.lit(seed))
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)


def random_split(df: DataFrame, weights: Mapping[str, float], seed: int, key: str,
                 name: str = "split") -> DataFrame:
    """Assign every row one label with probability proportional to its weight.

    The draw is hashed from ``key``, so it doesn't depend on how the input is split."""
    return df.withColumn(name, weighted_choice(weights, hash_uniform(key, seed=seed)))


def previous_in_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str],
                      value_cols: Sequence[str], partitions: int | None = None,
                      prefix: str = "prev_") -> DataFrame:
    """For each row, ``value_cols`` of the row just before it in its group, in
    ``order_cols`` order (which must be unique within a group); NULL for a group's first row.

    Rows are range-partitioned on (group, order) so a group may span many tasks. Each task
    takes the previous row within its slice; the first row of a slice takes the last row of
    the nearest earlier slice holding the same group, found from a table of one row per
    (slice, group).
    """
    from pyspark import StorageLevel

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_exprs = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    order_names = [c for c in order_cols if isinstance(c, str)]
    if len(order_names) != len(order_cols):
        raise ValueError("order_cols must be column names")
    groups = list(group_cols)
    ranged = df.repartitionByRange(n, *[F.col(g) for g in groups], *order_exprs) \
        .withColumn("__slice", F.spark_partition_id()).persist(StorageLevel.MEMORY_AND_DISK)
    w = Window.partitionBy("__slice", *groups).orderBy(*order_exprs)
    local = ranged.select("*", F.row_number().over(w).alias("__pos"),
                          *[F.lag(c).over(w).alias(f"__lag_{c}") for c in value_cols])
    last = ranged.groupBy("__slice", *groups).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_names)).alias("__last"))
    wl = Window.partitionBy(*groups).orderBy("__slice")
    carry = last.select("__slice", *groups, F.lag("__last").over(wl).alias("__carry"))
    joined = local.join(carry, ["__slice", *groups])
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(F.col("__pos") == 1, F.col(f"__carry.{c}"))
          .otherwise(F.col(f"__lag_{c}")).alias(prefix + c) for c in value_cols])


def multi_source_join(sources: Mapping[str, DataFrame], key: str, min_sources: int = 2) -> DataFrame:
    """Keyed join of several named sources: per key, every combination of one row from each
    source that holds it, kept when at least ``min_sources`` sources do.

    Payload columns are prefixed with the source name; a missing source contributes NULLs,
    and NULL keys match nothing. A kept key gets a row of NULLs in each source that lacks it,
    so that all joins are inner ones, whose large keys adaptive execution can split.
    """
    held = None
    for name, df in sources.items():
        one = df.where(F.col(key).isNotNull()).select(key, F.lit(name).alias("__source")).distinct()
        held = one if held is None else held.unionByName(one)
    held = held.groupBy(key).agg(F.collect_set("__source").alias("__in")).where(F.size("__in") >= min_sources)
    out = None
    for name, df in sources.items():
        named = df.select(key, *[F.col(c).alias(f"{name}_{c}") for c in df.columns if c != key])
        lacking = held.where(~F.array_contains("__in", name)).select(key)
        filled = named.unionByName(lacking, allowMissingColumns=True)
        out = filled if out is None else out.join(filled, key)
    return out


def head_rows(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows in ``order`` (a distributed take-ordered, not a global sort)."""
    return df.orderBy(*order).limit(n)


# Header markers of delimited exports: a line containing any of them is not a record.
HEADER_MARKERS = ("Year", "Code", '"')


def drop_marker_lines(df: DataFrame, column: str = "line",
                      markers: Sequence[str] = HEADER_MARKERS) -> DataFrame:
    """Rows whose text contains none of ``markers``."""
    cond = None
    for m in markers:
        c = F.col(column).contains(m)
        cond = c if cond is None else cond | c
    return df.where(~F.coalesce(cond, F.lit(False))) if cond is not None else df
