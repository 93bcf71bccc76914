"""Rating jobs: the current-ratings table and its idempotent merge, top rated titles,
matrix factorisation, top-k recommendation and popularity-ranking precision.

Current ratings keep, per (user, item), the row with the latest ``rated_at`` (ties by the
larger rating) among ratings 1 to 5. That choice is a ``max`` over a struct, an ordinary
aggregate combined map-side, so merging batches in any order gives the same table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkloom.operators.relational import cumulative_sums, row_index
from sparkloom.session import work_dir
from sparkloom.sources.files import stage


def latest_valid(feed: DataFrame) -> DataFrame:
    """``user_id, item_id, rating, rated_at``: one current rating per pair."""
    valid = feed.where(F.col("rating").between(1, 5))
    best = valid.groupBy("user_id", "item_id").agg(
        F.max(F.struct("rated_at", "rating")).alias("b"))
    return best.select("user_id", "item_id", F.col("b.rating").cast("int").alias("rating"),
                       F.col("b.rated_at").alias("rated_at"))


def merge_ratings(target: DataFrame | None, feed: DataFrame) -> DataFrame:
    """Upsert a feed into a current-ratings table: changed pairs updated, new pairs
    inserted; merging the same feed twice changes nothing."""
    incoming = latest_valid(feed)
    if target is None:
        return incoming
    return latest_valid(target.select("user_id", "item_id", "rating", "rated_at")
                        .unionByName(incoming))


def top_rated_items(current: DataFrame, titles: DataFrame, k: int = 10,
                    users: DataFrame | None = None) -> DataFrame:
    """Each user's ``k`` highest ratings (ties by smaller item id) with titles.

    A ``row_number() <= k`` filter lets Spark limit each group before the shuffle, so a
    user with very many ratings contributes only ``k`` rows per task.
    """
    if users is not None:
        current = current.join(users.select("user_id").distinct(), "user_id", "left_semi")
    w = Window.partitionBy("user_id").orderBy(F.col("rating").desc(), F.col("item_id").asc())
    ranked = current.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    names = titles.select("item_id", "title")
    return ranked.join(names, "item_id", "left").select(
        "user_id", F.col("rank").cast("int"), "item_id", "rating", "title")


def fit_als(current: DataFrame, rank: int = 50, iterations: int = 10, reg: float = 0.01,
            seed: int = 3):
    """Explicit-feedback ALS; returns the model."""
    from pyspark.ml.recommendation import ALS
    from sparkloom.session import checkpoint_dir

    checkpoint_dir(current.sparkSession)
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, seed=seed, userCol="user_id",
              itemCol="item_id", ratingCol="rating", implicitPrefs=False,
              coldStartStrategy="nan", checkpointInterval=5)
    return als.fit(current.withColumn("rating", F.col("rating").cast("float")))


def als_predictions(model, current: DataFrame) -> DataFrame:
    return model.transform(current).select(
        F.col("user_id").cast("bigint"), F.col("item_id").cast("bigint"), F.col("rating").cast("double").alias("rating"),
        F.col("prediction").cast("double").alias("prediction"))


#: Items whose factors every task holds at once: 200 bytes each at rank 50.
ITEM_BLOCK = 1 << 17


def best_items(users: np.ndarray, items: np.ndarray, ids: np.ndarray, scores: np.ndarray, chosen: np.ndarray,
               chunk: int = 256) -> tuple[np.ndarray, np.ndarray, int]:
    """Improve each user's k best ``scores`` and ``chosen`` ids by the items, which come longest vector first.

    A product is at most the product of both lengths, so a user's search ends when the next item is too
    short to beat the k-th best. Also returns the number of products that were made.
    """
    lengths, reach = np.linalg.norm(items, axis=1), np.linalg.norm(users, axis=1)
    k, made = scores.shape[1], 0
    for first in range(0, len(items), chunk):
        going = np.flatnonzero(reach * lengths[first] * (1 + 1e-6) >= scores[:, -1])
        if not len(going):
            break
        some = slice(first, first + chunk)
        products = users[going] @ items[some].T
        made += products.size
        both = np.hstack((scores[going], products))
        names = np.hstack((chosen[going], np.broadcast_to(ids[some], products.shape)))
        order = np.lexsort((names, -both), axis=1)[:, :k]
        scores[going], chosen[going] = np.take_along_axis(both, order, 1), np.take_along_axis(names, order, 1)
    return scores, chosen, made


def recommend_top_k(model, titles: DataFrame, k: int = 10,
                    users: DataFrame | None = None) -> DataFrame:
    """Top ``k`` items per user by factor dot product (ties by smaller id), with real item ids and titles.

    Items are sorted by the length of their vectors and sent to all tasks in blocks of bounded size; most users are
    done after the first few hundred items.
    """
    spark = titles.sparkSession
    vectors = model.itemFactors.select("id", F.col("features").cast("array<double>").alias("features"))
    length = F.aggregate("features", F.lit(0.0), lambda a, x: a + x * x)
    items = row_index(vectors.withColumn("shortness", -length), ["shortness", "id"], "place")
    found = model.userFactors.select(F.col("id").cast("bigint").alias("user_id"), F.col("features").cast("array<double>").alias("features"),
                                     F.array().cast("array<double>").alias("scores"), F.array().cast("array<bigint>").alias("items"))
    if users is not None:
        found = found.join(users.select("user_id").distinct(), "user_id", "left_semi")
    folder = work_dir(spark, "recommend_top_k")
    for block in range(0, items.count(), ITEM_BLOCK):
        rows = items.where(F.col("place").between(block, block + ITEM_BLOCK - 1)).orderBy("place").toArrow()
        shared = spark.sparkContext.broadcast((np.array(rows["features"].to_pylist()), rows["id"].to_numpy().astype(np.int64)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            factors, ids = shared.value
            for batch in batches:
                if not batch.num_rows:
                    continue
                n = batch.num_rows
                scores, chosen = np.full((n, k), -np.inf), np.full((n, k), np.iinfo(np.int64).max)
                for out, column in ((scores, 2), (chosen, 3)):
                    for i, known in enumerate(batch.column(column).to_pylist()):
                        out[i, : len(known)] = known
                scores, chosen, _ = best_items(np.array(batch.column(1).to_pylist()), factors, ids, scores, chosen)
                kept = [int(x) for x in np.isfinite(scores).sum(axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:2], pa.array([s[:m].tolist() for s, m in zip(scores, kept, strict=True)], pa.list_(pa.float64())),
                     pa.array([c[:m].tolist() for c, m in zip(chosen, kept, strict=True)], pa.list_(pa.int64()))], batch.schema.names)

        found = stage(found.mapInArrow(search, found.schema), f"{folder}/after-{block}")
    ranked = found.select("user_id", F.posexplode(F.arrays_zip("items", "scores")).alias("pos", "r"))
    return (ranked.select("user_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("r.items").alias("item_id"), F.col("r.scores").alias("score"))
            .join(titles.select("item_id", "title"), "item_id", "left")
            .select("user_id", "rank", "item_id", "score", "title"))


def popularity(current: DataFrame) -> DataFrame:
    """``item_id, n``: current ratings per item."""
    return current.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))


def average_precision_at_k(current: DataFrame, k: int = 10) -> DataFrame:
    """AP@k per user of the popularity ranking against the user's rated items.

    The top ``k`` of the ranking is a distributed top-k; each user's hits are at most ``k``
    rows, so the per-user running count is bounded.
    """
    top = (popularity(current).orderBy(F.col("n").desc(), F.col("item_id").asc()).limit(k)
           .withColumn("pos", F.row_number().over(
               Window.orderBy(F.col("n").desc(), F.col("item_id").asc()))))
    rel = current.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rel"))
    hits = current.select("user_id", "item_id").join(F.broadcast(top.select("item_id", "pos")),
                                                     "item_id")
    w = Window.partitionBy("user_id").orderBy("pos")
    prec = hits.withColumn("h", F.row_number().over(w)) \
        .groupBy("user_id").agg(F.sum(F.col("h") / F.col("pos")).alias("s"))
    return rel.join(prec, "user_id", "left").select(
        "user_id",
        F.when(F.col("n_rel") == 0, F.lit(1.0))
         .otherwise(F.coalesce("s", F.lit(0.0)) / F.least(F.col("n_rel"), F.lit(k)))
         .alias("ap"))


def mean_average_precision(current: DataFrame) -> DataFrame:
    """MAP of the full popularity ranking (no cutoff) over users with a current rating.

    Item positions come from skew-safe running counts over the whole ranking; each user's
    running hit count is computed the same way, so a user with a very large share of the
    ratings is split across tasks rather than sorted in one.
    """
    pop = popularity(current).withColumn("one", F.lit(1).cast("bigint"))
    ranked = cumulative_sums(pop, [], [F.col("n").desc(), F.col("item_id").asc()], ["one"]) \
        .select("item_id", F.col("cum_one").alias("pos"))
    hits = current.select("user_id", "item_id").join(ranked, "item_id") \
        .withColumn("one", F.lit(1).cast("bigint"))
    running = cumulative_sums(hits, ["user_id"], ["pos"], ["one"])
    ap = running.groupBy("user_id").agg(
        (F.sum(F.col("cum_one") / F.col("pos")) / F.count(F.lit(1))).alias("ap"))
    return ap.agg(F.avg("ap").alias("mean_ap"))


def recommend_unseen(model, seen: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, rank, item_id, score``: each user's ``k`` best items outside ``seen``.

    The best ``k + n`` items of a user who has seen ``n`` hold ``k`` unseen ones. Users are
    grouped by that number, rounded up to a power of four, so that few heavy users
    don't lengthen the lists of all others.
    """
    wanted = seen.groupBy("user_id").agg((F.count(F.lit(1)) + k).alias("wanted"))
    most = wanted.agg(F.max("wanted")).first()[0] or 0
    found, low, high = None, 0, 16
    while low < most:
        users = wanted.where((F.col("wanted") > low) & (F.col("wanted") <= high)).select("user_id")
        lists = model.recommendForUserSubset(users, high).select("user_id", F.explode("recommendations").alias("r"))
        found = lists if found is None else found.unionByName(lists)
        low, high = high, 4 * high
    if found is None:
        return seen.sparkSession.createDataFrame([], "user_id bigint, rank int, item_id bigint, score double")
    best = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "item_id")
    return (found.select(F.col("user_id").cast("bigint"), F.col("r.item_id").cast("bigint").alias("item_id"),
                         F.col("r.rating").cast("double").alias("score"))
            .join(seen.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("user_id", "rank", "item_id", "score"))


def ranked_precision(ranked: DataFrame, relevant: DataFrame, k: int = 10) -> DataFrame:
    """``map_at_k`` of (user_id, rank, hit) over the users of ``relevant`` (user_id, item_id)."""
    running = Window.partitionBy("user_id").orderBy("rank")
    hits = (ranked.where("hit").withColumn("precision", F.row_number().over(running) / F.col("rank"))
            .groupBy("user_id").agg(F.sum("precision").alias("gained")))
    return (relevant.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).join(hits, "user_id", "left")
            .agg(F.avg(F.coalesce("gained", F.lit(0.0)) / F.least("n", F.lit(k))).alias("map_at_k")))
