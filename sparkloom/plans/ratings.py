"""Rating and recommendation jobs over ``movie_ratings`` and ``movie_titles``, and vector
neighbours over ``embeddings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.operators import ratings as ops
from sparkloom.operators.evaluate import regression_report
from sparkloom.operators.vectors import similar_vectors
from sparkloom.reporting import report
from sparkloom.session import work_dir
from sparkloom.sources.files import path_exists, replace_when_done, stage
from sparkloom.sources.tables import read_table


def _current(spark: SparkSession, base: str) -> DataFrame:
    return ops.latest_valid(read_table(spark, base, "movie_ratings"))


def upsert_into(spark: SparkSession, target_path: str, feed: DataFrame, exists: bool) -> None:
    """Merge ``feed`` into the Parquet table at ``target_path`` (written whole, then swapped)."""
    target = spark.read.parquet(target_path) if exists else None
    merged = ops.merge_ratings(target, feed)
    replace_when_done(spark, target_path, lambda tmp: merged.write.mode("overwrite").parquet(tmp))


def ratings_upsert(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Merge the rating feed into the current-ratings table at ``target``: changed pairs are
    updated and new ones inserted. Returns the table as stored; merging a feed again
    changes nothing."""
    path = target or work_dir(spark, "ratings_upsert") + "/current"
    upsert_into(spark, path, read_table(spark, base, "movie_ratings"), exists=path_exists(spark, path))
    return spark.read.parquet(path)


def als_predict(spark: SparkSession, base: str, rank: int = 50, iterations: int = 10,
                reg: float = 0.01, seed: int = 3) -> DataFrame:
    """Fit ALS to the current ratings and predict each rated pair; factors are stored and
    mse/rmse reported."""
    current = _current(spark, base).cache()
    model = ops.fit_als(current, rank, iterations, reg, seed)
    folder = work_dir(spark, "als_predict")
    model.userFactors.write.mode("overwrite").parquet(folder + "/user_factors")
    model.itemFactors.write.mode("overwrite").parquet(folder + "/item_factors")
    preds = ops.als_predictions(model, current)
    metrics = regression_report(preds, "rating", "prediction")
    report(spark, folder, "als_predict", {"mse": metrics["mse"], "rmse": metrics["rmse"]})
    return preds


def recommend_top_k(spark: SparkSession, base: str, k: int = 10, rank: int = 50,
                    iterations: int = 10, reg: float = 0.01, seed: int = 3) -> DataFrame:
    current = _current(spark, base).cache()
    model = ops.fit_als(current, rank, iterations, reg, seed)
    return ops.recommend_top_k(model, read_table(spark, base, "movie_titles"), k)


def top_rated_items(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return ops.top_rated_items(_current(spark, base), read_table(spark, base, "movie_titles"), k)


def map_at_k(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return ops.average_precision_at_k(_current(spark, base), k)


def mean_average_precision(spark: SparkSession, base: str) -> DataFrame:
    return ops.mean_average_precision(_current(spark, base))


def similar_items(spark: SparkSession, base: str, query_id: int | None = None, k: int = 10,
                  include_self: bool = False) -> DataFrame:
    """Nearest embeddings by cosine; by default to the vector with the smallest id."""
    vectors = read_table(spark, base, "embeddings")
    if query_id is None:
        query_id = vectors.where(F.col("embedding").isNotNull()) \
            .agg(F.min("vec_id").alias("q")).first()["q"]
    return similar_vectors(vectors, query_id, k, include_self)


_CURRENT = """cur AS (
  SELECT user_id, item_id, rating, rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) AS rn
    FROM movie_ratings WHERE rating BETWEEN 1 AND 5) WHERE rn = 1)"""

RATINGS_UPSERT_SQL = f"WITH {_CURRENT} SELECT user_id, item_id, rating, rated_at FROM cur"

TOP_RATED_ITEMS_SQL = f"""
WITH {_CURRENT},
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id) AS rk FROM cur)
SELECT r.user_id, CAST(r.rk AS INTEGER) AS rank, r.item_id, r.rating, t.title
FROM r LEFT JOIN movie_titles t USING (item_id) WHERE r.rk <= 10
"""

MAP_AT_K_SQL = f"""
WITH {_CURRENT},
pop AS (SELECT item_id, count(*) AS n FROM cur GROUP BY item_id),
top AS (SELECT item_id, row_number() OVER (ORDER BY n DESC, item_id) AS pos FROM pop QUALIFY pos <= 10),
rel AS (SELECT user_id, count(*) AS n_rel FROM cur GROUP BY user_id),
hits AS (SELECT c.user_id, t.pos FROM cur c JOIN top t USING (item_id)),
s AS (SELECT user_id, sum(h / pos) AS s FROM (
        SELECT user_id, pos, row_number() OVER (PARTITION BY user_id ORDER BY pos) AS h FROM hits)
      GROUP BY user_id)
SELECT rel.user_id, coalesce(s.s, 0.0) / least(n_rel, 10) AS ap FROM rel LEFT JOIN s USING (user_id)
"""

MEAN_AVERAGE_PRECISION_SQL = f"""
WITH {_CURRENT},
pop AS (SELECT item_id, count(*) AS n FROM cur GROUP BY item_id),
rk AS (SELECT item_id, row_number() OVER (ORDER BY n DESC, item_id) AS pos FROM pop),
hits AS (SELECT c.user_id, r.pos FROM cur c JOIN rk r USING (item_id)),
ap AS (SELECT user_id, sum(h / pos) / count(*) AS ap FROM (
        SELECT user_id, pos, row_number() OVER (PARTITION BY user_id ORDER BY pos) AS h FROM hits)
       GROUP BY user_id)
SELECT avg(ap) AS mean_ap FROM ap
"""

SIMILAR_ITEMS_SQL = """
WITH v AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings),
q AS (SELECT e AS qe FROM v WHERE vec_id = (SELECT min(vec_id) FROM embeddings WHERE embedding IS NOT NULL)),
c AS (SELECT vec_id, list_dot_product(e, qe) / (sqrt(list_dot_product(e, e)) * sqrt(list_dot_product(qe, qe))) AS cosine
      FROM v, q
      WHERE e IS NOT NULL AND len(e) = len(qe) AND list_count(e) = len(e)
        AND list_dot_product(e, e) > 0
        AND vec_id <> (SELECT min(vec_id) FROM embeddings WHERE embedding IS NOT NULL))
SELECT vec_id, CAST(row_number() OVER (ORDER BY cosine DESC, vec_id) AS INTEGER) AS rank, cosine
FROM c ORDER BY cosine DESC, vec_id LIMIT 10
"""


def recommender_holdout(spark: SparkSession, base: str, cutoff: str = "2026-01-01 00:00:00Z", k: int = 10,
                        rank: int = 50, iterations: int = 10, reg: float = 0.01) -> DataFrame:
    """Recommend titles that users hadn't rated before ``cutoff`` and mark those that they
    rated later; the mean average precision is reported beside the recommendations."""
    feed = read_table(spark, base, "movie_ratings")
    before = F.col("rated_at") < F.lit(cutoff).cast("timestamp")
    folder = work_dir(spark, "recommender_holdout")
    earlier = stage(ops.latest_valid(feed.where(before)), folder + "/earlier")
    later = ops.latest_valid(feed.where(~before)).select("user_id", "item_id", F.lit(True).alias("rated"))
    model = ops.fit_als(earlier, rank, iterations, reg)
    ranked = ops.recommend_unseen(model, earlier, k).join(later, ["user_id", "item_id"], "left").select(
        "user_id", "rank", "item_id", "score", F.coalesce("rated", F.lit(False)).alias("hit"))
    ranked = stage(ranked, folder + "/recommendations")
    new = (later.join(earlier, ["user_id", "item_id"], "left_anti")
           .join(earlier.select("user_id").distinct(), "user_id", "left_semi"))
    score = ops.ranked_precision(ranked, new, k).first()["map_at_k"]
    report(spark, folder, "recommender_holdout", {"map_at_k": score})
    return ranked
