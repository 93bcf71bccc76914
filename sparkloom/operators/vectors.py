"""Nearest neighbours of embedding vectors by cosine similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkloom.functions.vectors import dot, norm


def similar_vectors(vectors: DataFrame, query_id, k: int = 10, include_self: bool = False,
                    id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """The ``k`` highest cosines to the query vector, ties by smaller id, ranked from 1.

    Only the query vector reaches the driver; it returns as a literal array, and the top
    ``k`` is a distributed take-ordered. Vectors that are NULL, hold a NULL, differ in
    length or have zero norm are skipped.
    """
    v = vectors.select(id_col, F.col(vec_col).cast("array<double>").alias("v"))
    q_row = v.where(F.col(id_col) == F.lit(query_id)).select("v").first()
    if q_row is None or q_row["v"] is None:
        raise ValueError(f"query vector {query_id} not found")
    q = [float(x) for x in q_row["v"]]
    q_norm = sum(x * x for x in q) ** 0.5
    q_lit = F.array(*[F.lit(x) for x in q])
    ok = (F.col("v").isNotNull() & (F.size("v") == len(q))
          & ~F.exists("v", lambda x: x.isNull()))
    cand = v.where(ok).withColumn("norm", norm(F.col("v"))).where(F.col("norm") > 0)
    if not include_self:
        cand = cand.where(F.col(id_col) != F.lit(query_id))
    if q_norm == 0:
        return cand.limit(0).select(id_col, F.lit(0).alias("rank"), F.lit(0.0).alias("cosine"))
    scored = cand.select(id_col, (dot(F.col("v"), q_lit) / (F.col("norm") * q_norm)).alias("cosine"))
    top = scored.orderBy(F.col("cosine").desc(), F.col(id_col).asc()).limit(k)
    w = Window.orderBy(F.col("cosine").desc(), F.col(id_col).asc())
    return top.select(id_col, F.row_number().over(w).cast("int").alias("rank"), "cosine")
