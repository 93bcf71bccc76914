"""Vector arithmetic on ``array<double>`` columns, evaluated on the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(a: str | Column, b: str | Column) -> Column:
    """Sum of element-wise products (arrays of equal length)."""
    return F.aggregate(F.zip_with(_col(a), _col(b), lambda x, y: x * y), F.lit(0.0),
                       lambda s, x: s + x)


def norm(a: str | Column) -> Column:
    """Euclidean length."""
    return F.sqrt(F.aggregate(_col(a), F.lit(0.0), lambda s, x: s + x * x))


def cosine(a: str | Column, b: str | Column) -> Column:
    """Cosine similarity; NULL when either vector has zero length."""
    return F.try_divide(dot(a, b), norm(a) * norm(b))


def slice_features(a: str | Column, start: int, length: int) -> Column:
    """``length`` elements from zero-based ``start``."""
    return F.slice(_col(a), start + 1, length)


def concat_features(*arrays: str | Column) -> Column:
    return F.concat(*[_col(x) for x in arrays])
