"""Training samples of bounded size and repeatable folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkloom.operators.relational import hash_uniform


def fold(key: str, folds: int) -> Column:
    """A fixed fold for each key: the crc32 of its text modulo ``folds``."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows, chosen by a hash of ``key``, or all rows if there are fewer."""
    return df.where(hash_uniform(key) < size / max(df.count(), 1))
