"""Table access: every job reads Parquet tables from a folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def one_per_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Collapse rows that repeat a key whose copies are identical (redelivered records).

    ``dropDuplicates`` plans a partial aggregate before the shuffle, so a key repeated many
    times is reduced map-side and never lands whole in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def with_row_key(df: DataFrame, name: str = "row_key") -> DataFrame:
    """Add a hash of each row's place in its Parquet file: the same however files are split."""
    return df.withColumn(name, F.xxhash64("_metadata.file_name", "_metadata.row_index"))
