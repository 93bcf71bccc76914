"""Intermediate tables in the cluster's shared folder, so that lost executors cost no rework."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkloom.session import work_dir

#: Whether Spark removes the files that a query shuffled once it ends, and not some time later.
REMOVE_SHUFFLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    What was shuffled for it isn't needed again and leaves the disks at once.
    """
    spark, path = df.sparkSession, f"{work_dir(df.sparkSession, job)}/rows"
    before = spark.conf.get(REMOVE_SHUFFLED)
    spark.conf.set(REMOVE_SHUFFLED, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLED, before)
    return spark.read.schema(df.schema).parquet(path)
