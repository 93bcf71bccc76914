"""Job metrics: logged and written as a small JSON file beside the job's output."""

from __future__ import annotations

import json
import logging

from pyspark.sql import SparkSession

log = logging.getLogger("sparkloom")


def report(spark: SparkSession, folder: str, job: str, metrics: dict) -> dict:
    """Log ``metrics`` and write them to ``<folder>/metrics.json`` (any file system)."""
    clean = {k: (float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else v)
             for k, v in metrics.items()}
    log.info("%s %s", job, clean)
    text = json.dumps({"job": job, **clean}, sort_keys=True)
    rdd = spark.sparkContext.parallelize([text], 1)
    rdd.saveAsTextFile(f"{folder.rstrip('/')}/metrics.json")
    return clean
