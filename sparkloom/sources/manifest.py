"""Parallel fetch of a URL manifest into a target folder.

The manifest is a DataFrame of URLs, spread over tasks; each task fetches its URLs and
writes a file named after the URL's hash through a temporary name that is renamed once complete, so
URLs never share a file and a lost task never leaves a partial one. Files already present are
skipped, which makes a rerun resume where the last one stopped.
"""

from __future__ import annotations

import hashlib
import logging
import os
import re
import shutil
import urllib.parse
import urllib.request
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger("sparkloom")
RESULT_SCHEMA = "url string, path string, bytes bigint, status string"


def _place(url: str) -> str:
    """A file name of its own for every URL, even if one continues another: a hash and the URL's last part."""
    last = re.sub(r"[^A-Za-z0-9._-]", "_", urllib.parse.urlsplit(url).path.rsplit("/", 1)[-1])[-100:]
    return f"{hashlib.sha256(url.encode()).hexdigest()[:32]}-{last}"


def _fetch_one(url: str, dest: str, timeout: float) -> tuple[str, str, int | None, str]:
    target = os.path.join(dest, _place(url))
    if os.path.exists(target):
        return url, target, os.path.getsize(target), "present"
    tmp = f"{target}.part-{uuid.uuid4().hex}"
    try:
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with urllib.request.urlopen(url, timeout=timeout) as src, open(tmp, "wb") as out:
            shutil.copyfileobj(src, out)
        os.replace(tmp, target)
        return url, target, os.path.getsize(target), "fetched"
    except Exception as exc:
        if os.path.exists(tmp):
            os.remove(tmp)
        log.warning("%s: %s", url, exc)
        return url, target, None, "failed"


def ingest_manifest(manifest: DataFrame, dest: str, url_col: str = "url",
                    partitions: int | None = None, timeout: float = 10.0) -> DataFrame:
    """Fetch every URL of ``manifest`` into the folder ``dest`` (a path every executor
    can write, such as a mounted shared file system); returns one row per URL, whose status is fetched, present (from an earlier run) or failed."""
    local_dest = dest[len("file:"):] if dest.startswith("file:") else dest
    n = partitions or manifest.sparkSession.sparkContext.defaultParallelism
    urls = manifest.select(F.col(url_col).alias("url")).where(F.col("url").isNotNull()) \
        .distinct().repartition(n)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [_fetch_one(u, local_dest, timeout) for u in pdf["url"]]
            yield pd.DataFrame(rows, columns=["url", "path", "bytes", "status"]) \
                .astype({"bytes": "Int64"})

    return urls.mapInPandas(fetch, RESULT_SCHEMA)
