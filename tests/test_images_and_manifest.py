"""Image decoding and manifest fetching on files the test writes itself."""

import glob
import hashlib
import os
import struct
import tempfile
import time

import pytest
from sparkloom.sources.files import list_data_files
from sparkloom.sources.manifest import _place, ingest_manifest


def _bmp(rows):
    """A 24-bit BMP of grey values (made up for the test)."""
    h, w = len(rows), len(rows[0])
    stride = (w * 3 + 3) // 4 * 4
    body = b""
    for row in reversed(rows):
        line = b"".join(bytes((v, v, v)) for v in row)
        body += line + b"\0" * (stride - len(line))
    head = struct.pack("<2sIHHI", b"BM", 54 + len(body), 0, 0, 54)
    info = struct.pack("<IiiHHIIiiII", 40, w, h, 1, 24, 0, len(body), 2835, 2835, 0, 0)
    return head + info + body


def test_manifest_fetch_skips_existing_and_reports_failures(spark):
    src = tempfile.mkdtemp(prefix="manifest-src-")
    for i in range(4):
        with open(os.path.join(src, f"f{i}.txt"), "w") as fh:
            fh.write("x" * i)
    urls = [(f"file://{src}/f{i}.txt",) for i in range(4)] + [("file:///nonexistent/zz.txt",)]
    manifest = spark.createDataFrame(urls, "url string")
    dest = os.path.join(tempfile.mkdtemp(prefix="manifest-dst-"), "out")
    first = {r.url: (r.bytes, r.status) for r in ingest_manifest(manifest, dest).collect()}
    assert first[urls[3][0]] == (3, "fetched") and first[urls[4][0]] == (None, "failed")
    again = [r.status for r in ingest_manifest(manifest, dest).collect()]
    assert sorted(again) == ["failed", *["present"] * 4]


def test_urls_that_continue_each_other_get_files_of_their_own():
    names = [_place(f"http://host/{path}") for path in ("a", "a/b", "b/a", "a?b", "a/", "é x" * 200)]
    assert len(set(names)) == 6 and all(len(n) < 200 and "/" not in n for n in names)


def test_listing_many_files_starts_no_process_for_each(spark):
    folder = tempfile.mkdtemp(prefix="listing-test-")
    os.mkdir(os.path.join(folder, "inner"))
    for i in range(3000):
        with open(os.path.join(folder, "inner" if i % 3 else "", f"{i}.png"), "w") as file:
            file.write("x" * (i % 1000))
    began = time.monotonic()
    assert sorted(os.path.basename(f) for f in list_data_files(spark, folder, empty_only=True)) == ["0.png", "1000.png", "2000.png"]
    assert len(list_data_files(spark, folder)) == 3000
    assert time.monotonic() - began < 8
