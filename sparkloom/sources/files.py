"""File sources and sinks: text, delimited, key/value, whole files, tagged inputs, XML,
sequence files, partitioned and compacted output.

Writers go to a temporary sibling folder and rename it over the target only after the
write has committed, so a failed or killed job never leaves a half-written target. Earlier
output isn't deleted: it stays beside the target under a dated name.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# ---------------------------------------------------------------- readers

def read_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line, column ``line``; any Hadoop file system URI."""
    return spark.read.text(paths).withColumnRenamed("value", "line")


def read_delimited(spark: SparkSession, path: str | list[str], schema: StructType | str,
                   sep: str = ",", header: bool = True, null_value: str | None = None,
                   quote: str = '"', **options: str | bool) -> DataFrame:
    """Delimited records under a declared schema (never inferred); header lines skipped.

    Further ``options`` go to Spark's CSV reader, such as ``multiLine`` and ``escape``.
    """
    reader = spark.read.schema(schema).option("sep", sep).option("header", header) \
        .option("quote", quote).option("mode", "PERMISSIVE").options(**options)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def read_key_value(spark: SparkSession, path: str | list[str], sep: str = "\t") -> DataFrame:
    """``key``/``value`` split at the first separator only; a line without one has value ''."""
    lines = read_text(spark, path)
    parts = F.split(F.col("line"), _regex_quote(sep), 2)
    return lines.select(parts[0].alias("key"),
                        F.coalesce(F.get(parts, 1), F.lit("")).alias("value"))


def read_whole_files(spark: SparkSession, glob: str, text: bool = True) -> DataFrame:
    """One row per file: ``path`` (without a ``file:`` prefix) and its ``content`` as text or bytes."""
    files = spark.read.format("binaryFile").load(glob)
    return files.select(F.regexp_replace("path", "^file:", "").alias("path"),
                        F.decode("content", "UTF-8").alias("content") if text else "content")


def read_tagged(spark: SparkSession, sources: Mapping[str, str]) -> DataFrame:
    """Text lines of several named inputs, each row keeping its ``source`` name."""
    frames = [read_text(spark, path).select(F.lit(name).alias("source"), "line")
              for name, path in sources.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


# ---------------------------------------------------------------- atomic replace

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return fs.exists(jpath)


def replace_when_done(spark: SparkSession, target: str, write) -> str:
    """Run ``write(tmp_path)`` and then put the result in the place of ``target``.

    What stood there is kept as ``<target>.before-<UTC time>``, to be removed by its owner.
    """
    tmp = f"{target.rstrip('/')}.__writing_{uuid.uuid4().hex}"
    write(tmp)
    fs, jtarget, jvm = _fs(spark, target)
    jtmp = jvm.org.apache.hadoop.fs.Path(tmp)
    if fs.exists(jtarget):
        now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
        fs.rename(jtarget, jvm.org.apache.hadoop.fs.Path(f"{target.rstrip('/')}.before-{now}"))
        fs.rename(jtmp, jtarget)
    else:
        parent = jtarget.getParent()
        if parent is not None and not fs.exists(parent):
            fs.mkdirs(parent)
        fs.rename(jtmp, jtarget)
    return target


def list_data_files(spark: SparkSession, folder: str, empty_only: bool = False) -> list[str]:
    """Data files of a written folder (markers and hidden files left out), or just the empty ones.

    Each folder is listed at once: Hadoop's recursive listing asks for the owner of every single
    file, which takes a process of its own on local disks.
    """
    fs, jpath, _ = _fs(spark, folder)
    folders, out = [jpath], []
    for inner in folders:
        for found in fs.listStatus(inner):
            if found.isDirectory():
                folders.append(found.getPath())
            elif not (empty_only and found.getLen()):
                name = found.getPath().toString()
                if not name.rsplit("/", 1)[-1].startswith(("_", ".")):
                    out.append(name)
    return out


# ---------------------------------------------------------------- writers

def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = False,
                    single_file: bool = False) -> str:
    """Delimited text output; ``single_file`` is for small results only."""
    spark = df.sparkSession
    out = df.repartition(1) if single_file else df
    return replace_when_done(spark, path, lambda tmp: out.write.mode("overwrite")
                             .option("sep", sep).option("header", header).csv(tmp))


def write_lines(df: DataFrame, column: str, path: str, single_file: bool = False) -> str:
    """One text line per row from a string column."""
    spark = df.sparkSession
    out = df.select(F.col(column).alias("value"))
    out = out.repartition(1) if single_file else out
    return replace_when_done(spark, path, lambda tmp: out.write.mode("overwrite").text(tmp))


def write_key_value(df: DataFrame, key: str, value: str, path: str, sep: str = "\t") -> str:
    """``key<TAB>value`` lines."""
    lines = df.select(F.concat_ws(sep, F.col(key).cast("string"),
                                  F.col(value).cast("string")).alias("line"))
    return write_lines(lines, "line", path)


def write_partitioned(df: DataFrame, by: str | list[str], path: str,
                      fmt: str = "parquet") -> str:
    """Rows unchanged, one sub-folder per value of ``by``; rerunning replaces the output.

    The files keep all columns: folders are named after copies, ``in_<column>``. Rows are
    gathered by those columns first, and Spark splits a value that is large for one task.
    """
    cols = [by] if isinstance(by, str) else list(by)
    spark = df.sparkSession
    placed = df.withColumns({f"in_{c}": F.col(c) for c in cols}).hint("rebalance", *[F.col(c) for c in cols])
    return replace_when_done(spark, path, lambda tmp: placed.write.mode("overwrite")
                             .partitionBy(*[f"in_{c}" for c in cols]).format(fmt).save(tmp))


def write_xml(df: DataFrame, path: str, root_tag: str, row_tag: str) -> str:
    """Well-formed XML with a root element; text is escaped by the XML writer."""
    spark = df.sparkSession
    return replace_when_done(spark, path, lambda tmp: df.write.mode("overwrite")
                             .format("xml").option("rootTag", root_tag)
                             .option("rowTag", row_tag).save(tmp))


def read_xml(spark: SparkSession, path: str, row_tag: str, schema: StructType | str) -> DataFrame:
    return spark.read.format("xml").option("rowTag", row_tag).schema(schema).load(path)


def compact_files(df: DataFrame, path: str, n_files: int) -> str:
    """Rewrite rows into at most ``n_files`` files (a full shuffle balances their sizes)."""
    spark = df.sparkSession
    return replace_when_done(spark, path, lambda tmp: df.repartition(n_files)
                             .write.mode("overwrite").parquet(tmp))


def _save_blocks(pairs, path: str, value_class: str) -> None:
    """Text keys and their values as a SequenceFile that compresses many pairs together."""
    output = "mapreduce.output.fileoutputformat"
    pairs.saveAsNewAPIHadoopFile(
        path, "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat", "org.apache.hadoop.io.Text", value_class,
        conf={f"{output}.compress": "true", f"{output}.compress.type": "BLOCK",
              f"{output}.compress.codec": "org.apache.hadoop.io.compress.DefaultCodec"})


def write_sequence_file(df: DataFrame, key: str, value: str, path: str) -> str:
    """Key/value pairs as a block-compressed Hadoop SequenceFile of text keys and values."""
    spark = df.sparkSession
    pairs = df.select(F.col(key).cast("string"), F.col(value).cast("string")).rdd \
        .map(lambda r: (r[0], r[1]))
    return replace_when_done(spark, path, lambda tmp: _save_blocks(pairs, tmp, "org.apache.hadoop.io.Text"))


def archive_files(spark: SparkSession, folder: str, path: str, file_bytes: int = 1 << 27) -> str:
    """Pack all files of a folder into a few archives of name and content, about ``file_bytes`` each.

    Small files cost a file system as much as large ones; the number of archives depends on
    the folder's size alone.
    """
    total = spark.read.format("binaryFile").load(folder).agg(F.sum("length")).first()[0] or 0
    # Spark's reader passes over empty files.
    empty = spark.createDataFrame([(name, b"") for name in list_data_files(spark, folder, empty_only=True)], "path string, content binary")
    whole = read_whole_files(spark, folder, text=False).where(F.octet_length("content") > 0).union(empty).select(
        F.substring_index("path", "/", -1), "content")
    pairs = whole.repartition(total // file_bytes + 1).rdd.map(lambda r: (r[0], bytearray(r[1])))
    return replace_when_done(spark, path, lambda tmp: _save_blocks(pairs, tmp, "org.apache.hadoop.io.BytesWritable"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``name`` and ``content`` of every file in archives written by :func:`archive_files`."""
    pairs = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.BytesWritable")
    return spark.createDataFrame(pairs.map(lambda r: (r[0], bytearray(r[1]))), "name string, content binary")


def read_sequence_file(spark: SparkSession, path: str, key: str = "key",
                       value: str = "value") -> DataFrame:
    """A SequenceFile of text keys and values as a two-column DataFrame."""
    rdd = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text",
                                          "org.apache.hadoop.io.Text")
    return spark.createDataFrame(rdd, f"{key} string, {value} string")


def stage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialise an intermediate once for several later uses.

    With a path the rows are written as Parquet and read back (survives executor loss and
    can be shared between jobs); without one they are persisted in memory and on disk.
    """
    if path is None:
        from pyspark import StorageLevel
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    spark = df.sparkSession
    replace_when_done(spark, path, lambda tmp: df.write.mode("overwrite").parquet(tmp))
    return spark.read.parquet(path)
