"""Sources and sinks: write, read back, compare."""

import os
import tempfile

from pyspark.sql import functions as F

from sparkloom.operators import features
from sparkloom.plans import flights, pages
from sparkloom.sources import files


def _tmp():
    return tempfile.mkdtemp(prefix="files-test-")


def test_page_export_round_trip(spark, tiny):
    src = spark.read.parquet(f"{tiny}/page_features.parquet").select(*features.EXPORT_COLUMNS)
    path = os.path.join(_tmp(), "export")
    src.write.option("sep", "\t").option("header", True).option("quote", "\u0000").csv(path)
    read = pages.read_page_export(spark, path)
    a = features.clean_page_features(read.withColumn("urlid", F.col("urlid").cast("bigint")))
    b = features.clean_page_features(src)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_delimited_reader_skips_header_and_key_value_split(spark):
    d = _tmp()
    with open(os.path.join(d, "a.csv"), "w") as fh:
        fh.write("month,n\n01,3\n02,4\n")
    df = files.read_delimited(spark, os.path.join(d, "a.csv"), "month string, n int")
    assert sorted(tuple(r) for r in df.collect()) == [("01", 3), ("02", 4)]
    with open(os.path.join(d, "kv.txt"), "w") as fh:
        fh.write("k1\tv1\tmore\nk2\n")
    kv = sorted(tuple(r) for r in files.read_key_value(spark, os.path.join(d, "kv.txt")).collect())
    assert kv == [("k1", "v1\tmore"), ("k2", "")]


def test_sequence_file_and_tagged_sources(spark):
    d = _tmp()
    df = spark.createDataFrame([("a", 1), ("b", 2)], "word string, n bigint")
    files.write_sequence_file(df, "word", "n", os.path.join(d, "seq"))
    back = files.read_sequence_file(spark, os.path.join(d, "seq"), "word", "n")
    assert sorted(tuple(r) for r in back.collect()) == [("a", "1"), ("b", "2")]
    for name in ("spam", "ham"):
        with open(os.path.join(d, f"{name}.txt"), "w") as fh:
            fh.write(f"{name} one\n{name} two\n")
    tagged = files.read_tagged(spark, {"spam": os.path.join(d, "spam.txt"),
                                       "ham": os.path.join(d, "ham.txt")})
    assert sorted(tuple(r) for r in tagged.collect())[0] == ("ham", "ham one")
    whole = files.read_whole_files(spark, os.path.join(d, "*.txt")).collect()
    assert {r.path: r.content for r in whole} == {os.path.join(d, f"{n}.txt"): f"{n} one\n{n} two\n" for n in ("spam", "ham")}


def test_xml_and_month_exports(spark, odd):
    xml = flights.flights_xml_export(spark, odd)
    legs = spark.read.parquet(f"{odd}/flight_legs.parquet")
    assert xml.count() == legs.select("record_id").distinct().count()
    by_month = flights.flights_by_month_export(spark, odd).collect()
    assert sum(r["n_rows"] for r in by_month) == legs.count()


def test_replace_when_done_swaps_only_completed_output(spark):
    d = _tmp()
    target = os.path.join(d, "t")
    df = spark.range(5)
    files.replace_when_done(spark, target, lambda tmp: df.write.parquet(tmp))
    try:
        files.replace_when_done(spark, target, lambda tmp: (_ for _ in ()).throw(RuntimeError("x")))
    except RuntimeError:
        pass
    assert spark.read.parquet(target).count() == 5
    files.replace_when_done(spark, target, lambda tmp: spark.range(7).write.parquet(tmp))
    assert spark.read.parquet(target).count() == 7


def test_partitioned_files_keep_every_column(spark):
    from sparkloom.session import work_dir
    from sparkloom.sources.files import write_partitioned
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "month int, leg string")
    path = work_dir(spark, "test") + "/by_month"
    for _ in range(2):
        write_partitioned(rows, "month", path)
    inside = spark.read.parquet(path + "/in_month=2")
    assert inside.columns == ["month", "leg"] and sorted(map(tuple, inside.collect())) == [(2, "b"), (2, "c")]
    assert spark.read.parquet(path).count() == 3
