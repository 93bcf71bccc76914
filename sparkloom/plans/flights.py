"""Airline leg jobs over ``flight_legs``, ``carriers`` and ``airports``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.operators import flights as ops
from sparkloom.session import work_dir
from sparkloom.sources.files import (
    read_delimited, read_xml, replace_when_done, write_delimited, write_partitioned, write_xml,
)
from sparkloom.sources.tables import read_table

MONTHLY_PROFILE_SCHEMA = ("month string, flights bigint, arr_on_time double, "
                          "arr_delayed double, dep_on_time double, dep_delayed double, "
                          "cancelled double, diverted double")

# The fields of a raw airline leg, in the order in which its files hold them.
LEG_FILE_SCHEMA = """
record_id bigint, year int, month int, day_of_month int, day_of_week int, dep_time string, crs_dep_time int,
arr_time string, crs_arr_time int, unique_carrier string, flight_num int, tail_num string,
actual_elapsed_time string, crs_elapsed_time string, air_time string, arr_delay string, dep_delay string,
origin string, dest string, distance string, taxi_in string, taxi_out string, cancelled string,
cancellation_code string, diverted string, carrier_delay string, weather_delay string, nas_delay string,
security_delay string, late_aircraft_delay string
"""
CARRIER_FILE_SCHEMA = "code string, description string"


def monthly_delay_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per calendar month: legs and shares late / on time, cancelled, diverted.

    The twelve result lines are written as one CSV file with a header, and the returned
    rows are read back from that file, header skipped, under the declared schema.
    """
    result = ops.monthly_delay_profile(read_table(spark, base, "flight_legs"))
    out = work_dir(spark, "monthly_delay_profile") + "/profile"
    write_delimited(result.repartition(1).sortWithinPartitions("month"), out, header=True)
    return read_delimited(spark, out, MONTHLY_PROFILE_SCHEMA, header=True)


def flight_select(spark: SparkSession, base: str) -> DataFrame:
    """Each leg's date label, times, route, distance, elapsed times and delays as text;
    also written as comma-separated lines without the record id."""
    result = ops.flight_select(read_table(spark, base, "flight_legs"))
    out = work_dir(spark, "flight_select") + "/legs"
    write_delimited(result.drop("record_id"), out)
    return result


def flight_delay_filter(spark: SparkSession, base: str, minutes: int = 1) -> DataFrame:
    """Legs delayed by at least ``minutes``, tagged B (both), O (departure), D (arrival)."""
    return ops.flight_delay_filter(read_table(spark, base, "flight_legs"), minutes)


def carrier_join(spark: SparkSession, base: str) -> DataFrame:
    """Legs with carrier descriptions matched case- and blank-insensitively."""
    return ops.carrier_join(read_table(spark, base, "flight_legs"),
                            read_table(spark, base, "carriers"))


def flight_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Legs with origin, destination and carrier names by exact code lookups."""
    return ops.flight_enrich(read_table(spark, base, "flight_legs"),
                             read_table(spark, base, "airports"),
                             read_table(spark, base, "carriers"))


def consecutive_delays(spark: SparkSession, base: str) -> DataFrame:
    """Each late arrival with the previous late arrival at its destination."""
    return ops.consecutive_delays(read_table(spark, base, "flight_legs"))


def sort_month_weekday(spark: SparkSession, base: str) -> DataFrame:
    """All legs by month ascending then weekday descending, globally ordered."""
    return ops.sort_month_weekday(read_table(spark, base, "flight_legs"))


def tail_code_count(spark: SparkSession, base: str) -> DataFrame:
    """Counts of alphanumeric tail numbers holding at least one digit."""
    return ops.tail_code_count(read_table(spark, base, "flight_legs"))


def typed_flight_load(spark: SparkSession, base: str) -> DataFrame:
    """Typed legs; legs with invalid dates are written to a quarantine table instead.

    Both tables are written as Parquet; the accepted legs are returned from the written
    table.
    """
    raw = spark.read.schema(LEG_FILE_SCHEMA).parquet(f"{base.rstrip('/')}/flight_legs.parquet")
    accepted, quarantined = ops.typed_flight_load(raw)
    out = work_dir(spark, "typed_flight_load")
    replace_when_done(spark, out + "/legs",
                      lambda tmp: accepted.write.mode("overwrite").parquet(tmp))
    replace_when_done(spark, out + "/quarantine",
                      lambda tmp: quarantined.write.mode("overwrite").parquet(tmp))
    return spark.read.parquet(out + "/legs")


def carrier_delay_ranking(spark: SparkSession, legs: str, carriers: str, n: int = 10) -> DataFrame:
    """The ``n`` carriers that arrive latest on average, from comma-separated files with header
    lines: airline legs at ``legs`` and carrier descriptions at ``carriers``."""
    text = {"multiLine": True, "escape": '"', "null_value": r"\N"}
    return ops.carrier_delay_ranking(read_delimited(spark, legs, LEG_FILE_SCHEMA, **text),
                                     read_delimited(spark, carriers, CARRIER_FILE_SCHEMA, **text), n)


def flights_by_month_export(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Raw legs written unchanged into one folder per month under ``target``; returns rows per
    month read back from the written folders."""
    raw = read_table(spark, base, "flight_legs")
    out = target or work_dir(spark, "flights_by_month_export") + "/by_month"
    write_partitioned(raw, "month", out)
    written = spark.read.parquet(out)
    return written.groupBy(F.col("month").cast("int").alias("month")) \
        .agg(F.count(F.lit(1)).alias("n_rows"))


def flights_xml_export(spark: SparkSession, base: str) -> DataFrame:
    """Legs as XML: root ``recs``, one ``rec`` per leg with ``key`` and ``year``; returns
    the records parsed back from the written files."""
    one = ops.legs(read_table(spark, base, "flight_legs")) \
        .select(F.col("record_id").alias("key"), F.col("year"))
    out = work_dir(spark, "flights_xml_export") + "/xml"
    write_xml(one, out, root_tag="recs", row_tag="rec")
    return read_xml(spark, out, "rec", "key bigint, year int")


# ------------------------------------------------------------------ SQL statements

_LEGS = "legs AS (SELECT DISTINCT ON (record_id) * FROM flight_legs)"


def _int(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+') THEN TRY_CAST({col} AS INTEGER) END)"


MONTHLY_DELAY_PROFILE_SQL = f"""
WITH {_LEGS},
t AS (
  SELECT lpad(CAST(month AS VARCHAR), 2, '0') AS month,
         coalesce({_int('arr_delay')}, 0) > 0 AS arr_late,
         coalesce({_int('dep_delay')}, 0) > 0 AS dep_late,
         coalesce({_int('cancelled')} = 1, false) AS c,
         coalesce({_int('diverted')} = 1, false) AS d
  FROM legs)
SELECT month, CAST(count(*) AS BIGINT) AS flights,
       round_even(count_if(NOT arr_late) / count(*), 4) AS arr_on_time,
       round_even(count_if(arr_late) / count(*), 4) AS arr_delayed,
       round_even(count_if(NOT dep_late) / count(*), 4) AS dep_on_time,
       round_even(count_if(dep_late) / count(*), 4) AS dep_delayed,
       round_even(count_if(c) / count(*), 4) AS cancelled,
       round_even(count_if(d) / count(*), 4) AS diverted
FROM t GROUP BY month
"""

FLIGHT_SELECT_SQL = f"""
WITH {_LEGS}
SELECT record_id, CAST(month AS VARCHAR) || '/' || CAST(day_of_month AS VARCHAR) || '/' || CAST(year AS VARCHAR) AS flight_date,
       dep_time, arr_time, origin, dest, distance,
       actual_elapsed_time AS elapsed, crs_elapsed_time AS sched_elapsed, dep_delay, arr_delay
FROM legs
"""

FLIGHT_DELAY_FILTER_SQL = f"""
WITH sel AS ({FLIGHT_SELECT_SQL}),
t AS (SELECT *, coalesce({_int('dep_delay')}, 0) >= 1 AS dl, coalesce({_int('arr_delay')}, 0) >= 1 AS al FROM sel)
SELECT record_id, flight_date, dep_time, arr_time, origin, dest, distance, elapsed, sched_elapsed,
       dep_delay, arr_delay,
       CASE WHEN dl AND al THEN 'B' WHEN dl THEN 'O' ELSE 'D' END AS tag
FROM t WHERE dl OR al
"""

CARRIER_JOIN_SQL = f"""
WITH {_LEGS},
dim AS (SELECT lower(trim(code)) AS k, max(upper(trim(description))) AS description
        FROM carriers GROUP BY 1)
SELECT l.record_id, l.year, l.month, l.day_of_month AS day, l.day_of_week,
       l.unique_carrier AS carrier, coalesce(d.description, 'UNKNOWN') AS description
FROM legs l LEFT JOIN dim d ON lower(trim(l.unique_carrier)) = d.k
"""

FLIGHT_ENRICH_SQL = f"""
WITH {_LEGS},
cd AS (SELECT code, max(description) AS description FROM carriers GROUP BY code)
SELECT l.record_id, l.year, l.month, l.day_of_month AS day, l.day_of_week,
       l.unique_carrier AS carrier,
       coalesce(o.airport, '') AS origin_name, coalesce(d.airport, '') AS dest_name,
       coalesce(cd.description, '') AS carrier_name
FROM legs l
LEFT JOIN airports o ON o.iata = l.origin
LEFT JOIN airports d ON d.iata = l.dest
LEFT JOIN cd ON cd.code = l.unique_carrier
"""

CONSECUTIVE_DELAYS_SQL = f"""
WITH {_LEGS},
late AS (
  SELECT record_id, dest, TRY(make_date(year, month, day_of_month)) AS flight_date,
         {_int('arr_time')} AS arr_time, {_int('arr_delay')} AS arr_delay
  FROM legs WHERE {_int('arr_delay')} > 0)
SELECT record_id, dest, flight_date, arr_time, arr_delay,
  lag(record_id) OVER w AS prev_record_id, lag(flight_date) OVER w AS prev_flight_date,
  lag(arr_time) OVER w AS prev_arr_time, lag(arr_delay) OVER w AS prev_arr_delay
FROM late
WINDOW w AS (PARTITION BY dest ORDER BY flight_date NULLS LAST, arr_time NULLS LAST, record_id)
"""

SORT_MONTH_WEEKDAY_SQL = f"""
WITH {_LEGS}
SELECT record_id, year, month, day_of_month AS day, day_of_week, unique_carrier AS carrier
FROM legs ORDER BY month, day_of_week DESC, record_id
"""

TAIL_CODE_COUNT_SQL = f"""
WITH {_LEGS}
SELECT tail_num AS value, CAST(count(*) AS BIGINT) AS n FROM legs
WHERE regexp_full_match(tail_num, '[\\p{{L}}\\p{{Nd}}]+') AND regexp_matches(tail_num, '\\p{{Nd}}')
GROUP BY tail_num
"""

FLIGHTS_BY_MONTH_EXPORT_SQL = """
SELECT month, CAST(count(*) AS BIGINT) AS n_rows FROM flight_legs GROUP BY month
"""

FLIGHTS_XML_EXPORT_SQL = """
SELECT DISTINCT record_id AS key, year FROM flight_legs
"""


def missed_connections(spark: SparkSession, base: str, min_wait: int = 30, max_wait: int = 180) -> DataFrame:
    """Possible connections at each airport, and how many of them delays broke."""
    return ops.missed_connections(read_table(spark, base, "flight_legs"), min_wait, max_wait)


MISSED_CONNECTIONS_SQL = """
WITH legs AS (
  SELECT DISTINCT record_id, origin, dest, crs_dep_time AS d, crs_arr_time AS a,
         TRY_CAST(printf('%04d-%02d-%02d', year, month, day_of_month) AS DATE) AS day,
         CASE WHEN regexp_full_match(dep_delay, '[+-]?[0-9]+') THEN CAST(dep_delay AS DOUBLE) END AS dep_delay,
         CASE WHEN regexp_full_match(arr_delay, '[+-]?[0-9]+') THEN CAST(arr_delay AS DOUBLE) END AS arr_delay
  FROM flight_legs),
t AS (SELECT *, (day - DATE '1970-01-01') * 1440 + d // 100 * 60 + d % 100 AS leaves,
             (day - DATE '1970-01-01') * 1440 + a // 100 * 60 + a % 100 + CASE WHEN a < d THEN 1440 ELSE 0 END AS arrives
      FROM legs WHERE day IS NOT NULL AND d BETWEEN 0 AND 2400 AND d % 100 < 60 AND a BETWEEN 0 AND 2400 AND a % 100 < 60)
SELECT x.dest AS airport, count(*) AS connections,
       count_if(y.leaves + y.dep_delay < x.arrives + x.arr_delay)::BIGINT AS missed
FROM t x JOIN t y ON y.origin = x.dest AND y.dest != x.origin AND y.leaves - x.arrives BETWEEN 30 AND 180
WHERE x.arr_delay IS NOT NULL AND y.dep_delay IS NOT NULL GROUP BY x.dest
"""
