"""Airline leg jobs: projection, delay filter and profile, carrier and airport lookups,
ordering, consecutive delays, typed load and tail-number counts.

Inputs are raw legs with text fields as delivered; a leg redelivered under the same
``record_id`` is collapsed once at the start of each job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkloom.functions.parsing import (
    INTEGER_PATTERN, flag_is_one, folded_code, safe_date, strict_int, two_digit_month, unpadded_date_label,
)
from sparkloom.operators.relational import previous_in_group
from sparkloom.sources.tables import one_per_key

SELECT_COLUMNS = ["dep_time", "arr_time", "origin", "dest", "distance"]


def legs(raw: DataFrame) -> DataFrame:
    """One row per leg."""
    return one_per_key(raw, "record_id")


def flight_select(raw: DataFrame) -> DataFrame:
    """Date label, times, route, distance, elapsed times and delays, text passed through."""
    return legs(raw).select(
        "record_id",
        unpadded_date_label("year", "month", "day_of_month").alias("flight_date"),
        *[F.col(c).cast("string").alias(c) for c in SELECT_COLUMNS],
        F.col("actual_elapsed_time").cast("string").alias("elapsed"),
        F.col("crs_elapsed_time").cast("string").alias("sched_elapsed"),
        F.col("dep_delay").cast("string").alias("dep_delay"),
        F.col("arr_delay").cast("string").alias("arr_delay"),
    )


def flight_delay_filter(raw: DataFrame, minutes: int = 1) -> DataFrame:
    """Legs delayed by at least ``minutes`` at departure or arrival, tagged B, O or D."""
    dep_late = F.coalesce(strict_int("dep_delay"), F.lit(0)) >= minutes
    arr_late = F.coalesce(strict_int("arr_delay"), F.lit(0)) >= minutes
    tag = (F.when(dep_late & arr_late, "B").when(dep_late, "O").when(arr_late, "D"))
    return flight_select(raw.where(dep_late | arr_late)).withColumn("tag", tag)


def monthly_delay_profile(raw: DataFrame) -> DataFrame:
    """Per calendar month, years pooled: legs and the shares late or on time, cancelled,
    diverted, rounded half to even at four places.

    One aggregation: Spark plans a partial count per month before the shuffle, so only
    twelve rows per task cross the network whatever the input size.
    """
    one = legs(raw).select(
        two_digit_month("month").alias("month"),
        (F.coalesce(strict_int("arr_delay"), F.lit(0)) > 0).alias("arr_late"),
        (F.coalesce(strict_int("dep_delay"), F.lit(0)) > 0).alias("dep_late"),
        flag_is_one("cancelled").alias("is_cancelled"),
        flag_is_one("diverted").alias("is_diverted"),
    )
    counts = one.groupBy("month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if("arr_late").alias("arr_late_n"),
        F.count_if("dep_late").alias("dep_late_n"),
        F.count_if("is_cancelled").alias("cancelled_n"),
        F.count_if("is_diverted").alias("diverted_n"),
    )

    def share(n):
        return F.bround(F.col(n) / F.col("flights"), 4)

    return counts.select(
        "month", "flights",
        F.bround((F.col("flights") - F.col("arr_late_n")) / F.col("flights"), 4).alias("arr_on_time"),
        share("arr_late_n").alias("arr_delayed"),
        F.bround((F.col("flights") - F.col("dep_late_n")) / F.col("flights"), 4).alias("dep_on_time"),
        share("dep_late_n").alias("dep_delayed"),
        share("cancelled_n").alias("cancelled"),
        share("diverted_n").alias("diverted"),
    )


def _one_description_per_code(carriers: DataFrame, key) -> DataFrame:
    """A dimension with one row per join code: the greatest non-NULL description."""
    return carriers.groupBy(key.alias("code_key")).agg(
        F.max("description_n").alias("description_n"))


def carrier_join(raw: DataFrame, carriers: DataFrame) -> DataFrame:
    """Each leg with its carrier's description, codes matched after trimming and lower-casing.

    The carrier dimension is reduced to one row per code first, so legs never fan out; it
    is broadcast when a count proves it small.
    """
    dim = _one_description_per_code(
        carriers.withColumn("description_n", F.upper(F.trim("description"))),
        folded_code("code"))
    one = legs(raw).select("record_id", "year", "month", "day_of_month", "day_of_week",
                           "unique_carrier")
    joined = one.join(dim, folded_code(one["unique_carrier"]) == dim["code_key"], "left")
    return joined.select(
        "record_id", "year", "month", F.col("day_of_month").alias("day"), "day_of_week",
        F.col("unique_carrier").alias("carrier"),
        F.coalesce(F.col("description_n"), F.lit("UNKNOWN")).alias("description"),
    )


def flight_enrich(raw: DataFrame, airports: DataFrame, carriers: DataFrame) -> DataFrame:
    """Origin, destination and carrier names by exact code lookups; a miss gives ''."""
    carrier_dim = _one_description_per_code(
        carriers.withColumn("description_n", F.col("description")), F.col("code"))
    airport_dim = airports.groupBy("iata").agg(F.max("airport").alias("airport"))
    origin = airport_dim.select(F.col("iata").alias("o_iata"), F.col("airport").alias("origin_name"))
    dest = airport_dim.select(F.col("iata").alias("d_iata"), F.col("airport").alias("dest_name"))
    one = legs(raw).select("record_id", "year", "month", "day_of_month", "day_of_week",
                           "unique_carrier", "origin", "dest")
    joined = (one.join(origin, one["origin"] == origin["o_iata"], "left")
              .join(dest, one["dest"] == dest["d_iata"], "left")
              .join(carrier_dim, one["unique_carrier"] == carrier_dim["code_key"], "left"))
    return joined.select(
        "record_id", "year", "month", F.col("day_of_month").alias("day"), "day_of_week",
        F.col("unique_carrier").alias("carrier"),
        F.coalesce("origin_name", F.lit("")).alias("origin_name"),
        F.coalesce("dest_name", F.lit("")).alias("dest_name"),
        F.coalesce("description_n", F.lit("")).alias("carrier_name"),
    )


def sort_month_weekday(raw: DataFrame) -> DataFrame:
    """Every leg in one global order: month ascending, weekday descending.

    ``orderBy`` range-partitions on sampled bounds, so the order holds across partitions
    and output files; record_id breaks ties so reruns agree.
    """
    return (legs(raw)
            .select("record_id", "year", "month", F.col("day_of_month").alias("day"),
                    "day_of_week", F.col("unique_carrier").alias("carrier"))
            .orderBy(F.col("month").asc(), F.col("day_of_week").desc(), F.col("record_id").asc()))


def consecutive_delays(raw: DataFrame) -> DataFrame:
    """Each late-arriving leg with the previous late-arriving leg at the same destination.

    The filter runs before the shuffle. Legs are ordered within each destination by date,
    numeric arrival time (non-integers last) and record_id; the predecessor is found over
    range-partitioned slices, so a destination with a large share of all legs is split
    across tasks instead of sorted in one.
    """
    late = (legs(raw.where(strict_int("arr_delay") > 0))
            .select("record_id", "dest",
                    safe_date("year", "month", "day_of_month").alias("flight_date"),
                    strict_int("arr_time").alias("arr_time"),
                    strict_int("arr_delay").alias("arr_delay")))
    # Sort keys with NULLs mapped past every real value, so the order is a plain ascending
    # one on non-NULL columns.
    keyed = late.select(
        "*",
        F.coalesce("flight_date", F.lit("9999-12-31").cast("date")).alias("__d"),
        F.coalesce("arr_time", F.lit(2**31 - 1)).alias("__t"),
        F.col("flight_date").isNull().cast("int").alias("__dn"),
        F.col("arr_time").isNull().cast("int").alias("__tn"))
    prev = previous_in_group(keyed, ["dest"], ["__dn", "__d", "__tn", "__t", "record_id"],
                             ["record_id", "flight_date", "arr_time", "arr_delay"])
    return prev.select("record_id", "dest", "flight_date", "arr_time", "arr_delay",
                       "prev_record_id", "prev_flight_date", "prev_arr_time", "prev_arr_delay")


def tail_code_count(raw: DataFrame) -> DataFrame:
    """Occurrences of each tail number made of letters and digits with at least one digit."""
    qualifies = (F.col("tail_num").rlike(r"^[\p{L}\p{Nd}]+\z")
                 & F.col("tail_num").rlike(r"\p{Nd}"))
    one = raw.where(qualifies).select("record_id", "tail_num").distinct()
    return (one.groupBy(F.col("tail_num").alias("value"))
            .agg(F.count(F.lit(1)).alias("n")))


# Time, duration, delay, distance and taxi fields stored as text.
TEXT_INT_FIELDS = ["dep_time", "arr_time", "actual_elapsed_time", "crs_elapsed_time",
                   "air_time", "arr_delay", "dep_delay", "distance", "taxi_in", "taxi_out",
                   "carrier_delay", "weather_delay", "nas_delay", "security_delay",
                   "late_aircraft_delay"]
# Markers that mean "no tail number".
MISSING_TAIL_MARKERS = ("0", "UNKNOW", "")


def typed_flight_load(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed legs and a quarantine of legs whose date is invalid or disagrees with the weekday.

    Returns ``(accepted, quarantined)``; quarantined rows carry ``record_id`` and ``reason``.
    """
    one = legs(raw)
    with_date = one.withColumn("flight_date", safe_date("year", "month", "day_of_month"))
    reason = (F.when(F.col("flight_date").isNull(), F.lit("invalid date"))
              .when(F.weekday("flight_date") + 1 != F.col("day_of_week"),
                    F.lit("day_of_week disagrees with date")))
    checked = with_date.withColumn("reason", reason)
    tail = F.trim("tail_num")
    accepted = checked.where(F.col("reason").isNull()).select(
        "record_id", "flight_date", "day_of_week",
        strict_int("dep_time").alias("dep_time"), F.col("crs_dep_time").cast("int"),
        strict_int("arr_time").alias("arr_time"), F.col("crs_arr_time").cast("int"),
        F.upper(F.trim("unique_carrier")).alias("unique_carrier"),
        F.col("flight_num").cast("int"),
        F.when(tail.isin(*MISSING_TAIL_MARKERS), F.lit(None).cast("string"))
         .otherwise(tail).alias("tail_num"),
        *[strict_int(c).alias(c) for c in ["actual_elapsed_time", "crs_elapsed_time",
                                           "air_time", "arr_delay", "dep_delay"]],
        "origin", "dest",
        *[strict_int(c).alias(c) for c in ["distance", "taxi_in", "taxi_out"]],
        flag_is_one("cancelled").alias("cancelled"),
        F.when(F.col("cancellation_code").isin("A", "B", "C", "D"),
               F.col("cancellation_code")).alias("cancellation_code"),
        flag_is_one("diverted").alias("diverted"),
        *[strict_int(c).alias(c) for c in ["carrier_delay", "weather_delay", "nas_delay",
                                           "security_delay", "late_aircraft_delay"]],
    )
    quarantined = checked.where(F.col("reason").isNotNull()).select("record_id", "reason")
    return accepted, quarantined


def carrier_delay_ranking(raw: DataFrame, carriers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` carriers that arrive latest on average: rank, carrier, name, legs, mean_delay.

    Codes are compared trimmed and in upper case. Legs without a whole number as arrival
    delay don't count, and repeated records count once. Only the few ranked carriers
    are numbered in one task.
    """
    clean = lambda c: F.upper(F.trim(c))
    one = (raw.where(F.col("arr_delay").rlike(INTEGER_PATTERN))
           .select("record_id", clean("unique_carrier").alias("carrier"), "arr_delay").distinct())
    ranked = (one.groupBy("carrier").agg(F.count(F.lit(1)).alias("legs"),
                                         F.avg(F.col("arr_delay").cast("double")).alias("mean_delay"))
              .orderBy(F.col("mean_delay").desc(), "carrier").limit(n)
              .withColumn("rank", F.row_number().over(Window.orderBy(F.col("mean_delay").desc(), "carrier"))))
    names = (carriers.select(clean("code").alias("carrier"), clean("description").alias("name"))
             .where("name != ''").groupBy("carrier").agg(F.max("name").alias("name")))
    return ranked.join(names, "carrier", "left").select(
        "rank", "carrier", F.coalesce("name", F.lit("UNKNOWN")).alias("name"), "legs", "mean_delay")


def missed_connections(raw: DataFrame, min_wait: int = 30, max_wait: int = 180) -> DataFrame:
    """Per airport, the possible connections between two legs and how many of them delays broke.

    A connection leads on to a third airport ``min_wait`` to ``max_wait`` minutes after the
    scheduled arrival. It is missed if the second leg, with its delay, leaves before the first
    arrives. Legs meet by airport and stretch of time, never all legs of an airport, so the
    work grows with the days covered.
    """
    def minute(time: str) -> Column:
        return F.expr(f"unix_date(flight_date) * 1440 + {time} div 100 * 60 + {time} % 100")

    def delay(name: str) -> Column:
        return F.when(F.col(name).rlike(INTEGER_PATTERN), F.col(name).cast("double"))

    valid = " AND ".join(f"{t} BETWEEN 0 AND 2400 AND {t} % 100 < 60" for t in ("crs_dep_time", "crs_arr_time"))
    one = (raw.where(valid).select(
        "record_id", "origin", "dest", "crs_dep_time", "crs_arr_time", delay("dep_delay").alias("dep_delay"),
        delay("arr_delay").alias("arr_delay"), safe_date("year", "month", "day_of_month").alias("flight_date"))
        .where("flight_date IS NOT NULL").distinct())
    next_day = F.when(F.col("crs_arr_time") < F.col("crs_dep_time"), 1440).otherwise(0)
    block = max_wait - min_wait + 1
    arriving = one.where("arr_delay IS NOT NULL").select(
        F.col("dest").alias("airport"), F.col("origin").alias("came_from"), (minute("crs_arr_time") + next_day).alias("arrives"),
        "arr_delay").withColumn("block", F.explode(F.expr(
            f"sequence(floor((arrives + {min_wait}) / {block}), floor((arrives + {max_wait}) / {block}))")))
    leaving = one.where("dep_delay IS NOT NULL").select(
        F.col("origin").alias("airport"), F.col("dest").alias("goes_to"), minute("crs_dep_time").alias("leaves"),
        "dep_delay").withColumn("block", F.expr(f"floor(leaves / {block})"))
    met = arriving.join(leaving, ["airport", "block"]).where(
        f"goes_to != came_from AND leaves - arrives BETWEEN {min_wait} AND {max_wait}")
    return met.groupBy("airport").agg(F.count(F.lit(1)).alias("connections"),
                                      F.count_if(F.expr("leaves + dep_delay < arrives + arr_delay")).alias("missed"))
