"""Typed sessions from raw firewall log lines of comma-separated ``key=value`` fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkloom.functions.parsing import DIGITS_PATTERN

# A field and the comma after it: the key has no quotes, the value may be quoted as a whole.
FIELD = r'[^",=]+=(?:"[^"]*"|[^",]*),'
OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
ADDRESS = rf"^{OCTET}(?:\.{OCTET}){{3}}\z"

# Output columns in order, by how their text is read.
COLUMNS = {
    "devname": "text", "type": "text", "level": "text", "srcip": "address", "srcport": "number",
    "dstip": "address", "dstport": "number", "proto": "number", "service": "text", "action": "text",
    "sentbyte": "number", "rcvdbyte": "number", "duration": "number", "msg": "text",
}
REQUIRED = ["date", "time", *[c for c in COLUMNS if c != "dstip"]]


def _typed(value: Column, kind: str) -> Column:
    if kind == "address":
        return F.when(value.rlike(ADDRESS), value)
    if kind == "number":
        return F.when(value.rlike(DIGITS_PATTERN), value.try_cast("bigint"))
    return value


def parse_sessions(log: DataFrame) -> DataFrame:
    """``log_id``, ``reason``, ``logged_at`` and the typed columns of every different log line.

    ``reason`` says why a line can't be a session (``malformed`` or ``no <key>``) and is NULL
    for the others. Of a repeated key the first field counts; values that don't fit their
    column's type are NULL.
    """
    line = F.concat(F.coalesce("line", F.lit("")), F.lit(","))
    fields = log.select("log_id", line.alias("line"), F.regexp_extract_all(line, F.lit(FIELD), F.lit(0)).alias("fields"))
    keyed = fields.select(
        "log_id", (F.array_join("fields", "") == F.col("line")).alias("sound"), "fields",
        F.transform("fields", lambda f: F.substring_index(f, "=", 1)).alias("keys"))

    def value(key: str) -> Column:
        field = F.get("fields", (F.array_position("keys", key) - 1).cast("int"))
        return F.regexp_extract(field, r'(?s)^[^=]+="?(.*?)"?,\z', 1)

    missing = F.coalesce(*[F.when(~F.array_contains("keys", k), F.lit(f"no {k}")) for k in REQUIRED])
    stamp = F.concat_ws(" ", value("date"), value("time"))
    shaped = stamp.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return keyed.select(
        "log_id", F.when(~F.col("sound"), F.lit("malformed")).otherwise(missing).alias("reason"),
        F.when(shaped, F.concat(stamp, F.lit("Z")).try_cast("timestamp")).alias("logged_at"),
        *[_typed(value(c), kind).alias(c) for c, kind in COLUMNS.items()]).distinct()
