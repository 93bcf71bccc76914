"""Source and destination addresses of comma-separated ``key=value`` firewall log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A dotted IPv4 address with each octet in 0-255.
IPV4_PATTERN = (r"((25[0-5]|2[0-4]\d|1\d{2}|[1-9]?\d)\.){3}"
                r"(25[0-5]|2[0-4]\d|1\d{2}|[1-9]?\d)")


def _first_field_with(line: Column, name: str) -> Column:
    return F.get(F.filter(F.split(line, ",", -1), lambda f: f.contains(name)), 0)


def endpoints(line: str | Column) -> tuple[Column, Column]:
    """(src, dst): the first IPv4 address in the first field holding ``srcip`` / ``dstip``.

    A field without an address gives ``none``; a line lacking either field gives NULL for
    both, so all such lines form one (NULL, NULL) edge.
    """
    line = F.col(line) if isinstance(line, str) else line
    src_field = _first_field_with(line, "srcip")
    dst_field = _first_field_with(line, "dstip")
    both = src_field.isNotNull() & dst_field.isNotNull()

    def address(field: Column) -> Column:
        found = F.regexp_extract(field, IPV4_PATTERN, 0)
        return F.when(found == "", F.lit("none")).otherwise(found)

    return (F.when(both, address(src_field)), F.when(both, address(dst_field)))


def dot_edge_line(src: str | Column, dst: str | Column, n: str | Column) -> Column:
    """One graph-description line: ``ip10x0x0x1 -> ip10x0x0x2 [ label = "n" ] ;``."""
    src = F.col(src) if isinstance(src, str) else src
    dst = F.col(dst) if isinstance(dst, str) else dst
    n = F.col(n) if isinstance(n, str) else n
    label = F.concat(F.lit(' [ label = "'), n.cast("string"), F.lit('" ] ;'))
    edge = F.concat(F.lit("ip"), F.translate(src, ".", "x"), F.lit(" -> ip"),
                    F.translate(dst, ".", "x"))
    return F.concat(F.when(src.isNull() & dst.isNull(), F.lit("_")).otherwise(edge), label)
