"""Text renderings used on the console and in reports, as native column expressions.

All renderings are independent of the session time zone: dates are derived from
epoch days with ``date_from_unix_date`` and clock fields with integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def timestamp_text(ms: Column) -> Column:
    """UTC ``yyyy-MM-dd HH:mm:ss.f`` of epoch milliseconds.

    The fraction keeps the milliseconds without trailing zeros but at least one
    digit, so 60000 renders as ``1970-01-01 00:01:00.0``.
    """
    day_ms = F.pmod(ms, F.lit(DAY_MS))
    days = ((ms - day_ms) / F.lit(DAY_MS)).cast("int")
    date = F.date_from_unix_date(days).cast("string")
    hours = (day_ms / F.lit(3_600_000)).cast("int")
    minutes = F.pmod((day_ms / F.lit(60_000)).cast("int"), F.lit(60))
    seconds = F.pmod((day_ms / F.lit(1000)).cast("int"), F.lit(60))
    millis = F.pmod(day_ms, F.lit(1000))
    fraction = F.regexp_replace(F.lpad(millis.cast("string"), 3, "0"), "0{1,2}$", "")
    return F.concat(date, F.lit(" "), _two(hours), F.lit(":"), _two(minutes), F.lit(":"),
                    _two(seconds), F.lit("."), fraction)


def record_text(type_name: str, fields: Sequence[str]) -> Column:
    """Console text of a record: ``Type{field='value', ...}``; nulls print as ``null``.

    Values appear as their plain string form (decimals keep their scale) with no
    escaping, trimming or case change.
    """
    parts: list[Column] = [F.lit(type_name + "{")]
    for i, name in enumerate(fields):
        sep = "" if i == 0 else ", "
        parts.append(F.lit(f"{sep}{name}='"))
        parts.append(F.coalesce(F.col(name).cast("string"), F.lit("null")))
        parts.append(F.lit("'"))
    parts.append(F.lit("}"))
    return F.concat(*parts)


def top_line(product_id: Column, order_count: Column, order_value: Column) -> Column:
    """One ranked line of the top report, newline included."""
    return F.concat(F.lit("productId: "), product_id, F.lit(" orderCount: "), order_count.cast("string"),
                    F.lit(" orderValue: "), order_value.cast("decimal(38,2)").cast("string"), F.lit("\n"))
