"""Date expressions: SAS day numbers, compact date text and calendar parts.

SAS stores a date as a count of days since 1960-01-01, held in a double. All
conversions are native column expressions, so they stay inside whole-stage
code generation and never start a Python worker.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SAS_EPOCH = _dt.date(1960, 1, 1)


def _missing(x: Column) -> Column:
    return x.isNull() | F.isnan(x)


def sas_date(x: Column | str) -> Column:
    """Days since 1960-01-01 to a date; null, NaN and 0 give null (20545.0 -> 2016-04-01)."""
    x = F.col(x) if isinstance(x, str) else x
    days = F.floor(x).try_cast("int")
    return F.when(_missing(x) | (x == 0), F.lit(None).cast("date")).otherwise(
        F.date_add(F.lit(SAS_EPOCH), days)
    )


def sas_date_keep_zero(x: Column | str) -> Column:
    """Like :func:`sas_date`, but day 0 is 1960-01-01 itself; null and NaN give null."""
    x = F.col(x) if isinstance(x, str) else x
    days = F.floor(x).try_cast("int")
    return F.when(_missing(x), F.lit(None).cast("date")).otherwise(
        F.date_add(F.lit(SAS_EPOCH), days)
    )


def compact_date(x: Column | str) -> Column:
    """Parses `yyyyMMdd` text (or a whole number) to a date; unreadable text gives null."""
    x = F.col(x) if isinstance(x, str) else x
    text = x.cast("string")
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def iso_date(x: Column | str) -> Column:
    """Parses `yyyy-MM-dd` text to a date; unreadable text gives null."""
    x = F.col(x) if isinstance(x, str) else x
    return F.try_to_date(x, "yyyy-MM-dd")


def calendar_parts(d: Column | str) -> dict[str, Column]:
    """Year, month, day of month, ISO-8601 week and weekday (Sunday = 1) of a date."""
    d = F.col(d) if isinstance(d, str) else d
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "week": F.weekofyear(d),
        "weekday": F.dayofweek(d),
    }


def whole(x: Column | str, to: str = "int") -> Column:
    """A double holding a whole number as an integer type, truncated; NaN and overflow give null."""
    x = F.col(x) if isinstance(x, str) else x
    return F.when(~F.isnan(x), x.try_cast(to))
