"""Date parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barrelhouse.functions._col import as_col, label

US_DATE_FORMAT = "M/d/yyyy"


def parse_us_date(c: str | Column, name: str | None = None, strict: bool = True) -> Column:
    """Parse month-first date text (``01/05/2017``; unpadded parts accepted).

    Null stays null; text that is not a date fails the job or, with ``strict=False``,
    becomes null. The result does not depend on the session's ANSI setting.
    """
    col = as_col(c)
    parsed = F.try_to_date(col, US_DATE_FORMAT)
    if not strict:
        return parsed
    message = F.concat(F.lit(f"unparseable date in {label(c, name)}: "), col)
    return (F.when(col.isNull(), F.lit(None).cast("date"))
            .when(parsed.isNotNull(), parsed)
            .otherwise(F.raise_error(message)))


def make_date_strict(year: str | Column, month: str | Column, day: str | Column,
                     strict: bool = True) -> Column:
    """Build a date from its parts; an impossible date fails the job (or is null)."""
    y, m, d = as_col(year), as_col(month), as_col(day)
    built = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)).cast("date")
    if not strict:
        return built
    message = F.concat_ws("-", F.lit("impossible date"), y.cast("string"),
                          m.cast("string"), d.cast("string"))
    any_null = y.isNull() | m.isNull() | d.isNull()
    return (F.when(any_null, F.lit(None).cast("date"))
            .when(built.isNotNull(), built)
            .otherwise(F.raise_error(message)))


def date_parts(d: str | Column) -> dict[str, Column]:
    col = as_col(d)
    return {"year": F.year(col), "month": F.month(col), "day": F.dayofmonth(col)}


def weekday_zero_based(d: str | Column) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return F.dayofweek(as_col(d)) - 1


def weekday_one_based(d: str | Column) -> Column:
    """Day of week with Sunday = 1 through Saturday = 7."""
    return F.dayofweek(as_col(d))
