"""Money text such as ``$12.50``: validation and exact decimal parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barrelhouse.functions._col import as_col, label

# A dollar sign, one to six digits, a point and exactly two digits; not even a line break may follow.
MONEY_PATTERN = r"\A\$[0-9]{1,6}\.[0-9]{2}\z"


def is_valid_money(c: str | Column) -> Column:
    """True for well-formed money text, false for other text, null for null."""
    return as_col(c).rlike(MONEY_PATTERN)


def parse_money(c: str | Column, name: str | None = None, strict: bool = True) -> Column:
    """Parse money text to ``decimal(8,2)``.

    Null stays null. Malformed text fails the job with the column name and value
    (``strict=True``) or becomes null (``strict=False``).
    """
    col = as_col(c)
    parsed = F.substring(col, 2, 9).cast("decimal(8,2)")
    if not strict:
        return F.when(is_valid_money(col), parsed)
    message = F.concat(F.lit(f"invalid money text in {label(c, name)}: "), col)
    return (F.when(col.isNull(), F.lit(None).cast("decimal(8,2)"))
            .when(is_valid_money(col), parsed)
            .otherwise(F.raise_error(message)))
