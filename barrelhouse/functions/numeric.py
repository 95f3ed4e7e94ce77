"""Arithmetic helpers with explicit null and zero handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barrelhouse.functions._col import as_col


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double; null when the denominator is 0 or null."""
    num, den = as_col(numerator), as_col(denominator)
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def per_capita(total: str | Column, population: str | Column) -> Column:
    """A total per resident; null for a zero or missing population."""
    return safe_ratio(total, population)


def round_half_up_int(c: str | Column) -> Column:
    """Round a decimal to a whole number, halves away from zero, as an int."""
    return F.round(as_col(c), 0).cast("int")


def to_int_strict(c: str | Column, name: str | None = None) -> Column:
    """Narrow a whole number to int; a value outside the int range fails the job."""
    col = as_col(c)
    label_text = name if name else (c if isinstance(c, str) else "value")
    message = F.concat(F.lit(f"number does not fit an int in {label_text}: "), col.cast("string"))
    fits = col.between(-2147483648, 2147483647)
    return (F.when(col.isNull(), F.lit(None).cast("int"))
            .when(fits, col.cast("int"))
            .otherwise(F.raise_error(message)))
