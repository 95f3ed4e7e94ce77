"""Text helpers for keys built from names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barrelhouse.functions._col import as_col, label


def strip_suffix(c: str | Column, n: int) -> Column:
    """Drop the last ``n`` characters; text shorter than ``n`` becomes ''."""
    col = as_col(c)
    return col.substr(F.lit(1), F.greatest(F.length(col) - n, F.lit(0)))


def take_right(c: str | Column, n: int) -> Column:
    """Keep the last ``n`` characters."""
    return F.right(as_col(c), F.lit(n))


def remove_word(c: str | Column, word: str) -> Column:
    """Remove every occurrence of ``word`` (literal text, not a pattern)."""
    return F.replace(as_col(c), F.lit(word), F.lit(""))


def zero_pad(c: str | Column, width: int = 2) -> Column:
    """Render a small non-negative integer with leading zeros."""
    return F.lpad(as_col(c).cast("string"), width, "0")


def check_width(c: str | Column, width: int, name: str | None = None) -> Column:
    """Pass text through unchanged, failing the job if it is longer than ``width``."""
    col = as_col(c)
    message = F.concat(F.lit(f"value longer than {width} characters in {label(c, name)}: "), col)
    return F.when(F.length(col) > width, F.raise_error(message).cast("string")).otherwise(col)
