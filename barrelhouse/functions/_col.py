from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label(c: str | Column, name: str | None) -> str:
    if name:
        return name
    return c if isinstance(c, str) else "value"
