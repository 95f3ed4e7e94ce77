"""Small relational steps the jobs compose: conforming to a table's types, counting, ranking.

Each is a thin, named use of the DataFrame API, kept here so jobs read as the steps they
perform and so the same rule (for example how text narrows on insert) is applied everywhere.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barrelhouse.functions import check_width, to_int_strict


def conform_to_schema(df: DataFrame, schema: T.StructType,
                      widths: dict[str, int] | None = None) -> DataFrame:
    """Select ``schema``'s columns by name and coerce them to its types on insert.

    Whole numbers narrow to int with an overflow check, decimals round half up to the
    target scale (an overflow fails), and text longer than its declared width fails the job
    instead of being cut.
    """
    widths = widths or {}
    out = []
    for field in schema.fields:
        col = F.col(field.name)
        dtype = field.dataType
        if isinstance(dtype, T.IntegerType):
            source = df.schema[field.name].dataType
            expr = to_int_strict(F.round(col, 0) if isinstance(source, (T.DecimalType, T.DoubleType)) else col,
                                 field.name)
        elif isinstance(dtype, T.DecimalType):
            expr = F.round(col, dtype.scale).cast(dtype)
        elif isinstance(dtype, T.StringType) and field.name in widths:
            expr = check_width(col.cast("string"), widths[field.name], field.name)
        else:
            expr = col.cast(dtype)
        out.append(expr.alias(field.name))
    return df.select(*out)


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Rows whose columns equal all the given values; a null never matches."""
    cond = reduce(lambda a, b: a & b, [F.col(c) == v for c, v in values.items()])
    return df.where(cond)


def count_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) of each table in one job."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
              for n, df in tables.items()]
    return reduce(DataFrame.unionByName, frames)


def group_sum(df: DataFrame, keys: list[str | Column], measure: str, alias: str | None = None) -> DataFrame:
    """Exact sum of ``measure`` per key combination; a null key is a group of its own."""
    return df.groupBy(*keys).agg(F.sum(measure).alias(alias or f"sum_{measure}"))


def top_k(df: DataFrame, k: int, order: list[Column], partition_by: list[str] | None = None,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (per partition if given), numbered from 1.

    Without partitions Spark plans a bounded top-k (each task keeps ``k`` rows); with
    partitions, run it on aggregated rows so each partition holds one row per group.
    """
    if not partition_by:
        return df.orderBy(*order).limit(k)
    window = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window).cast("int")).where(F.col(rank_col) <= k)
