"""Data-quality checks and profiles that return DataFrames.

Each check makes one pass over its table: repeated rows are counted with a grouped
aggregation (partial results per task), and per-column statistics come from a single
aggregation whose one wide row is turned into one row per column.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

# Text that reads as a plain decimal number once surrounding spaces are trimmed.
DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _missing(df: DataFrame, name: str) -> Column:
    col = F.col(name)
    if isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def all_missing(df: DataFrame) -> Column:
    """True when every column of the row is null (or NaN)."""
    return reduce(lambda a, b: a & b, [_missing(df, c) for c in df.columns])


def _row_counts(df: DataFrame, copy_keys: list[str] | None = None) -> DataFrame:
    """(rows, distinct_rows, empty_rows) of one table in one grouped pass.

    Rows are grouped on all columns, or on ``copy_keys`` when equal values of those columns
    are known to mean exact copies; then only the keys and two counts are shuffled.
    """
    keys = copy_keys or df.columns
    empty = all_missing(df)
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                   F.count_if(empty).alias("_e"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum("_e"), F.lit(0)).cast("bigint").alias("empty_rows"))


def count_duplicate_rows(tables: dict[str, DataFrame],
                         copy_keys: dict[str, list[str]] | None = None) -> DataFrame:
    """Rows minus distinct rows of each table (null equals null, text byte for byte)."""
    copy_keys = copy_keys or {}
    return _union([
        _row_counts(df, copy_keys.get(name)).select(
            F.lit(name).alias("table_name"),
            (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"))
        for name, df in tables.items()])


def count_empty_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose columns are all null or NaN, per table; empty text is not missing."""
    return _union([
        df.agg(F.count_if(all_missing(df)).alias("empty_rows"))
          .select(F.lit(name).alias("table_name"), "empty_rows")
        for name, df in tables.items()])


def profile_counts(tables: dict[str, DataFrame],
                   copy_keys: dict[str, list[str]] | None = None) -> DataFrame:
    """Per dataset: row count, repeated rows and all-missing rows, one pass each."""
    copy_keys = copy_keys or {}
    return _union([
        _row_counts(df, copy_keys.get(name)).select(
            F.lit(name).alias("dataset"), F.col("rows").alias("row_count"),
            (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"), "empty_rows")
        for name, df in tables.items()])


def schema_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Column position, name, type name and nullability of every table."""
    spark = next(iter(tables.values())).sparkSession
    rows = [(name, i + 1, f.name, f.dataType.simpleString(), f.nullable)
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    schema = "table_name string, position int, column_name string, data_type string, nullable boolean"
    return spark.createDataFrame(rows, schema)


def _stat_struct(table: str, df: DataFrame, name: str) -> list[Column]:
    col = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, _NUMERIC):
        value = col.cast("double")
    elif isinstance(dtype, T.StringType):
        trimmed = F.trim(col)
        value = F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.cast("double"))
    else:
        value = F.lit(None).cast("double")
    return [F.count(col), F.avg(value), F.stddev_samp(value),
            F.min(col).cast("string"), F.max(col).cast("string")]


def describe_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Count, mean, sample deviation, min and max of every column of every table.

    Mean and deviation cover numeric columns and text that reads as a decimal number;
    they are null for dates and timestamps. Min and max are rendered as text.
    """
    frames = []
    for table, df in tables.items():
        aggs, entries = [], []
        for i, name in enumerate(df.columns):
            stats = _stat_struct(table, df, name)
            aliases = [f"_{i}_{k}" for k in range(5)]
            aggs += [s.alias(a) for s, a in zip(stats, aliases)]
            entries.append(F.struct(
                F.lit(table).alias("table_name"), F.lit(name).alias("column_name"),
                F.col(aliases[0]).cast("bigint").alias("count"), F.col(aliases[1]).alias("mean"),
                F.col(aliases[2]).alias("stddev"), F.col(aliases[3]).alias("min"),
                F.col(aliases[4]).alias("max")))
        frames.append(df.agg(*aggs).select(F.inline(F.array(*entries))))
    return _union(frames)


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` rows of ``df``, unchanged; which rows is up to the engine."""
    return df.limit(n)


def count_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) of every table, repeated and all-null rows included."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count")
                   for name, df in tables.items()])


def check_tables_not_empty(tables: dict[str, DataFrame], raise_on_empty: bool = False) -> DataFrame:
    """(table_name, row_count, passed) per table; the raising form stops at an empty one.

    Each count is logged. With ``raise_on_empty`` the first empty table in the given order
    raises ``ValueError`` naming it.
    """
    report = count_tables(tables).withColumn("passed", F.col("row_count") > 0)
    if raise_on_empty:
        counts = {r["table_name"]: r["row_count"] for r in report.collect()}
        for name in tables:
            log.info("table %s has %s rows", name, counts.get(name))
            if not counts.get(name):
                raise ValueError(f"quality check failed: table {name} is empty")
    return report


def text_width_report(tables: dict[str, DataFrame], widths: dict[str, dict[str, int]]) -> DataFrame:
    """Longest value and over-width rows of each declared text column (code points)."""
    frames = []
    for table, df in tables.items():
        declared = widths.get(table, {})
        if not declared:
            continue
        aggs, entries = [], []
        for i, (name, width) in enumerate(declared.items()):
            length = F.length(F.col(name))
            aggs += [F.max(length).alias(f"_{i}_max"), F.count_if(length > width).alias(f"_{i}_over")]
            entries.append(F.struct(
                F.lit(table).alias("table_name"), F.lit(name).alias("column_name"),
                F.lit(width).alias("declared_width"), F.col(f"_{i}_max").alias("max_length"),
                F.col(f"_{i}_over").alias("over_width_rows")))
        frames.append(df.agg(*aggs).select(F.inline(F.array(*entries))))
    return _union(frames)


def assert_text_widths(report: DataFrame) -> None:
    """Fail, naming every over-width column, before any load truncates or rejects a value."""
    bad = report.where(F.col("over_width_rows") > 0).collect()
    if bad:
        names = ", ".join(f"{r['table_name']}.{r['column_name']} ({r['over_width_rows']} rows "
                          f"over {r['declared_width']})" for r in bad)
        raise ValueError(f"text wider than declared: {names}")


def audit_primary_keys(tables: dict[str, DataFrame], keys: dict[str, list[str]]) -> DataFrame:
    """Repeated non-null key values and rows with a null key part, per table."""
    frames = []
    for name, df in tables.items():
        key = keys[name]
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
        grouped = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(grouped.agg(
            F.count_if(~any_null & (F.col("_n") > 1)).alias("duplicate_keys"),
            F.coalesce(F.sum(F.when(any_null, F.col("_n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
        ).select(F.lit(name).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
                 "duplicate_keys", "null_key_rows"))
    return _union(frames)


def audit_foreign_keys(fact: DataFrame, references: dict[str, tuple[str, DataFrame, str]]) -> DataFrame:
    """Fact rows whose non-null key has no dimension row, and rows with a null key.

    ``references`` maps a fact column to (dimension name, dimension frame, its column).
    The fact is reduced to one row per key value before meeting the dimension's keys.
    """
    frames = []
    for column, (dim_name, dim, dim_col) in references.items():
        values = fact.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        known = dim.select(F.col(dim_col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        matched = values.join(known, values["_v"] == known["_k"], "left")
        frames.append(matched.agg(
            F.coalesce(F.sum(F.when(F.col("_v").isNotNull() & F.col("_k").isNull(), F.col("_n"))),
                       F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        ).select(F.lit(column).alias("column_name"), F.lit(dim_name).alias("dimension"),
                 "orphan_rows", "null_rows"))
    return _union(frames)


def show_profile(name: str, df: DataFrame, stats: DataFrame, rows: int = 3) -> None:
    """Print a dataset's first rows, schema and column statistics."""
    print("\n".join([
        f"dataset {name}, first rows:", *(str(r.asDict()) for r in df.take(rows)),
        f"dataset {name}, schema:", df.schema.treeString(),
        f"dataset {name}, columns:", *(str(r.asDict()) for r in stats.collect()),
    ]))
