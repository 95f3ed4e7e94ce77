"""Generated keys and latest-version selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelhouse.session import shared_dir

_POSITION_BITS = 33


def add_sequential_id(df: DataFrame, order_by: list[Column], id_col: str = "id",
                      start: int | Column = 0, num_partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start + 1, ...`` without gaps in the order of ``order_by``.

    Rows are range-partitioned and sorted on the ordering, so each task numbers one
    contiguous slice; only one count per slice is combined into offsets. No step sends
    all rows through one task: a hot value of the first ordering column is split by the
    columns after it, and a hot group of equal rows by a random tie-breaker. The numbered slices are checkpointed to the shared folder so
    that the counts and the numbering see the same rows even if a task is retried.
    """
    spark = df.sparkSession
    shared_dir(spark)
    # The shuffle setting fits the data's size; one slice per input split would make far more blocks.
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A random tie-breaker lets a large group of equal rows span several slices; equal rows
    # may take their numbers in any order, so it changes no result.
    ranked = order_by + [F.col("_tie")]
    tagged = (df.withColumn("_tie", F.rand(17))
              .repartitionByRange(n, *ranked)
              .sortWithinPartitions(*ranked)
              .drop("_tie")
              .withColumn("_row_tag", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    slice_col = F.shiftright("_row_tag", _POSITION_BITS)
    position = F.col("_row_tag").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = tagged.groupBy(slice_col.alias("_slice")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    # One row per slice: bounded by the partition count, so broadcasting is safe.
    numbered = tagged.join(F.broadcast(offsets), slice_col == F.col("_slice"))
    return (numbered
            .withColumn(id_col, (start_col + F.col("_offset") + position).cast("bigint"))
            .drop("_row_tag", "_slice", "_offset"))


def sort_key_nulls_last(c: str | Column) -> Column:
    """A struct that orders like ``c`` ascending with nulls after all values."""
    col = F.col(c) if isinstance(c, str) else c
    return F.struct(col.isNull(), col)


def latest_version(df: DataFrame, key: list[str], attributes: list[str], date_col: str,
                   last_date_name: str = "last_date") -> DataFrame:
    """One row per ``key`` holding the attribute combination seen on the latest date.

    Ties on the date go to the smallest attributes, compared in order, nulls last. Both
    steps are hash aggregations with map-side partial results, so a key with a huge
    number of rows is reduced before the shuffle.
    """
    versions = df.groupBy(*key, *attributes).agg(F.max(date_col).alias(last_date_name))
    # Order: latest date first, then attributes ascending with nulls last.
    rank = F.struct(F.coalesce(-F.unix_date(F.col(last_date_name)), F.lit(2**31 - 1)),
                    *[sort_key_nulls_last(a) for a in attributes])
    best = versions.groupBy(*key).agg(
        F.min_by(F.struct(*attributes, last_date_name), rank).alias("_best"))
    return best.select(*key, *[F.col(f"_best.{a}").alias(a) for a in attributes],
                       F.col(f"_best.{last_date_name}").alias(last_date_name))
