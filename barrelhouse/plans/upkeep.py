"""Keeping the stored invoice lines right and quick to read: merging, withdrawing and compacting deliveries.

The merged table holds one row per ``invoice_num``, cut into blocks of a million invoices, so a delivery rewrites only the
blocks that it touches.

Each ``run_<name>(spark, raw_dir)`` reads the raw tables from ``raw_dir`` (one
``<table>.parquet`` per raw table) and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelhouse.operators.joins import fits_broadcast, join_small, small_side
from barrelhouse.plans.consumption import sale_date
from barrelhouse.plans.deliveries import latest_per_invoice, merge_invoice_lines
from barrelhouse.session import new_work_dir, shared_dir
from barrelhouse.sources import BlockedTable, read_raw

#: Last digits of ``invoice_num`` that a block of the merged table spans: six of the invoice, three of the line.
BLOCK_DIGITS = 9

#: Up to so many repeated numbers, a hash of 8 bytes each, go to every executor; beyond that all lines are shuffled.
BROADCAST_NUMBERS = 3_000_000


def merged_lines(spark: SparkSession, root: str, block_digits: int = BLOCK_DIGITS) -> BlockedTable:
    """The table of merged invoice lines under ``root``."""
    return BlockedTable(spark, root, f"left(invoice_num, length(invoice_num) - {block_digits})")


def monthly_lines(spark: SparkSession, root: str) -> BlockedTable:
    """A table of invoice lines under ``root``, by month of sale."""
    return BlockedTable(spark, root, "date_format(to_date(date, 'MM/dd/yyyy'), 'yyyy-MM')")


def merge_first_lines(incoming: DataFrame) -> DataFrame:
    """The latest delivery of each ``invoice_num``. Lines whose number comes once are passed on without a shuffle."""
    number = F.xxhash64("invoice_num")
    repeated = incoming.groupBy(number.alias("repeated")).agg(F.count("*").alias("n")).where("n > 1").select("repeated").checkpoint()
    if not fits_broadcast(repeated, BROADCAST_NUMBERS):
        return merge_invoice_lines(None, incoming)
    repeated, own = F.broadcast(repeated), number == F.col("repeated")
    merged = merge_invoice_lines(None, incoming.join(repeated, own, "left_semi"))
    return incoming.join(repeated, own, "left_anti").unionByName(merged)


def upsert_invoice_lines(table: BlockedTable, incoming: DataFrame) -> None:
    """Merge delivered lines into the table; of each ``invoice_num`` the latest delivery stays.

    Numbers and arrival times tell which numbers a delivery changes. Only their lines are merged; the other lines of the
    touched blocks are copied as they are.
    """
    shared_dir(table.spark)
    blocks = table.touched(incoming)
    held = table.read(blocks)
    if held is None:
        table.write(merge_first_lines(incoming))
        return
    known = held.select(F.col("invoice_num").alias("held_num"), F.col("received_at").alias("held_at"))
    settled = (F.col("invoice_num") == F.col("held_num")) & (F.col("held_at") >= F.col("received_at"))
    changed = incoming.select("invoice_num", "received_at").join(known, settled, "left_anti").select(F.col("invoice_num").alias("changed")).distinct()
    changed, own = small_side(changed.checkpoint()), F.col("invoice_num").eqNullSafe(F.col("changed"))
    merged = merge_invoice_lines(held.join(changed, own, "left_semi"), incoming.join(changed, own, "left_semi"))
    table.write(held.join(changed, own, "left_anti").unionByName(merged), replaced=blocks)


def withdraw_deliveries(table: BlockedTable, delivered: DataFrame, file_names: DataFrame) -> DataFrame:
    """Take the lines of faulty files back out of the merged table, as if the files had never come.

    ``delivered`` holds all lines ever delivered, ``file_names`` (``file_name``) the files to withdraw. Returns for each
    ``invoice_num`` in them whether it was ``removed``, ``restored`` to an earlier version, or ``kept`` because another file
    holds its latest one, with the file and bottles of the line now in the table. All changes appear in one step; if no line
    of the files is in the table, nothing is written.
    """
    names = file_names.distinct()
    faulty = join_small(delivered.select("invoice_num", "received_at", "file_name"), names, "file_name", "left_semi")
    faulty = faulty.groupBy("invoice_num").agg(F.max("received_at").alias("withdrawn_at"))
    others = join_small(delivered, names, "file_name", "left_anti")
    told = others.select("invoice_num", "received_at", "file_name", "bottle_sold")
    versions = latest_per_invoice(told.join(faulty, "invoice_num", "left_semi")).checkpoint()

    current = table.read()
    stale = join_small(current.select("invoice_num", "file_name"), names, "file_name", "left_semi").select("invoice_num").checkpoint()
    blocks = table.touched(stale)
    if blocks:
        right = join_small(table.read(blocks), names, "file_name", "left_anti")
        back = versions.join(stale, "invoice_num", "left_semi").select("invoice_num", "received_at").checkpoint()
        restored = latest_per_invoice(join_small(others, back, ["invoice_num", "received_at"], "left_semi"))
        table.write(right.unionByName(restored), replaced=blocks)

    now = versions.select("invoice_num", "received_at", F.col("file_name").alias("current_file"), F.col("bottle_sold").alias("current_bottle_sold"))
    outcome = (F.when(F.col("current_file").isNull(), "removed")
               .when(F.col("received_at") < F.col("withdrawn_at"), "restored").otherwise("kept"))
    return faulty.join(now, "invoice_num", "left").select("invoice_num", outcome.alias("outcome"), "current_file", "current_bottle_sold")


def compact_months(table: BlockedTable, file_bytes: int = 128 << 20) -> DataFrame:
    """Merge the small files of each month of sale; returns rows, and data files before and after, for each month."""
    before = table.files()
    table.merge_files(file_bytes)
    after = table.files()
    counts = table.spark.createDataFrame([(m, len(before[m]), len(after[m])) for m in after], "month string, files_before long, files_after long")
    sold = sale_date()
    rows = table.read().groupBy(F.year(sold).alias("year"), F.month(sold).alias("month")).agg(F.count("*").alias("row_count"))
    named = counts.select(*[F.split("month", "-")[k].cast("int").alias(c) for k, c in enumerate(("year", "month"))], "files_before", "files_after")
    return rows.join(F.broadcast(named), ["year", "month"]).select("year", "month", "row_count", "files_before", "files_after")


def run_upsert_invoice_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge every delivered line into a fresh keyed table, then merge them again."""
    table = merged_lines(spark, new_work_dir(spark, "lines"))
    invoices = read_raw(spark, raw_dir, "liquor_invoices")
    upsert_invoice_lines(table, invoices)
    upsert_invoice_lines(table, invoices)
    return table.read()


def run_withdraw_deliveries(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Withdraw all files with a line received on a Monday."""
    table = merged_lines(spark, new_work_dir(spark, "lines"))
    invoices = read_raw(spark, raw_dir, "liquor_invoices")
    upsert_invoice_lines(table, invoices)
    return withdraw_deliveries(table, invoices, invoices.where(F.weekday("received_at") == 0).select("file_name"))
