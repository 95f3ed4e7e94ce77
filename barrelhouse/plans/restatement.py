"""How later deliveries restated what was known about earlier months.

Each ``run_<name>(spark, raw_dir)`` reads the raw tables from ``raw_dir`` (one
``<table>.parquet`` per raw table) and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelhouse.functions import parse_money
from barrelhouse.plans.consumption import sale_date
from barrelhouse.sources import read_raw

MEASURES = {"lines": "bigint", "volume_liters": "decimal(22,2)", "amount": "decimal(18,2)"}


def version_changes(invoices: DataFrame) -> DataFrame:
    """What each delivered version of a line adds when it arrives and takes back when the next one does.

    One row per change: ``sale_month``, ``known_month`` (both as the month's first day) and signed measures. Repeats of a version are
    dropped before the shuffle.
    """
    version = F.struct("received_at", F.trunc(sale_date(), "month").alias("sale_month"), F.lit(1).alias("lines"),
                       F.col("volume_sold_ltr").alias("volume_liters"), parse_money("sale").alias("amount"))
    versions = invoices.groupBy("invoice_num").agg(F.array_sort(F.collect_set(version)).alias("versions"))
    replaced = F.transform("versions", lambda v, k: F.struct(v.alias("v"), F.get("versions", k + 1)["received_at"].alias("until")))
    spans = versions.select(F.inline(replaced))
    changes = F.array(F.struct(F.lit(1).alias("sign"), F.col("v.received_at").alias("at")), F.struct(F.lit(-1).alias("sign"), F.col("until").alias("at")))
    rows = spans.select("v.*", F.inline(changes)).where(F.col("at").isNotNull())
    return rows.select("sale_month", F.trunc("at", "month").alias("known_month"), *[(F.col("sign") * F.col(m)).alias(m) for m in MEASURES])


def month_totals_as_known(invoices: DataFrame) -> DataFrame:
    """Each sale month's lines, litres and amount as they were known at every later month end.

    A month end counts the lines received by then, each with the latest version received by then. Later deliveries never
    change an earlier ``as_of``. The raw lines are summed to one row per pair of months before the running totals, so those
    run over a few thousand rows.
    """
    changes = version_changes(invoices).groupBy("sale_month", "known_month").agg(*[F.sum(m).alias(m) for m in MEASURES])
    last = F.lit(invoices.agg(F.trunc(F.max("received_at"), "month")).first()[0]).cast("date")
    # A month in which every line was later moved to another month still has its rows.
    months = invoices.select(F.trunc(sale_date(), "month").alias("sale_month")).distinct().where(F.col("sale_month") <= last)
    grid = months.select("sale_month", F.explode(F.sequence("sale_month", last, F.expr("interval 1 month"))).alias("known_month"))
    zeros = grid.select("*", *[F.lit(0).alias(m) for m in MEASURES], F.lit(True).alias("asked"))
    so_far = Window.partitionBy("sale_month").orderBy("known_month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = changes.withColumn("asked", F.lit(False)).unionByName(zeros).select(
        "sale_month", "known_month", "asked", *[F.sum(m).over(so_far).cast(t).alias(m) for m, t in MEASURES.items()])
    return running.where("asked").select("sale_month", F.last_day("known_month").alias("as_of"), *MEASURES)


def run_month_totals_as_known(spark: SparkSession, raw_dir: str) -> DataFrame:
    return month_totals_as_known(read_raw(spark, raw_dir, "liquor_invoices"))
