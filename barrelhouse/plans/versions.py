"""Every version of stores and items, and the sales tied to the versions that they were made under.

Each ``run_<name>(spark, raw_dir)`` reads the raw tables from ``raw_dir`` (one
``<table>.parquet`` per raw table) and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelhouse.functions import parse_money
from barrelhouse.operators.joins import join_small
from barrelhouse.plans import staging
from barrelhouse.plans.consumption import sale_date
from barrelhouse.plans.deliveries import latest_per_invoice
from barrelhouse.sources import Warehouse, read_raw

STORE_TEXTS = ["store_name", "address"]
ITEM_PRICES = ["state_bottle_cost", "state_bottle_retail"]


def attribute_versions(lines: DataFrame, key: str, attributes: dict[str, Column]) -> DataFrame:
    """``id, version, valid_from, valid_to``, the attributes and ``lines`` of each version of ``key``.

    On each sale date an attribute has its smallest value among that day's lines; without one it has that of the nearest
    earlier date with one, else of the nearest later. A version is a run of sale dates with equal attributes. Lines are
    aggregated by key and day first, so what is sorted afterwards grows with days, not with lines.
    """
    days = lines.groupBy(F.col(key).alias("id"), sale_date().alias("day")).agg(
        F.count("*").alias("lines"), *[F.min(value).alias(name) for name, value in attributes.items()])
    by_day = Window.partitionBy("id").orderBy("day")
    until, since = by_day.rowsBetween(Window.unboundedPreceding, 0), by_day.rowsBetween(0, Window.unboundedFollowing)
    filled = days.withColumns({a: F.coalesce(F.last(a, ignorenulls=True).over(until), F.first(a, ignorenulls=True).over(since)) for a in attributes})
    state = F.struct(*attributes)
    changed = F.lag(state).over(by_day).isNull() | ~F.lag(state).over(by_day).eqNullSafe(state)
    numbered = filled.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(until).cast("int"))
    versions = numbered.groupBy("id", "version").agg(
        F.min("day").alias("valid_from"), *[F.first(a).alias(a) for a in attributes], F.sum("lines").alias("lines"))
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return versions.select("id", "version", "valid_from", F.date_sub(following, 1).alias("valid_to"), *attributes, "lines")


def with_version(lines: DataFrame, versions: DataFrame, key: str, name: str) -> DataFrame:
    """Add the number of the version valid on each line's ``sale_date``: how many had begun by then."""
    starts = versions.groupBy(F.col("id").alias(key)).agg(F.collect_list("valid_from").alias("starts"))
    begun = F.size(F.filter("starts", lambda day: day <= F.col("sale_date")))
    return join_small(lines, starts, key, "left").withColumn(name, begun).drop("starts")


def build_versioned_star(warehouse: Warehouse, current_lines: DataFrame) -> DataFrame:
    """Write ``store_versions``, ``item_versions`` and ``versioned_sales``; returns the versions of both dimensions.

    ``current_lines`` has each invoice line once. The three tables become current together.
    """
    held = warehouse.held()
    stores = attribute_versions(current_lines, "store_num", {a: F.col(a) for a in STORE_TEXTS})
    # The smallest text of a day counts, as for names; the test for null makes malformed prices fail on every line.
    prices = {p: F.when(parse_money(p).isNotNull(), F.col(p)) for p in ITEM_PRICES}
    items = attribute_versions(current_lines, "item_num", {"item_name": F.col("item_name"), **prices})
    items = items.withColumns({p: parse_money(p) for p in ITEM_PRICES})
    stores, items = (warehouse.spark.read.parquet(held.write(df, name)) for name, df in (("store_versions", stores), ("item_versions", items)))
    sales = current_lines.select("invoice_num", sale_date().alias("sale_date"), "store_num", "item_num", "bottle_sold", "volume_sold_ltr",
                                 parse_money("sale").alias("amount"))
    held.write(with_version(with_version(sales, stores, "store_num", "store_version"), items, "item_num", "item_version"), "versioned_sales")
    held.publish()
    both = (stores.withColumn("dimension", F.lit("store"))
            .unionByName(items.withColumn("dimension", F.lit("item")), allowMissingColumns=True))
    return both.select("dimension", "id", "version", "valid_from", "valid_to", *STORE_TEXTS, "item_name", *ITEM_PRICES, "lines")


def run_build_versioned_star(spark: SparkSession, raw_dir: str) -> DataFrame:
    needed = ["invoice_num", "received_at", "date", "store_num", *STORE_TEXTS, "item_num", "item_name", *ITEM_PRICES, "bottle_sold", "volume_sold_ltr", "sale"]
    warehouse = staging.fresh_warehouse(spark)
    # Written once, since each table is built from all lines.
    warehouse.write(latest_per_invoice(read_raw(spark, raw_dir, "liquor_invoices").select(needed)), "invoice_lines")
    return build_versioned_star(warehouse, warehouse.read("invoice_lines"))
