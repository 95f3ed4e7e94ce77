"""Delivered invoice lines: repeats, corrections, latest versions and arrival delays.

Lines arrive in daily files; a file may repeat a line, and a later file may carry a
corrected version of it. These jobs dedupe, merge, audit and summarise those deliveries.
Every grouping is a hash aggregation with map-side partial results, so repeated lines are
collapsed before they are shuffled.

Each ``run_<name>(spark, raw_dir)`` reads the raw tables from ``raw_dir`` (one
``<table>.parquet`` per raw table) and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelhouse.functions import (
    is_valid_money,
    parse_money,
    strip_suffix,
    to_int_strict,
)
from barrelhouse.operators.joins import fits_broadcast
from barrelhouse.operators.keys import latest_version
from barrelhouse.plans import staging
from barrelhouse.plans.consumption import amount, lines, litres, sale_date
from barrelhouse.session import shared_dir
from barrelhouse.sources import Warehouse, read_raw

DELIVERY_COLUMNS = ("file_name", "received_at")
MONEY_COLUMNS = ("state_bottle_cost", "state_bottle_retail", "sale")
STORE_ATTRIBUTES = ["store_name", "address", "city", "zip", "county_name"]
#: Up to so many hashes of repeated rows, 8 bytes each, go to every executor; beyond that all rows are shuffled.
BROADCAST_HASHES = 3_000_000
COORDINATES = r"\((-?[0-9]+(?:\.[0-9]+)?), (-?[0-9]+(?:\.[0-9]+)?)\)\z"


def dedupe_invoice_lines(invoices: DataFrame) -> DataFrame:
    """One row per distinct line over all columns; corrected versions are all kept.

    Rows whose hash occurs once are passed on as they are; only the others are compared as a whole.
    """
    shared_dir(invoices.sparkSession)
    row = F.xxhash64(*invoices.columns)
    repeated = invoices.groupBy(row.alias("_repeated")).agg(F.count("*").alias("_n")).where("_n > 1").select("_repeated").checkpoint()
    if not fits_broadcast(repeated, BROADCAST_HASHES):
        return invoices.distinct()
    repeated, own = F.broadcast(repeated), row == F.col("_repeated")
    return invoices.join(repeated, own, "left_anti").unionByName(invoices.join(repeated, own, "left_semi").distinct())


def latest_per_invoice(invoices: DataFrame) -> DataFrame:
    """Per ``invoice_num``, the row with the latest ``received_at``.

    Rows sharing a number and arrival time are exact repeats, so the choice is fixed; the
    reduction is associative, which makes merges order- and batch-independent.
    """
    cols = invoices.columns
    best = invoices.groupBy("invoice_num").agg(
        F.max_by(F.struct(*cols), F.col("received_at")).alias("_row"))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def merge_invoice_lines(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge delivered lines into a table keyed by ``invoice_num``; latest delivery wins.

    Merging the same rows again, or in other batches, gives the same table.
    """
    rows = incoming if current is None else current.unionByName(incoming)
    return latest_per_invoice(rows)


def invoice_totals(current_lines: DataFrame) -> DataFrame:
    """Per invoice (number without its 3-digit line suffix): store, date, lines and sums."""
    invoice = strip_suffix("invoice_num", 3).alias("invoice")
    return current_lines.groupBy(invoice).agg(
        F.min("store_num").alias("store_num"),
        F.min(sale_date()).alias("sale_date"),
        lines(),
        F.sum("bottle_sold").cast("bigint").alias("bottles"),
        litres(), amount())


def corrected_invoice_lines(invoices: DataFrame) -> DataFrame:
    """Lines delivered in more than one differing version and how bottles changed.

    Versions of a line are told apart by two hashes of all that they say, so no whole rows are shuffled.
    """
    version_cols = [c for c in invoices.columns if c not in DELIVERY_COLUMNS]
    # A hash passes over nulls, so it also gets the places where they are.
    said = [*version_cols, F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in version_cols])]
    versions = invoices.groupBy("invoice_num", "bottle_sold", F.xxhash64(*said).alias("_hash1"), F.xxhash64(F.lit(1), *said).alias("_hash2")).agg(
        F.min("received_at").alias("_first"), F.max("received_at").alias("_last"))
    per_line = versions.groupBy("invoice_num").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_received_at"),
        F.max("_last").alias("last_received_at"),
        F.min_by("bottle_sold", "_first").alias("first_bottle_sold"),
        F.max_by("bottle_sold", "_last").alias("last_bottle_sold"))
    return per_line.where(F.col("versions") > 1)


def daily_delivery_summary(invoices: DataFrame, lines_are_copies: bool = True) -> DataFrame:
    """Per delivered file: rows, distinct lines, repeated rows, arrival and sale windows.

    With ``lines_are_copies`` (rows equal in file and invoice number are exact copies),
    distinct rows of a file are its distinct lines, so no pass over whole rows is needed and
    counting them tells the lines; otherwise repeats are counted over all columns.
    """
    d = sale_date()
    keys = ["file_name", "invoice_num"] if lines_are_copies else invoices.columns
    distinct_lines = F.count("invoice_num") if lines_are_copies else F.count_distinct("invoice_num")
    distinct_rows = invoices.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("received_at").alias("_first"),
        F.max("received_at").alias("_last"), F.min(d).alias("_min_d"), F.max(d).alias("_max_d"))
    return distinct_rows.groupBy("file_name").agg(
        F.sum("_n").alias("rows"),
        distinct_lines.alias("distinct_lines"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.min("_first").alias("first_received_at"),
        F.max("_last").alias("last_received_at"),
        F.min("_min_d").alias("min_sale_date"),
        F.max("_max_d").alias("max_sale_date"))


def late_arrival_report(invoices: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per sale month: lines, lines arriving more than ``late_after_days`` late, worst delay."""
    d = sale_date()
    delay = F.datediff(F.to_date("received_at"), d)
    return invoices.groupBy(F.year(d).alias("year"), F.month(d).alias("month")).agg(
        lines(), F.count_if(delay > late_after_days).alias("late_lines"),
        F.max(delay).alias("max_delay_days"))


def money_problems(invoices: DataFrame) -> DataFrame:
    """One row per malformed or null money value: line, file, column and value."""
    long = invoices.select("invoice_num", "file_name", *MONEY_COLUMNS).unpivot(
        ["invoice_num", "file_name"], list(MONEY_COLUMNS), "column_name", "value")
    return long.where(F.col("value").isNull() | ~is_valid_money("value"))


def split_by_money(invoices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines whose three money values are all valid, lines with any invalid or null one)."""
    ok = F.lit(True)
    for c in MONEY_COLUMNS:
        ok = ok & F.coalesce(is_valid_money(c), F.lit(False))
    return invoices.where(ok), invoices.where(~ok)


def load_with_money_quarantine(warehouse: Warehouse, invoices: DataFrame) -> dict[str, str]:
    """Stage lines with valid money; write the others unchanged to a quarantine table."""
    valid, invalid = split_by_money(invoices)
    return {
        "staging_liquor_sales": warehouse.write(staging.stage_liquor_sales(valid),
                                                "staging_liquor_sales"),
        "money_quarantine": warehouse.write(invalid, "money_quarantine"),
    }


def store_coordinates(invoices: DataFrame) -> DataFrame:
    """Distinct (store, latitude, longitude) from locations ending in ``(lat, long)``."""
    lat = F.regexp_extract("store_location", COORDINATES, 1)
    lon = F.regexp_extract("store_location", COORDINATES, 2)
    located = invoices.where(F.col("store_location").rlike(COORDINATES))
    return located.select(
        to_int_strict("store_num").alias("store_id"),
        lat.cast("decimal(9,6)").alias("lat"),
        lon.cast("decimal(9,6)").alias("long")).distinct()


def name_spans(invoices: DataFrame, key: str = "store_num", name: str = "store_name") -> DataFrame:
    """First and last sale date of each (key, name)."""
    d = sale_date()
    return invoices.groupBy(key, name).agg(
        F.min(d).alias("first_sale_date"), F.max(d).alias("last_sale_date"))


def number_name_history(spans: DataFrame, key: str = "store_num", name: str = "store_name") -> DataFrame:
    """Version numbers by first use, and the current name (latest last use, then version)."""
    by_first = Window.partitionBy(key).orderBy("first_sale_date", name)
    by_last = Window.partitionBy(key).orderBy(F.desc("last_sale_date"), F.desc("version"))
    versioned = spans.withColumn("version", F.row_number().over(by_first).cast("int"))
    return versioned.withColumn("is_current", F.row_number().over(by_last) == 1).select(
        key, name, "version", "first_sale_date", "last_sale_date", "is_current")


def merge_store_name_history(history: DataFrame | None, invoices: DataFrame,
                             key: str = "store_num", name: str = "store_name") -> DataFrame:
    """Fold newly delivered lines into a name history and renumber it."""
    spans = name_spans(invoices, key, name)
    if history is not None:
        spans = (history.select(key, name, "first_sale_date", "last_sale_date")
                 .unionByName(spans)
                 .groupBy(key, name)
                 .agg(F.min("first_sale_date").alias("first_sale_date"),
                      F.max("last_sale_date").alias("last_sale_date")))
    return number_name_history(spans, key, name)


def vendor_name_history(invoices: DataFrame) -> DataFrame:
    """Each vendor number's names with first and last sale dates, version and current flag.

    Lines without a vendor number are left out.
    """
    named = invoices.where(F.col("vendor_num").isNotNull())
    return merge_store_name_history(None, named, "vendor_num", "vendor_name")


def latest_store_version(invoices: DataFrame) -> DataFrame:
    """One row per store: the attributes last seen on its latest sale date."""
    dated = invoices.withColumn("_sale_date", sale_date())
    best = latest_version(dated, ["store_num"], STORE_ATTRIBUTES, "_sale_date", "last_sale_date")
    return best.select(
        to_int_strict("store_num").alias("store_id"), "store_name", "address", "city",
        F.col("zip").alias("zip_code"), F.col("county_name").alias("county"), "last_sale_date")


def latest_item_version(invoices: DataFrame) -> DataFrame:
    """One row per item: vendor, names, size and parsed prices of its latest version."""
    dated = invoices.select(
        "item_num", "vendor_num", "item_name", "vendor_name", "bottle_volume",
        parse_money("state_bottle_cost").alias("state_bottle_cost"),
        parse_money("state_bottle_retail").alias("state_bottle_retail"),
        sale_date().alias("_sale_date"))
    attrs = ["vendor_num", "item_name", "vendor_name", "bottle_volume",
             "state_bottle_cost", "state_bottle_retail"]
    best = latest_version(dated, ["item_num"], attrs, "_sale_date", "last_sale_date")
    return best.select(
        to_int_strict("item_num").alias("item_id"), to_int_strict("vendor_num").alias("brand_id"),
        "item_name", F.col("vendor_name").alias("brand_name"), "bottle_volume",
        "state_bottle_cost", "state_bottle_retail", "last_sale_date")


def item_price_history(invoices: DataFrame) -> DataFrame:
    """Each item's price versions (state bottle cost and retail) with first and last sale.

    ``version`` numbers an item's prices by first sale date, then cost and retail;
    ``is_current`` marks the price seen last (ties to the higher version).
    """
    d = sale_date()
    spans = invoices.select(
        "item_num", parse_money("state_bottle_cost").alias("state_bottle_cost"),
        parse_money("state_bottle_retail").alias("state_bottle_retail"), d.alias("_d")
    ).groupBy("item_num", "state_bottle_cost", "state_bottle_retail").agg(
        F.min("_d").alias("first_sale_date"), F.max("_d").alias("last_sale_date"))
    by_first = Window.partitionBy("item_num").orderBy("first_sale_date", "state_bottle_cost",
                                                      "state_bottle_retail")
    by_last = Window.partitionBy("item_num").orderBy(F.desc("last_sale_date"), F.desc("version"))
    versioned = spans.withColumn("version", F.row_number().over(by_first).cast("int"))
    return versioned.withColumn("is_current", F.row_number().over(by_last) == 1).select(
        "item_num", "state_bottle_cost", "state_bottle_retail", "version",
        "first_sale_date", "last_sale_date", "is_current")


def store_churn_by_year(invoices: DataFrame) -> DataFrame:
    """Stores active, opened and closed per county and sale year.

    A store belongs to the county of its latest version. It is active in every year from
    its first to its last sale, opens in its first year, and closes in its last year unless
    that is the last year of the data (it may still be selling).
    """
    d = sale_date()
    spans = invoices.groupBy("store_num").agg(F.year(F.min(d)).alias("first_year"),
                                              F.year(F.max(d)).alias("last_year"))
    counties = latest_store_version(invoices).select(F.col("store_id").cast("bigint").alias("store_num"), "county")
    last_year = invoices.agg(F.max(F.year(d))).first()[0]
    stores = spans.join(counties, "store_num", "left")
    years = stores.select("county", "first_year", "last_year",
                          F.explode(F.sequence("first_year", "last_year")).alias("year"))
    return years.groupBy("county", "year").agg(
        F.count(F.lit(1)).alias("active_stores"),
        F.count_if(F.col("year") == F.col("first_year")).alias("opened_stores"),
        F.count_if((F.col("year") == F.col("last_year")) & (F.col("year") < F.lit(last_year))).alias("closed_stores"))


def _invoices(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_raw(spark, raw_dir, "liquor_invoices")


def run_dedupe_invoice_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dedupe_invoice_lines(_invoices(spark, raw_dir))


def run_invoice_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    needed = ["invoice_num", "received_at", "store_num", "date", "bottle_sold", "volume_sold_ltr", "sale"]
    return invoice_totals(latest_per_invoice(_invoices(spark, raw_dir).select(needed)))


def run_corrected_invoice_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    return corrected_invoice_lines(_invoices(spark, raw_dir))


def run_daily_delivery_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return daily_delivery_summary(_invoices(spark, raw_dir))


def run_late_arrival_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return late_arrival_report(_invoices(spark, raw_dir))


def run_validate_money_text(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage valid lines, quarantine the rest, and list every bad money value."""
    wh = staging.fresh_warehouse(spark)
    invoices = _invoices(spark, raw_dir)
    load_with_money_quarantine(wh, invoices)
    return money_problems(invoices)


def run_store_coordinates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return store_coordinates(_invoices(spark, raw_dir))


def run_store_name_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the name history from the first half of the deliveries, then merge the second half into it."""
    wh = staging.fresh_warehouse(spark)
    invoices = _invoices(spark, raw_dir)
    half = F.lit(invoices.agg(F.percentile_approx("received_at", 0.5)).first()[0])
    early = F.coalesce(F.col("received_at") <= half, F.lit(False))
    wh.write(merge_store_name_history(None, invoices.where(early)), "store_name_history")
    wh.write(merge_store_name_history(wh.read("store_name_history"), invoices.where(~early)), "store_name_history")
    return wh.read("store_name_history")


def run_latest_store_version(spark: SparkSession, raw_dir: str) -> DataFrame:
    return latest_store_version(_invoices(spark, raw_dir))


def run_latest_item_version(spark: SparkSession, raw_dir: str) -> DataFrame:
    return latest_item_version(_invoices(spark, raw_dir))


def run_vendor_name_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return vendor_name_history(_invoices(spark, raw_dir))


def run_store_churn_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    return store_churn_by_year(_invoices(spark, raw_dir))


def run_item_price_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return item_price_history(_invoices(spark, raw_dir))
