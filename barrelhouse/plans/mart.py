"""Cleaned invoice lines, and the consumption mart: all four sources in one monthly table per county and liquor category.

Each ``run_<name>(spark, raw_dir)`` reads the raw tables from ``raw_dir`` (one
``<table>.parquet`` per raw table) and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelhouse.functions import parse_money, remove_word
from barrelhouse.operators.joins import join_small
from barrelhouse.plans import staging
from barrelhouse.plans.consumption import amount, litres, sale_date
from barrelhouse.plans.deliveries import latest_per_invoice
from barrelhouse.plans.star import build_temperature_dim
from barrelhouse.sources import Warehouse, read_raw

#: A temperature that stands for no reading.
NO_READING = -99.0


def county_key(name: str | Column) -> Column:
    """A county name as sources agree on it: lower case, without apostrophes."""
    return F.lower(F.replace(name if isinstance(name, Column) else F.col(name), F.lit("'"), F.lit("")))


def census_counties(census: DataFrame, measures: list[str], state: str = "Iowa") -> DataFrame:
    """One row per county key of a state, with ``measures`` of its census row."""
    keyed = census.where(F.col("state") == state).groupBy(county_key(remove_word("county", " County")).alias("county_key"))
    return keyed.agg(F.min_by(F.struct(*measures), "county_id").alias("c")).select("county_key", "c.*")


def county_facts(census: DataFrame, crime: DataFrame, state: str = "Iowa") -> DataFrame:
    """One row per county key of a state: census figures, and the crime rate found by county code rather than by name."""
    counties = census_counties(census, ["county_id", "county", "total_pop", "income_per_cap", "poverty"], state)
    rates = crime.groupBy((F.col("fips_st") * 1000 + F.col("fips_cty")).cast("bigint").alias("county_id")).agg(
        F.min("crime_rate_per_100000").alias("crime_rate_per_100000"))
    return counties.join(rates, "county_id", "left")


def monthly_temperature(temperature_dim: DataFrame) -> DataFrame:
    """Mean of a month's readings in the state's weather cities."""
    known = temperature_dim.where(F.col("temperature") != NO_READING)
    return known.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(F.avg(F.col("temperature").cast("double")).alias("temperature"))


def consumption_by_county_month(invoices: DataFrame, counties: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Bottles, litres and amount per county, category and month with the county's figures and the month's temperature.

    Lines are summed before any join; the counties and months that they meet are small tables.
    """
    needed = ["invoice_num", "received_at", "date", "county_name", "category_name", "bottle_sold", "volume_sold_ltr", "sale"]
    sold = sale_date()
    sums = latest_per_invoice(invoices.select(needed)).groupBy(
        county_key("county_name").alias("county_key"), F.upper("category_name").alias("category_name"), F.year(sold).alias("year"), F.month(sold).alias("month")
    ).agg(F.sum("bottle_sold").cast("bigint").alias("bottles"), litres(), amount())
    joined = join_small(join_small(sums, counties, "county_key"), temperatures, ["year", "month"], "left")
    return joined.select("county_id", "category_name", "year", "month", "county", "bottles", "volume_liters", "amount", "total_pop",
                         "income_per_cap", "poverty", "crime_rate_per_100000", "temperature")


def lines_without_county(invoices: DataFrame, counties: DataFrame) -> DataFrame:
    """Current lines, with all their columns, whose county name is missing or not in ``counties``.

    Their numbers are found from three columns first, so whole rows are only shuffled where they belong to such lines.
    """
    current = latest_per_invoice(invoices.select("invoice_num", "received_at", "county_name")).withColumn("county_key", county_key("county_name"))
    lost = join_small(current, counties.select("county_key"), "county_key", "left_anti").select("invoice_num", "received_at")
    return latest_per_invoice(join_small(invoices, lost, ["invoice_num", "received_at"], "left_semi").select(invoices.columns))


def build_consumption_mart(warehouse: Warehouse, invoices: DataFrame, census: DataFrame, crime: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Write ``consumption_mart`` and, for lines that belong to no county, ``consumption_quarantine``; returns the mart.

    Every current line is in exactly one of them. Both become current together.
    """
    counties = county_facts(census, crime).checkpoint()
    months = monthly_temperature(build_temperature_dim(staging.stage_temperature(temperatures)))
    held = warehouse.held()
    held.write_many({"consumption_mart": consumption_by_county_month(invoices, counties, months),
                     "consumption_quarantine": lines_without_county(invoices, counties)})
    held.publish()
    return warehouse.read("consumption_mart")


def most_frequent(lines: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """For each ``key`` the ``value`` on most lines, as ``name``; ties go to the smallest."""
    counts = lines.where(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key, value).agg(F.count("*").alias("n"))
    return counts.groupBy(key).agg(F.min_by(value, F.struct(-F.col("n"), value)).alias(name))


def latest_name(lines: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """For each ``key`` the ``value`` of the latest sale date with one, as ``name``; ties go to the smallest."""
    seen = lines.where(F.col(key).isNotNull()).groupBy(key, value).agg(F.max("sale_date").alias("last"))
    seen = seen.withColumn("age", F.when(F.col(value).isNotNull(), -F.unix_date("last")))
    # Keys whose lines never name them stay, without a name.
    return seen.groupBy(key).agg(F.min_by(value, F.when(F.col("age").isNotNull(), F.struct("age", value))).alias(name))


def conform_invoice_lines(current_lines: DataFrame, census: DataFrame) -> DataFrame:
    """Typed invoice lines with one spelling per county, category and vendor, and gaps filled from the same store or item.

    A line without a known county has the one of most lines of its store; one without a category or vendor has that of most
    lines of its item. ``county_filled``, ``category_filled`` and ``vendor_filled`` mark what was filled in. Categories and
    vendors bear the name last used for their code; lines that stay without a code keep their own. ``current_lines`` has each
    line once. What it is joined with has a row for each county, store, item, category or vendor.
    """
    counties = census_counties(census, ["county_id", "county"]).withColumn("county", remove_word("county", " County"))
    typed = current_lines.select(
        "invoice_num", sale_date().alias("sale_date"), "store_num", county_key("county_name").alias("county_key"), "category",
        F.upper("category_name").alias("category_name"), "vendor_num", "vendor_name", "item_num", "bottle_sold", "volume_sold_ltr", parse_money("sale").alias("amount"))
    lines = join_small(typed, counties.select("county_key", F.col("county_id").alias("own_county")), "county_key", "left")
    found = join_small(lines, most_frequent(lines, "store_num", "own_county", "store_county"), "store_num", "left")
    for code in ("category", "vendor_num"):
        found = join_small(found, most_frequent(lines, "item_num", code, f"item_{code}"), "item_num", "left")
    found = found.withColumns({
        "county_id": F.coalesce("own_county", "store_county"), "county_filled": F.col("own_county").isNull() & F.col("store_county").isNotNull(),
        "category_filled": F.col("category").isNull() & F.col("item_category").isNotNull(), "category": F.coalesce("category", "item_category"),
        "vendor_filled": F.col("vendor_num").isNull() & F.col("item_vendor_num").isNotNull(), "vendor_num": F.coalesce("vendor_num", "item_vendor_num")})
    found = join_small(found, counties.select("county_id", "county"), "county_id", "left")
    for code, own in (("category", "category_name"), ("vendor_num", "vendor_name")):
        found = join_small(found, latest_name(lines, code, own, f"latest_{own}"), code, "left")
        found = found.withColumn(own, F.when(F.col(code).isNull(), F.col(own)).otherwise(F.col(f"latest_{own}")))
    return found.select("invoice_num", "sale_date", "store_num", "county_id", "county", "category", "category_name", "vendor_num", "vendor_name", "item_num",
                        "bottle_sold", "volume_sold_ltr", "amount", "county_filled", "category_filled", "vendor_filled")


def run_conform_invoice_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the current lines as a table, since they are read several times, and the cleaned ones as another."""
    warehouse = staging.fresh_warehouse(spark)
    needed = ["invoice_num", "received_at", "date", "store_num", "county_name", "category", "category_name", "vendor_num", "vendor_name", "item_num",
              "bottle_sold", "volume_sold_ltr", "sale"]
    warehouse.write(latest_per_invoice(read_raw(spark, raw_dir, "liquor_invoices").select(needed)), "invoice_lines")
    warehouse.write(conform_invoice_lines(warehouse.read("invoice_lines"), read_raw(spark, raw_dir, "county_census")), "conformed_invoice_lines")
    return warehouse.read("conformed_invoice_lines")


def run_build_consumption_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    sources = (read_raw(spark, raw_dir, t) for t in ("liquor_invoices", "county_census", "county_crime", "temperature_readings"))
    return build_consumption_mart(staging.fresh_warehouse(spark), *sources)
