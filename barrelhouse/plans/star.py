"""Star-schema builders: one sales fact and five dimensions from the staging tables.

Dimensions are the distinct attribute combinations seen in staging, exactly as loaded:
a renamed store or repriced item gives several rows for one key (``plans.deliveries``
keeps one row per key). Each builder is a pure DataFrame function; ``write_star`` stores
the results in a :class:`Warehouse`.

Each ``run_<name>(spark, raw_dir)`` reads the raw tables from ``raw_dir`` (one
``<table>.parquet`` per raw table) and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelhouse.functions import (
    check_width,
    date_parts,
    make_date_strict,
    parse_money,
    round_half_up_int,
    strip_suffix,
    weekday_zero_based,
)
from barrelhouse.operators.joins import join_small
from barrelhouse.operators.keys import add_sequential_id
from barrelhouse.plans import staging
from barrelhouse.sources import Warehouse, read_raw

FACT_ORDER = ["date", "store_id", "brand_id", "item_id", "sold_count", "volume_sold",
              "sales", "county", "city"]
CENSUS_MEASURES = ["total_pop", "men", "women", "hispanic", "white", "black", "native",
                   "asian", "pacific", "voting_age_citizen", "income", "income_per_cap",
                   "poverty", "child_poverty", "unemployment"]


def fact_rows(staged_sales: DataFrame) -> DataFrame:
    """Fact columns of each staged line, before the key is assigned."""
    return staged_sales.select(
        F.col("date"),
        F.col("store_num").alias("store_id"),
        F.col("vendor_num").alias("brand_id"),
        F.col("item_num").alias("item_id"),
        F.col("bottle_sold").alias("sold_count"),
        round_half_up_int("volume_sold_ltr").alias("volume_sold"),
        parse_money("sale").alias("sales"),
        F.col("county_name").alias("county"),
        F.col("city"),
    )


def build_sales_fact(staged_sales: DataFrame, first_id: int = 0) -> DataFrame:
    """One fact per staged line with ``sales_id`` numbered from ``first_id`` without gaps.

    Ids follow the fact columns in ascending order (nulls first), so a rebuild on the same
    input gives the same ids; rows equal in every column share their ids in any order.
    """
    rows = fact_rows(staged_sales)
    order = [F.col(c).asc_nulls_first() for c in FACT_ORDER]
    numbered = add_sequential_id(rows, order, id_col="sales_id", start=first_id)
    return numbered.select("sales_id", *FACT_ORDER)


def build_store_dim(staged_sales: DataFrame) -> DataFrame:
    """Distinct store attribute combinations; a zip longer than 5 characters fails."""
    return staged_sales.select(
        F.col("store_num").alias("store_id"),
        "store_name", "address", "city",
        check_width("zip", 5, "zip_code").alias("zip_code"),
        F.col("county_name").alias("county"),
    ).distinct()


def build_item_dim(staged_sales: DataFrame) -> DataFrame:
    """Distinct item, vendor and parsed price combinations."""
    return staged_sales.select(
        F.col("item_num").alias("item_id"),
        F.col("vendor_num").alias("brand_id"),
        "item_name",
        F.col("vendor_name").alias("brand_name"),
        "bottle_volume",
        parse_money("state_bottle_cost").alias("state_bottle_cost"),
        parse_money("state_bottle_retail").alias("state_bottle_retail"),
    ).distinct()


def build_time_dim(staged_sales: DataFrame) -> DataFrame:
    """The sale dates that occur, with year, month, day and weekday (Sunday = 0)."""
    dates = staged_sales.select("date").where(F.col("date").isNotNull()).distinct()
    parts = date_parts("date")
    return dates.select("date", parts["year"].alias("year"), parts["month"].alias("month"),
                        parts["day"].alias("day"), weekday_zero_based("date").alias("weekday"))


def build_temperature_dim(staged_temperature: DataFrame, country: str = "US",
                          state: str = "Iowa") -> DataFrame:
    """Distinct (date, city, temperature) of one state's readings, markers kept.

    Only kept rows build a date, so impossible dates elsewhere never fail the job; an
    impossible date or a city longer than 25 characters in a kept row does.
    """
    kept = staged_temperature.where((F.col("country") == country) & (F.col("state") == state))
    return kept.select(
        make_date_strict("year", "month", "day").alias("date"),
        check_width("city", 25).alias("city"),
        "temperature",
    ).distinct()


def join_census_crime(staged_census: DataFrame, staged_crime: DataFrame,
                      state: str = "Iowa", state_code: str = "IA") -> DataFrame:
    """Pairs of one state's census and crime rows whose shortened county names match.

    Census names drop their last 7 characters (`` County``) and crime names their last 11
    (`` County, IA``); the match is exact. Both sides are county-sized, so the crime side
    is broadcast after a size check.
    """
    census = (staged_census.where(F.col("state") == state)
              .withColumn("_key", strip_suffix("county", 7)))
    crime = (staged_crime.where(F.col("county_name").endswith(state_code))
             .select(strip_suffix("county_name", 11).alias("_key"),
                     F.col("county_name").alias("crime_county_name"), "crime_rate_per_100000"))
    return join_small(census, crime, "_key").withColumnRenamed("_key", "county_key")


def build_county_census_dim(staged_census: DataFrame, staged_crime: DataFrame,
                            state: str = "Iowa", state_code: str = "IA") -> DataFrame:
    """One state's census measures joined with the county crime rate.

    ``county`` is the shortened census name; a county missing on either side is left out.
    """
    pairs = join_census_crime(staged_census, staged_crime, state, state_code)
    return pairs.select(F.col("county_key").alias("county"), *CENSUS_MEASURES,
                        "crime_rate_per_100000").distinct()


def write_star(warehouse: Warehouse, country: str = "US", state: str = "Iowa",
               state_code: str = "IA") -> dict[str, int]:
    """Fill the five dimensions (concurrently), then the fact, from the staging tables.

    Returns the number of rows written to each table, counted during the writes.
    """
    sales = warehouse.read("staging_liquor_sales")
    frames = {
        "store_dim": build_store_dim(sales),
        "item_dim": build_item_dim(sales),
        "time_dim": build_time_dim(sales),
        "temperature_dim": build_temperature_dim(warehouse.read("staging_temperature"), country, state),
        "county_census_dim": build_county_census_dim(warehouse.read("staging_census"),
                                                     warehouse.read("staging_crime"), state, state_code),
    }
    # The dimensions are independent of each other, so they are written concurrently.
    written = warehouse.write_many(frames)
    written["sales_fact"] = warehouse.write_counted(build_sales_fact(sales), "sales_fact")
    return written


def _staged_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = staging.fresh_warehouse(spark)
    staging.load_liquor_sales(wh, read_raw(spark, raw_dir, "liquor_invoices"))
    return wh.read("staging_liquor_sales")


def _build_and_write(spark: SparkSession, frame: DataFrame, table: str) -> DataFrame:
    wh = staging.fresh_warehouse(spark)
    wh.write(frame, table)
    return wh.read(table)


def run_build_sales_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage the invoice lines, build the fact and return the written table."""
    return _build_and_write(spark, build_sales_fact(_staged_sales(spark, raw_dir)), "sales_fact")


def run_build_store_dim(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _build_and_write(spark, build_store_dim(_staged_sales(spark, raw_dir)), "store_dim")


def run_build_item_dim(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _build_and_write(spark, build_item_dim(_staged_sales(spark, raw_dir)), "item_dim")


def run_build_time_dim(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _build_and_write(spark, build_time_dim(_staged_sales(spark, raw_dir)), "time_dim")


def run_build_temperature_dim(spark: SparkSession, raw_dir: str) -> DataFrame:
    staged = staging.stage_temperature(read_raw(spark, raw_dir, "temperature_readings"))
    return _build_and_write(spark, build_temperature_dim(staged), "temperature_dim")


def run_build_county_census_dim(spark: SparkSession, raw_dir: str) -> DataFrame:
    census = staging.stage_census(read_raw(spark, raw_dir, "county_census"))
    crime = staging.stage_crime(read_raw(spark, raw_dir, "county_crime"))
    return _build_and_write(spark, build_county_census_dim(census, crime), "county_census_dim")
