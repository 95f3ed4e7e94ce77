"""Consumption analytics over raw invoice lines.

Litres sold (``volume_sold_ltr``) is the measure. Every query aggregates before it
shuffles: Spark's partial aggregation collapses each task's rows per group first, so a
store or county holding a large share of all lines costs no more in the shuffle than
any other. Joins to census data happen after aggregation, or against a checked-small
county table, so the invoice lines themselves are never shuffled for a join.

Each ``run_<name>(spark, raw_dir)`` reads the raw tables from ``raw_dir`` (one
``<table>.parquet`` per raw table) and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelhouse.functions import (
    parse_money,
    parse_us_date,
    per_capita,
    remove_word,
    safe_ratio,
    weekday_one_based,
)
from barrelhouse.operators.joins import join_small
from barrelhouse.operators.relational import top_k
from barrelhouse.sources import read_raw

RANKED_DIMENSIONS = ("county_name", "city", "category_name", "vendor_name")


def sale_date(c: str = "date") -> Column:
    """The invoice's sale date parsed from month-first text; bad text fails the job."""
    return parse_us_date(F.col(c), c)


def litres(alias: str = "volume_liters") -> Column:
    """Exact litres: a decimal sum, so no rounding drifts with the number of rows."""
    return F.sum("volume_sold_ltr").alias(alias)


def amount(alias: str = "amount") -> Column:
    """Exact sum of the line amounts parsed from money text."""
    return F.sum(parse_money("sale")).alias(alias)


def lines(alias: str = "lines") -> Column:
    return F.count(F.lit(1)).alias(alias)


def top_volume_by_dimension(invoices: DataFrame, dimensions=RANKED_DIMENSIONS,
                            k: int = 10) -> DataFrame:
    """The ``k`` largest groups by litres of each dimension column, ranked 1..k.

    One scan unpivots the dimension columns so a single aggregation serves all of them.
    Ties go to the smaller value, null first.
    """
    dims = list(dimensions)
    long = invoices.select("volume_sold_ltr", *[F.col(d).cast("string") for d in dims]).unpivot(
        ["volume_sold_ltr"], dims, "dimension", "value")
    totals = long.groupBy("dimension", "value").agg(litres())
    ranked = top_k(totals, k, [F.desc("volume_liters"), F.asc_nulls_first("value")], ["dimension"])
    return ranked.select("dimension", "rank", "value", "volume_liters")


def add_calendar_columns(invoices: DataFrame) -> DataFrame:
    """Every line plus its parsed sale date, year, month and weekday (Sunday = 1)."""
    return (invoices.withColumn("sale_date", sale_date())
            .withColumns({"year": F.year("sale_date"), "month": F.month("sale_date"),
                          "dayofweek": weekday_one_based("sale_date")}))


def volume_by_month(invoices: DataFrame) -> DataFrame:
    """Litres by calendar month, all years pooled, in month order."""
    return (invoices.groupBy(F.month(sale_date()).alias("month")).agg(litres())
            .orderBy("month"))


def weekday_volume(invoices: DataFrame) -> DataFrame:
    """Lines and litres by day of week (Sunday = 1)."""
    return invoices.groupBy(weekday_one_based(sale_date()).alias("dayofweek")).agg(
        lines(), litres())


def _county_key(c: str, normalize: bool) -> Column:
    col = F.col(c)
    return F.upper(F.trim(col)) if normalize else col


def census_counties(census: DataFrame, state: str = "Iowa", word: str = " County",
                    normalize: bool = False) -> DataFrame:
    """One state's census counties keyed by name without the word `` County``.

    With ``normalize`` the key is trimmed and upper-cased, so invoice spellings that differ
    only in case or surrounding spaces still match; invoice names are normalised the same way.
    """
    name = remove_word("county", word)
    key = F.upper(F.trim(name)) if normalize else name
    return census.where(F.col("state") == state).select(
        key.alias("county"), "county_id", "total_pop", "income_per_cap")


def per_capita_by_county(invoices: DataFrame, census: DataFrame, state: str = "Iowa",
                         normalize: bool = False) -> DataFrame:
    """Litres and litres per resident of every county matched to the census.

    Names match exactly by default; ``normalize`` compares them trimmed and upper-cased.
    Lines are summed per county name first; only those totals meet the census table.
    Unmatched names (other spellings, null) drop out.
    """
    totals = (invoices.where(F.col("county_name").isNotNull())
              .groupBy(_county_key("county_name", normalize).alias("county_name")).agg(litres()))
    counties = census_counties(census, state, normalize=normalize)
    joined = join_small(totals, counties, totals["county_name"] == counties["county"])
    return joined.select(
        "county", "total_pop", "income_per_cap", "volume_liters",
        per_capita("volume_liters", "total_pop").alias("volume_per_capita"))


def per_capita_vs_income(invoices: DataFrame, census: DataFrame, state: str = "Iowa",
                         normalize: bool = False) -> DataFrame:
    """Every matched county, most litres per resident first (nulls last), ties by name."""
    return per_capita_by_county(invoices, census, state, normalize).orderBy(
        F.desc_nulls_last("volume_per_capita"), F.asc("county"))


def top_counties_per_capita(invoices: DataFrame, census: DataFrame, state: str = "Iowa",
                            k: int = 10, normalize: bool = False) -> DataFrame:
    """The ``k`` counties buying the most litres per resident over the whole period."""
    return per_capita_vs_income(invoices, census, state, normalize).limit(k)


def enrich_sales_with_census(invoices: DataFrame, census: DataFrame, state: str = "Iowa",
                             normalize: bool = False) -> DataFrame:
    """Each line whose county matches a census county, plus its id, population and income."""
    counties = census_counties(census, state, normalize=normalize).select(
        F.col("county").alias("_census_county"), "county_id", "total_pop", "income_per_cap")
    key = _county_key("county_name", normalize)
    joined = join_small(invoices, counties, key == counties["_census_county"])
    return joined.drop("_census_county")


def category_mix_by_income_band(invoices: DataFrame, census: DataFrame, state: str = "Iowa",
                                band_width: int = 5000) -> DataFrame:
    """Each category's share of litres within bands of county income per head.

    Lines are summed per county name and category first; only those totals meet the
    census counties (exact name match). ``band`` is the lower edge of the income band.
    """
    totals = (invoices.where(F.col("county_name").isNotNull())
              .groupBy("county_name", "category_name").agg(litres()))
    counties = census_counties(state=state, census=census).where(F.col("income_per_cap").isNotNull())
    joined = join_small(totals, counties, totals["county_name"] == counties["county"])
    band = (F.floor(F.col("income_per_cap") / band_width) * band_width).cast("int").alias("income_band")
    mix = joined.groupBy(band, "category_name").agg(F.sum("volume_liters").alias("volume_liters"))
    band_total = F.sum("volume_liters").over(Window.partitionBy("income_band"))
    return mix.withColumn("share", safe_ratio("volume_liters", band_total))


def county_per_capita_by_year(invoices: DataFrame, census: DataFrame,
                              state: str = "Iowa") -> DataFrame:
    """Litres and litres per resident per matched county and sale year."""
    totals = (invoices.where(F.col("county_name").isNotNull())
              .groupBy("county_name", F.year(sale_date()).alias("year")).agg(litres()))
    counties = census_counties(census, state)
    joined = join_small(totals, counties, totals["county_name"] == counties["county"])
    return joined.select("county", "year", "volume_liters",
                         per_capita("volume_liters", "total_pop").alias("volume_per_capita"))


def yearly_volume_by_county(invoices: DataFrame) -> DataFrame:
    """Lines, litres and amount per county name and sale year (null county is a group)."""
    return invoices.groupBy("county_name", F.year(sale_date()).alias("year")).agg(
        lines(), litres(), amount())


def monthly_sales_by_store(invoices: DataFrame) -> DataFrame:
    """Lines, bottles, litres and amount per store and sale month."""
    d = sale_date()
    return invoices.groupBy("store_num", F.year(d).alias("year"), F.month(d).alias("month")).agg(
        lines(), F.sum("bottle_sold").cast("bigint").alias("bottles"), litres(), amount())


def category_share_by_county(invoices: DataFrame) -> DataFrame:
    """Each category's share of its county's litres (shares of a county sum to 1)."""
    totals = invoices.groupBy("county_name", "category_name").agg(litres())
    county_total = F.sum("volume_liters").over(Window.partitionBy("county_name"))
    return totals.withColumn("share", safe_ratio("volume_liters", county_total))


def top_items_per_county(invoices: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` items with the most litres in each named county, ties to the smaller item."""
    totals = (invoices.where(F.col("county_name").isNotNull())
              .groupBy("county_name", "item_num").agg(litres()))
    ranked = top_k(totals, k, [F.desc("volume_liters"), F.asc("item_num")], ["county_name"])
    return ranked.select("county_name", "rank", "item_num", "volume_liters")


def store_rank_within_county(invoices: DataFrame) -> DataFrame:
    """Stores ranked by litres within each county spelling, ties to the smaller store."""
    totals = (invoices.where(F.col("county_name").isNotNull())
              .groupBy("county_name", "store_num").agg(litres()))
    order = Window.partitionBy("county_name").orderBy(F.desc("volume_liters"), F.asc("store_num"))
    return totals.withColumn("rank", F.row_number().over(order).cast("int"))


def vendor_revenue_by_year(invoices: DataFrame) -> DataFrame:
    """Amount, bottles and litres per vendor and sale year (null vendor is a group)."""
    return invoices.groupBy("vendor_num", F.year(sale_date()).alias("year")).agg(
        amount(), F.sum("bottle_sold").cast("bigint").alias("bottles"), litres())


def gross_margin_by_vendor(invoices: DataFrame) -> DataFrame:
    """Retail amount, bottle cost and their difference per vendor and sale year."""
    cost = F.sum(F.col("bottle_sold") * parse_money("state_bottle_cost"))
    grouped = invoices.groupBy("vendor_num", F.year(sale_date()).alias("year")).agg(
        amount(), cost.cast("decimal(18,2)").alias("cost"))
    return grouped.withColumn("margin", (F.col("amount") - F.col("cost")).cast("decimal(18,2)"))


def price_per_liter_by_category(invoices: DataFrame) -> DataFrame:
    """Amount over litres per category; null where no litres were sold."""
    grouped = invoices.groupBy("category_name").agg(amount(), litres())
    return grouped.withColumn("price_per_liter", safe_ratio("amount", "volume_liters"))


def rolling_30_day_volume_by_county(invoices: DataFrame, days: int = 30) -> DataFrame:
    """Per county and sale day, litres over the ``days`` days ending that day.

    Lines are summed per county and day first, so the window runs over at most one row
    per calendar day of each county.
    """
    daily = (invoices.where(F.col("county_name").isNotNull())
             .groupBy("county_name", sale_date().alias("date")).agg(litres("daily_liters")))
    span = (Window.partitionBy("county_name").orderBy(F.unix_date("date"))
            .rangeBetween(-(days - 1), 0))
    return daily.select("county_name", "date",
                        F.sum("daily_liters").over(span).cast("decimal(22,2)").alias("volume_liters_30d"))


def year_over_year_growth_by_category(invoices: DataFrame) -> DataFrame:
    """Yearly litres per category with the year before and the growth against it."""
    yearly = invoices.groupBy("category_name", F.year(sale_date()).alias("year")).agg(litres())
    prior = yearly.select(F.col("category_name").alias("_cat"), (F.col("year") + 1).alias("_year"),
                          F.col("volume_liters").alias("prior_volume_liters"))
    cond = yearly["category_name"].eqNullSafe(prior["_cat"]) & (yearly["year"] == prior["_year"])
    joined = yearly.join(prior, cond, "left").drop("_cat", "_year")
    growth = F.when(F.col("prior_volume_liters") != 0,
                    F.col("volume_liters").cast("double") / F.col("prior_volume_liters").cast("double") - 1)
    return joined.withColumn("growth", growth)


def repriced_items(invoices: DataFrame) -> DataFrame:
    """Items whose state bottle cost took more than one value within a sale year."""
    cost = parse_money("state_bottle_cost")
    grouped = invoices.groupBy("item_num", F.year(sale_date()).alias("year")).agg(
        F.count_distinct(cost).alias("distinct_costs"),
        F.min(cost).alias("min_cost"), F.max(cost).alias("max_cost"))
    return grouped.where(F.col("distinct_costs") > 1)


def orphan_sales_counties(invoices: DataFrame, county_dim: DataFrame) -> DataFrame:
    """County names on lines that match no county of the county dimension."""
    totals = (invoices.where(F.col("county_name").isNotNull())
              .groupBy("county_name").agg(lines(), litres()))
    known = county_dim.select(F.col("county").alias("_county")).distinct()
    return join_small(totals, known, totals["county_name"] == known["_county"], "left_anti")


def _invoices(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_raw(spark, raw_dir, "liquor_invoices")


def _census(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_raw(spark, raw_dir, "county_census")


def run_top_volume_by_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    return top_volume_by_dimension(_invoices(spark, raw_dir))


def run_add_calendar_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    return add_calendar_columns(_invoices(spark, raw_dir))


def run_volume_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return volume_by_month(_invoices(spark, raw_dir))


def run_weekday_volume(spark: SparkSession, raw_dir: str) -> DataFrame:
    return weekday_volume(_invoices(spark, raw_dir))


def run_top_counties_per_capita(spark: SparkSession, raw_dir: str) -> DataFrame:
    return top_counties_per_capita(_invoices(spark, raw_dir), _census(spark, raw_dir))


def run_per_capita_vs_income(spark: SparkSession, raw_dir: str) -> DataFrame:
    return per_capita_vs_income(_invoices(spark, raw_dir), _census(spark, raw_dir))


def run_enrich_sales_with_census(spark: SparkSession, raw_dir: str) -> DataFrame:
    return enrich_sales_with_census(_invoices(spark, raw_dir), _census(spark, raw_dir))


def run_category_mix_by_income_band(spark: SparkSession, raw_dir: str) -> DataFrame:
    return category_mix_by_income_band(_invoices(spark, raw_dir), _census(spark, raw_dir))


def run_county_per_capita_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    return county_per_capita_by_year(_invoices(spark, raw_dir), _census(spark, raw_dir))


def run_yearly_volume_by_county(spark: SparkSession, raw_dir: str) -> DataFrame:
    return yearly_volume_by_county(_invoices(spark, raw_dir))


def run_monthly_sales_by_store(spark: SparkSession, raw_dir: str) -> DataFrame:
    return monthly_sales_by_store(_invoices(spark, raw_dir))


def run_category_share_by_county(spark: SparkSession, raw_dir: str) -> DataFrame:
    return category_share_by_county(_invoices(spark, raw_dir))


def run_top_items_per_county(spark: SparkSession, raw_dir: str) -> DataFrame:
    return top_items_per_county(_invoices(spark, raw_dir))


def run_store_rank_within_county(spark: SparkSession, raw_dir: str) -> DataFrame:
    return store_rank_within_county(_invoices(spark, raw_dir))


def run_vendor_revenue_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    return vendor_revenue_by_year(_invoices(spark, raw_dir))


def run_gross_margin_by_vendor(spark: SparkSession, raw_dir: str) -> DataFrame:
    return gross_margin_by_vendor(_invoices(spark, raw_dir))


def run_price_per_liter_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return price_per_liter_by_category(_invoices(spark, raw_dir))


def run_rolling_30_day_volume_by_county(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rolling_30_day_volume_by_county(_invoices(spark, raw_dir))


def run_year_over_year_growth_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return year_over_year_growth_by_category(_invoices(spark, raw_dir))


def run_repriced_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return repriced_items(_invoices(spark, raw_dir))
