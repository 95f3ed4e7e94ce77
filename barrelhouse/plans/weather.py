"""Weather and consumption: litres by temperature band, correlations, gaps in readings.

Readings come from the temperature dimension (one state's cities). The per-day
temperature table is bounded by days times weather-station cities, so it is joined to
invoice lines as a checked broadcast: lines of other cities are dropped in the scan
tasks and never shuffled.

Each ``run_<name>(spark, raw_dir)`` reads the raw tables from ``raw_dir`` (one
``<table>.parquet`` per raw table) and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelhouse.functions import make_date_strict
from barrelhouse.operators.joins import join_small
from barrelhouse.operators.stats import pearson
from barrelhouse.plans import staging
from barrelhouse.plans.consumption import litres, sale_date
from barrelhouse.plans.star import build_temperature_dim
from barrelhouse.sources import read_raw

NO_READING = -99.0


def daily_temperature(temperature_dim: DataFrame) -> DataFrame:
    """Per (date, city), the mean of its distinct readings other than the -99.0 marker."""
    readings = (temperature_dim
                .where(F.col("temperature").isNotNull() & (F.col("temperature") != NO_READING))
                .select("date", "city", "temperature").distinct())
    return readings.groupBy("date", "city").agg(
        F.avg(F.col("temperature").cast("double")).alias("temperature"))


def _lines_with_temperature(invoices: DataFrame, temperature_dim: DataFrame) -> DataFrame:
    lines = invoices.select(sale_date().alias("date"), "city", "category_name", "volume_sold_ltr")
    daily = daily_temperature(temperature_dim)
    return join_small(lines, daily, ["date", "city"])


def consumption_by_temperature(invoices: DataFrame, temperature_dim: DataFrame,
                               band_width: int = 10) -> DataFrame:
    """Litres per category and temperature band (``floor(t / width) * width``)."""
    joined = _lines_with_temperature(invoices, temperature_dim)
    band = (F.floor(F.col("temperature") / band_width) * band_width).cast("int")
    return joined.groupBy("category_name", band.alias("band")).agg(litres())


def weekday_temperature_volume(invoices: DataFrame, temperature_dim: DataFrame,
                               band_width: int = 10) -> DataFrame:
    """Litres and lines per weekday (Sunday = 1) and temperature band in weather-station cities.

    Separates the weekly shopping rhythm from the weather: each cell compares days of the
    same weekday at different temperatures.
    """
    joined = _lines_with_temperature(invoices, temperature_dim)
    band = (F.floor(F.col("temperature") / band_width) * band_width).cast("int")
    return joined.groupBy(F.dayofweek("date").alias("dayofweek"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("lines"), litres(),
        F.count_distinct("date", "city").alias("city_days"))


def temperature_volume_correlation(invoices: DataFrame, temperature_dim: DataFrame) -> DataFrame:
    """Per weather-station city: days with both sales and a reading, and their correlation."""
    joined = _lines_with_temperature(invoices, temperature_dim)
    days = joined.groupBy("city", "date").agg(
        F.sum("volume_sold_ltr").cast("double").alias("liters"),
        F.first("temperature").alias("temperature"))
    per_city = days.groupBy("city").agg(
        F.count(F.lit(1)).alias("days"), pearson("temperature", "liters").alias("correlation"))
    cities = daily_temperature(temperature_dim).select("city").distinct()
    return (cities.join(per_city, "city", "left")
            .select("city", F.coalesce("days", F.lit(0)).alias("days"), "correlation"))


def category_temperature_sensitivity(invoices: DataFrame, temperature_dim: DataFrame) -> DataFrame:
    """Per category, the least-squares line of daily litres on temperature.

    Points are the (date, city) pairs with a reading and at least one sale; a category's
    litres are 0 on pairs where it sold nothing. Those zeros add nothing to the sums of
    ``y`` and ``(x - mean) * y``, so each category needs only its own pairs plus the
    pair-level moments of ``x`` (three numbers, computed once).
    """
    joined = _lines_with_temperature(invoices, temperature_dim)
    by_pair = joined.groupBy("date", "city", "category_name").agg(
        F.sum("volume_sold_ltr").cast("double").alias("y"), F.first("temperature").alias("x"))
    pairs = by_pair.groupBy("date", "city").agg(F.first("x").alias("x"))
    moments = pairs.agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean_x"),
                        F.var_pop("x").alias("var_x"), F.min("x").alias("min_x"),
                        F.max("x").alias("max_x")).first()
    n = moments["n"]
    defined = n >= 2 and moments["min_x"] < moments["max_x"]
    mean_x = moments["mean_x"] if n else 0.0
    sxx = (moments["var_x"] or 0.0) * n
    sums = by_pair.groupBy("category_name").agg(
        F.sum("y").alias("sum_y"), F.sum((F.col("x") - F.lit(mean_x)) * F.col("y")).alias("sxy"))
    slope = F.col("sxy") / F.lit(sxx) if defined else F.lit(None).cast("double")
    intercept = (F.col("sum_y") / F.lit(n) - slope * F.lit(mean_x)) if defined else F.lit(None).cast("double")
    return sums.select("category_name", F.lit(n).cast("bigint").alias("pairs"),
                       slope.alias("slope"), intercept.alias("intercept"))


def temperature_gap_report(readings: DataFrame) -> DataFrame:
    """Per place, its span of usable readings, days with one and days without."""
    usable_date = make_date_strict("year", "month", "day", strict=False)
    usable = (readings.where(F.col("city").isNotNull() & F.col("temperature").isNotNull()
                             & (F.col("temperature") != NO_READING))
              .withColumn("_date", usable_date).where(F.col("_date").isNotNull()))
    spans = usable.groupBy("country", "state", "city").agg(
        F.min("_date").alias("first_date"), F.max("_date").alias("last_date"),
        F.count_distinct("_date").alias("days_with_reading"))
    span_days = F.datediff("last_date", "first_date") + 1
    return spans.withColumn("missing_days", (span_days - F.col("days_with_reading")).cast("bigint"))


def _temperature_dim(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_temperature_dim(staging.stage_temperature(read_raw(spark, raw_dir, "temperature_readings")))


def run_consumption_by_temperature(spark: SparkSession, raw_dir: str) -> DataFrame:
    return consumption_by_temperature(read_raw(spark, raw_dir, "liquor_invoices"),
                                      _temperature_dim(spark, raw_dir))


def run_weekday_temperature_volume(spark: SparkSession, raw_dir: str) -> DataFrame:
    return weekday_temperature_volume(read_raw(spark, raw_dir, "liquor_invoices"),
                                      _temperature_dim(spark, raw_dir))


def run_temperature_volume_correlation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return temperature_volume_correlation(read_raw(spark, raw_dir, "liquor_invoices"),
                                          _temperature_dim(spark, raw_dir))


def run_category_temperature_sensitivity(spark: SparkSession, raw_dir: str) -> DataFrame:
    return category_temperature_sensitivity(read_raw(spark, raw_dir, "liquor_invoices"),
                                            _temperature_dim(spark, raw_dir))


def run_temperature_gap_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return temperature_gap_report(read_raw(spark, raw_dir, "temperature_readings"))
