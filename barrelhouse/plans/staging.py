"""Typed staging of the four raw sources.

Each ``stage_*`` function types a raw DataFrame into its staging schema; ``load_*``
functions also write the staging table into a :class:`Warehouse`. Typing is strict: a
date that does not parse or a number that does not fit fails the job, and because the
warehouse only makes a version current once it is complete, the table then keeps its
previous rows.

Each ``run_<name>(spark, raw_dir)`` reads the raw tables from ``raw_dir`` (one
``<table>.parquet`` per raw table) and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barrelhouse import schemas
from barrelhouse.functions import parse_us_date, to_int_strict
from barrelhouse.sources import Warehouse, read_raw
from barrelhouse.sources.csv import read_csv_by_position
from barrelhouse.sources.json import read_json_lines
from barrelhouse.session import new_work_dir

# Census and crime files as delivered: whole numbers as bigint/int, measures as double.
RAW_CENSUS_TEXT = schemas.schema_from_pairs(
    [(f.name, "bigint" if f.name == "county_id" else
      ("double" if f.dataType.typeName() == "decimal" else f.dataType.simpleString()))
     for f in schemas.STAGING_CENSUS.fields])
RAW_CRIME_TEXT = schemas.schema_from_pairs(
    [(f.name, "double" if f.dataType.typeName() == "decimal" else f.dataType.simpleString())
     for f in schemas.STAGING_CRIME.fields])


def type_sales_lines(lines: DataFrame) -> DataFrame:
    """Type the 24 invoice-line columns into the ``staging_liquor_sales`` schema.

    Text (money included) is kept byte for byte; the date is parsed month-first; whole
    numbers narrow to int with an overflow check; litres and gallons keep two decimals.
    """
    out = []
    for field in schemas.STAGING_LIQUOR_SALES.fields:
        if field.name == "date":
            out.append(parse_us_date(F.col("date"), "date").alias("date"))
        else:
            out.append(_narrow(lines, field.name, field.dataType))
    return lines.select(*out)


def stage_liquor_sales(invoices: DataFrame) -> DataFrame:
    """One staged row per raw invoice row (repeats kept); delivery columns dropped."""
    return type_sales_lines(invoices.select(*schemas.RAW_SALES_TEXT.fieldNames()))


def _narrow(df: DataFrame, name: str, target) -> Column:
    """Cast to the staging type; whole numbers wider than int get an overflow check."""
    col = F.col(name)
    source = df.schema[name].dataType
    if isinstance(target, T.IntegerType) and not isinstance(source, (T.IntegerType, T.ShortType, T.ByteType)):
        return to_int_strict(col, name).alias(name)
    return col.cast(target).alias(name)


def stage_census(census: DataFrame) -> DataFrame:
    """County census rows for all states, counts as int and percentages as decimal(4,1)."""
    return census.select(*[_narrow(census, f.name, f.dataType) for f in schemas.STAGING_CENSUS.fields])


def stage_crime(crime: DataFrame) -> DataFrame:
    """County crime rows; the rate rounds half away from zero to one decimal."""
    out = []
    for field in schemas.STAGING_CRIME.fields:
        if field.name == "crime_rate_per_100000":
            out.append(F.round(F.col(field.name), 1).cast(field.dataType).alias(field.name))
        else:
            out.append(_narrow(crime, field.name, field.dataType))
    return crime.select(*out)


def stage_temperature(readings: DataFrame) -> DataFrame:
    """Temperature records as delivered, repeats, markers and empty records kept."""
    return readings.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                             for f in schemas.STAGING_TEMPERATURE.fields])


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered invoice CSV files (24 columns, any header names) by position."""
    return read_csv_by_position(spark, path, schemas.RAW_SALES_TEXT, multi_line=True)


def read_temperature_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read temperature CSV files (8 columns, any header names) by position."""
    return read_csv_by_position(spark, path, schemas.STAGING_TEMPERATURE, multi_line=False)


def read_temperature_json(spark: SparkSession, path: str) -> DataFrame:
    """Read temperature JSON records; keys match column names exactly."""
    return read_json_lines(spark, path, schemas.STAGING_TEMPERATURE)


def load_liquor_sales(warehouse: Warehouse, invoices: DataFrame) -> str:
    return warehouse.write(stage_liquor_sales(invoices), "staging_liquor_sales")


def load_liquor_sales_csv(warehouse: Warehouse, path: str) -> str:
    lines = read_sales_csv(warehouse.spark, path)
    return warehouse.write(type_sales_lines(lines), "staging_liquor_sales")


def read_census_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read census CSV files by position into the raw census column types."""
    return read_csv_by_position(spark, path, RAW_CENSUS_TEXT, multi_line=False)


def read_crime_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read crime CSV files by position into the raw crime column types."""
    return read_csv_by_position(spark, path, RAW_CRIME_TEXT, multi_line=False)


def load_census_csv(warehouse: Warehouse, path: str) -> str:
    return load_census(warehouse, read_census_csv(warehouse.spark, path))


def load_crime_csv(warehouse: Warehouse, path: str) -> str:
    return load_crime(warehouse, read_crime_csv(warehouse.spark, path))


def load_census(warehouse: Warehouse, census: DataFrame) -> str:
    return warehouse.write(stage_census(census), "staging_census")


def load_crime(warehouse: Warehouse, crime: DataFrame) -> str:
    return warehouse.write(stage_crime(crime), "staging_crime")


def load_temperature(warehouse: Warehouse, readings: DataFrame) -> str:
    return warehouse.write(stage_temperature(readings), "staging_temperature")


def load_temperature_json(warehouse: Warehouse, path: str) -> str:
    return load_temperature(warehouse, read_temperature_json(warehouse.spark, path))


def load_temperature_csv(warehouse: Warehouse, path: str) -> str:
    return load_temperature(warehouse, read_temperature_csv(warehouse.spark, path))


def fresh_warehouse(spark: SparkSession, name: str = "warehouse") -> Warehouse:
    """A new, empty warehouse under the session's shared folder."""
    return Warehouse(spark, new_work_dir(spark, name))


def run_stage_liquor_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage the raw invoice lines of ``raw_dir`` and return the staged table."""
    wh = fresh_warehouse(spark)
    load_liquor_sales(wh, read_raw(spark, raw_dir, "liquor_invoices"))
    return wh.read("staging_liquor_sales")


def run_stage_census(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark)
    load_census(wh, read_raw(spark, raw_dir, "county_census"))
    return wh.read("staging_census")


def run_stage_crime(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark)
    load_crime(wh, read_raw(spark, raw_dir, "county_crime"))
    return wh.read("staging_crime")
