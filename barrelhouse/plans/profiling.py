"""Profiling and quality jobs over the four raw datasets.

Each ``run_<name>(spark, raw_dir)`` reads the raw tables from ``raw_dir`` (one
``<table>.parquet`` per raw table) and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from barrelhouse import schemas
from barrelhouse.operators import quality
from barrelhouse.sources import RAW_TABLES, read_raw


def raw_tables(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, raw_dir, name) for name in RAW_TABLES}


def profile_datasets(tables: dict[str, DataFrame], show: bool = True,
                     copy_keys: dict[str, list[str]] | None = None) -> DataFrame:
    """Row count, repeated rows and empty rows per dataset; logs rows, schema and stats.

    The per-dataset displays are independent jobs and run concurrently.
    """
    if show:
        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            shown = [pool.submit(quality.show_profile, name, df, quality.describe_columns({name: df}))
                     for name, df in tables.items()]
        for done in shown:
            done.result()
    return quality.profile_counts(tables, copy_keys)


def run_profile_datasets(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profile_datasets(raw_tables(spark, raw_dir), copy_keys=schemas.RAW_COPY_KEYS)


def run_count_duplicate_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.count_duplicate_rows(raw_tables(spark, raw_dir), schemas.RAW_COPY_KEYS)


def run_count_empty_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.count_empty_rows(raw_tables(spark, raw_dir))


def run_schema_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.schema_report(raw_tables(spark, raw_dir))


def run_describe_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.describe_columns(raw_tables(spark, raw_dir))


def run_preview_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.preview_rows(read_raw(spark, raw_dir, "liquor_invoices"), 5)


def run_check_tables_not_empty(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gate on the four raw inputs; raises naming the first empty one."""
    return quality.check_tables_not_empty(raw_tables(spark, raw_dir), raise_on_empty=True)


def run_validate_text_widths(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.text_width_report(raw_tables(spark, raw_dir), schemas.RAW_TEXT_WIDTHS)


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Remove rows whose columns are all null or NaN; repeats and markers stay."""
    return df.where(~quality.all_missing(df))


def run_drop_empty_temperature_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return drop_empty_rows(read_raw(spark, raw_dir, "temperature_readings"))

