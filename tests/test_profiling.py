import datetime as dt
import math
import re

import pandas as pd
import pytest

from barrelhouse.operators import quality
from barrelhouse.plans import profiling

RUNNERS = {
    "count_duplicate_rows": profiling.run_count_duplicate_rows,
    "count_empty_rows": profiling.run_count_empty_rows,
    "profile_datasets": profiling.run_profile_datasets,
    "check_tables_not_empty": profiling.run_check_tables_not_empty,
    "validate_text_widths": profiling.run_validate_text_widths,
    "drop_empty_temperature_rows": profiling.run_drop_empty_temperature_rows,
}


def test_duplicates_and_empty_rows_on_small_input(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), (None, None), (None, float("nan")),
                                ("", None)], "s string, x double")
    dup = quality.count_duplicate_rows({"t": df}).collect()[0]
    empty = quality.count_empty_rows({"t": df}).collect()[0]
    assert dup["duplicate_rows"] == 1
    assert empty["empty_rows"] == 2
    empty_table = spark.createDataFrame([], "s string")
    assert quality.count_duplicate_rows({"e": empty_table}).collect()[0]["duplicate_rows"] == 0


def test_schema_report_types(spark, sf001):
    rows = profiling.run_schema_report(spark, sf001).collect()
    by_col = {(r.table_name, r.column_name): r for r in rows}
    assert by_col[("liquor_invoices", "invoice_num")].position == 1
    assert by_col[("liquor_invoices", "received_at")].data_type == "timestamp_ntz"
    assert by_col[("liquor_invoices", "volume_sold_ltr")].data_type == "decimal(12,2)"
    assert by_col[("county_census", "county_id")].data_type == "bigint"
    assert by_col[("temperature_readings", "temperature")].data_type == "decimal(4,1)"
    assert all(r.nullable for r in rows)
    assert len(rows) == 26 + 8 + 37 + 24


def _brute_describe(pdf: pd.DataFrame, column: str, numeric_text: bool):
    values = pdf[column].dropna()
    if numeric_text:
        stripped = values.astype(str).str.strip(" ")
        nums = pd.to_numeric(stripped.where(stripped.str.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", flags=re.ASCII)), errors="coerce").dropna()
    else:
        nums = values.astype(float)
    mean = nums.mean() if len(nums) else None
    std = nums.std(ddof=1) if len(nums) > 1 else None
    return len(values), mean, std


def test_describe_columns_against_pandas(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/liquor_invoices.parquet")
    stats = {r.column_name: r for r in quality.describe_columns({"t": df}).collect()}
    pdf = df.select("zip", "bottle_sold", "sale", "store_num", "volume_sold_ltr").toPandas()
    for column, text in [("zip", True), ("sale", True), ("bottle_sold", False),
                         ("store_num", False), ("volume_sold_ltr", False)]:
        count, mean, std = _brute_describe(pdf, column, text)
        row = stats[column]
        assert row["count"] == count
        if mean is None:
            assert row["mean"] is None
        else:
            assert math.isclose(row["mean"], mean, rel_tol=1e-9)
            assert math.isclose(row["stddev"], std, rel_tol=1e-6)
    assert stats["date"]["mean"] is None
    assert stats["received_at"]["stddev"] is None


def test_check_tables_not_empty_raises(spark):
    full = spark.createDataFrame([(1,)], "x int")
    empty = spark.createDataFrame([], "x int")
    with pytest.raises(ValueError, match="empty_one"):
        quality.check_tables_not_empty({"full": full, "empty_one": empty}, raise_on_empty=True)


def test_text_width_gate_names_the_column(spark):
    df = spark.createDataFrame([("abcdef",), ("ab",), (None,)], "zip string")
    report = quality.text_width_report({"t": df}, {"t": {"zip": 5}})
    row = report.collect()[0]
    assert (row.max_length, row.over_width_rows) == (6, 1)
    with pytest.raises(ValueError, match="t.zip"):
        quality.assert_text_widths(report)


def test_copy_keys_give_the_full_row_answer(spark, odd_dir):
    from barrelhouse import schemas
    from barrelhouse.plans import deliveries

    tables = profiling.raw_tables(spark, odd_dir)
    by_rows = sorted(map(tuple, quality.profile_counts(tables).collect()))
    by_keys = sorted(map(tuple, quality.profile_counts(tables, schemas.RAW_COPY_KEYS).collect()))
    assert by_rows == by_keys
    invoices = tables["liquor_invoices"]
    full = sorted(map(tuple, deliveries.daily_delivery_summary(invoices, lines_are_copies=False).collect()))
    keyed = sorted(map(tuple, deliveries.daily_delivery_summary(invoices).collect()))
    assert full == keyed


def test_preview_rows_shows_the_first_rows(spark):
    rows = spark.createDataFrame([(k, "a") for k in range(9)], "x int, y string").coalesce(1)
    assert [tuple(r) for r in quality.preview_rows(rows, 3).collect()] == [(0, "a"), (1, "a"), (2, "a")]
    assert quality.preview_rows(rows.limit(0), 3).count() == 0
