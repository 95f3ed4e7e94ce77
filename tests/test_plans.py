"""Physical-plan checks: the analyses keep to joins, aggregations and windows that scale."""

import pytest

from barrelhouse.plans import consumption, deliveries, modelling, profiling, weather

LAZY = {
    name: getattr(module, f"run_{name}")
    for module, names in [
        (consumption, ["top_volume_by_dimension", "add_calendar_columns", "volume_by_month",
                       "weekday_volume", "top_counties_per_capita", "per_capita_vs_income",
                       "enrich_sales_with_census", "county_per_capita_by_year",
                       "yearly_volume_by_county", "monthly_sales_by_store",
                       "category_share_by_county", "top_items_per_county",
                       "store_rank_within_county", "vendor_revenue_by_year",
                       "gross_margin_by_vendor", "price_per_liter_by_category",
                       "rolling_30_day_volume_by_county", "year_over_year_growth_by_category",
                       "repriced_items", "category_mix_by_income_band"]),
        (deliveries, ["dedupe_invoice_lines", "invoice_totals", "corrected_invoice_lines",
                      "daily_delivery_summary", "late_arrival_report", "store_coordinates",
                      "latest_store_version", "latest_item_version", "vendor_name_history"]),
        (weather, ["consumption_by_temperature", "temperature_volume_correlation",
                   "temperature_gap_report"]),
        (modelling, ["consumption_vs_county_factors", "per_capita_income_regression",
                     "approx_distinct_items_by_county", "approx_median_sale_by_category",
                     "approx_top_items"]),
        (profiling, ["count_duplicate_rows", "count_empty_rows", "profile_datasets",
                     "validate_text_widths", "drop_empty_temperature_rows"]),
    ]
    for name in names
}
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize("name", sorted(LAZY))
def test_plan_has_no_cartesian_or_python(spark, sf0001, name):
    df = LAZY[name](spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, f"{name} plans a {word}"


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = consumption.run_top_counties_per_capita(spark, sf0001)._jdf.queryExecution() \
        .executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "county_name" in line][0]
    assert "ReadSchema: struct<county_name:string,volume_sold_ltr:decimal(12,2)>" in scan


def test_results_do_not_depend_on_partition_count(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, consumption.run_top_volume_by_dimension(spark, sf0001).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = sorted(map(tuple, consumption.run_top_volume_by_dimension(spark, sf0001).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_star_join_broadcasts_every_dimension(spark, sf0001):
    from barrelhouse.plans import refresh

    plan = refresh.run_star_join(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 5
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


@pytest.mark.parametrize("name", ["enrich_sales_with_census", "consumption_by_temperature",
                                  "top_counties_per_capita", "weekday_temperature_volume"])
def test_invoice_joins_are_broadcast(spark, sf0001, name):
    from barrelhouse.plans import consumption as c
    from barrelhouse.plans import weather as w

    job = getattr(c, f"run_{name}", None) or getattr(w, f"run_{name}")
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
