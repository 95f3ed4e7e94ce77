import pytest
from pyspark.sql import functions as F

from barrelhouse.plans import deliveries
from barrelhouse.sources import read_raw
from tests.oracle import assert_matches_sql

RUNNERS = {
    "dedupe_invoice_lines": deliveries.run_dedupe_invoice_lines,
    "invoice_totals": deliveries.run_invoice_totals,
    "corrected_invoice_lines": deliveries.run_corrected_invoice_lines,
    "daily_delivery_summary": deliveries.run_daily_delivery_summary,
    "late_arrival_report": deliveries.run_late_arrival_report,
    "validate_money_text": deliveries.run_validate_money_text,
    "store_coordinates": deliveries.run_store_coordinates,
    "store_name_history": deliveries.run_store_name_history,
    "latest_store_version": deliveries.run_latest_store_version,
    "latest_item_version": deliveries.run_latest_item_version,
    "vendor_name_history": deliveries.run_vendor_name_history,
    "store_churn_by_year": deliveries.run_store_churn_by_year,
    "item_price_history": deliveries.run_item_price_history,
}


@pytest.mark.parametrize("name", sorted(RUNNERS))
def test_matches_sql(spark, sf001, name):
    assert_matches_sql(RUNNERS[name](spark, sf001), name, sf001)


@pytest.mark.parametrize("name", ["dedupe_invoice_lines", "corrected_invoice_lines",
                                  "latest_store_version", "daily_delivery_summary",
                                  "item_price_history", "store_churn_by_year", "vendor_name_history"])
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_matches_sql(RUNNERS[name](spark, odd_dir), name, odd_dir)


def test_versions_are_told_apart_without_shuffling_whole_rows(spark, sf0001):
    one = read_raw(spark, sf0001, "liquor_invoices").limit(1)
    left = one.withColumns({"address": F.lit("x"), "city": F.lit(None).cast("string")})
    right = one.withColumns({"address": F.lit(None).cast("string"), "city": F.lit("x")})
    found = deliveries.corrected_invoice_lines(left.unionByName(right).unionByName(right))
    assert [r.versions for r in found.collect()] == [2]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "address" in line]


def test_delivered_lines_are_grouped_by_number_once(spark, sf0001):
    found = deliveries.daily_delivery_summary(read_raw(spark, sf0001, "liquor_invoices"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len([line for line in plan.splitlines() if "HashAggregate(keys=" in line and "invoice_num" in line.split("functions=")[0]]) == 2


def test_only_repeated_rows_are_compared_as_a_whole(spark, monkeypatch):
    # Made-up rows; a hash that passes over nulls is the same for the last two.
    rows = spark.createDataFrame([("1", "x"), ("1", "x"), ("1", "y"), ("z", None), (None, "z")], "a string, b string")
    found = deliveries.dedupe_invoice_lines(rows)
    assert "LeftAnti" in found._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(deliveries, "BROADCAST_HASHES", 0)
    for own in (found, deliveries.dedupe_invoice_lines(rows)):
        assert sorted(map(tuple, own.collect()), key=str) == [("1", "x"), ("1", "y"), ("z", None), (None, "z")]
