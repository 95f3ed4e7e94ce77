import pytest

from barrelhouse.plans import consumption
from tests.oracle import assert_matches_sql

RUNNERS = {
    "top_volume_by_dimension": consumption.run_top_volume_by_dimension,
    "add_calendar_columns": consumption.run_add_calendar_columns,
    "volume_by_month": consumption.run_volume_by_month,
    "weekday_volume": consumption.run_weekday_volume,
    "top_counties_per_capita": consumption.run_top_counties_per_capita,
    "per_capita_vs_income": consumption.run_per_capita_vs_income,
    "enrich_sales_with_census": consumption.run_enrich_sales_with_census,
    "county_per_capita_by_year": consumption.run_county_per_capita_by_year,
    "yearly_volume_by_county": consumption.run_yearly_volume_by_county,
    "monthly_sales_by_store": consumption.run_monthly_sales_by_store,
    "category_share_by_county": consumption.run_category_share_by_county,
    "top_items_per_county": consumption.run_top_items_per_county,
    "store_rank_within_county": consumption.run_store_rank_within_county,
    "vendor_revenue_by_year": consumption.run_vendor_revenue_by_year,
    "gross_margin_by_vendor": consumption.run_gross_margin_by_vendor,
    "price_per_liter_by_category": consumption.run_price_per_liter_by_category,
    "rolling_30_day_volume_by_county": consumption.run_rolling_30_day_volume_by_county,
    "year_over_year_growth_by_category": consumption.run_year_over_year_growth_by_category,
    "repriced_items": consumption.run_repriced_items,
    "category_mix_by_income_band": consumption.run_category_mix_by_income_band,
}
ORDERED = {"volume_by_month", "per_capita_vs_income", "top_counties_per_capita"}


@pytest.mark.parametrize("name", ["top_volume_by_dimension", "per_capita_vs_income",
                                  "category_share_by_county", "rolling_30_day_volume_by_county",
                                  "category_mix_by_income_band"])
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    df = RUNNERS[name](spark, odd_dir)
    assert_matches_sql(df, name, odd_dir, ordered=name in ORDERED)
