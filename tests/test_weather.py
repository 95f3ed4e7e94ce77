import pytest

from barrelhouse.plans import weather
from tests.oracle import assert_matches_sql

RUNNERS = {
    "consumption_by_temperature": weather.run_consumption_by_temperature,
    "temperature_volume_correlation": weather.run_temperature_volume_correlation,
    "category_temperature_sensitivity": weather.run_category_temperature_sensitivity,
    "temperature_gap_report": weather.run_temperature_gap_report,
    "weekday_temperature_volume": weather.run_weekday_temperature_volume,
}


@pytest.mark.parametrize("name", sorted(RUNNERS))
def test_matches_sql(spark, sf001, name):
    assert_matches_sql(RUNNERS[name](spark, sf001), name, sf001, rel_tol=1e-7)


@pytest.mark.parametrize("name", ["consumption_by_temperature", "temperature_gap_report",
                                  "weekday_temperature_volume"])
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_matches_sql(RUNNERS[name](spark, odd_dir), name, odd_dir, rel_tol=1e-7)


def test_band_edges(spark):
    dim = spark.createDataFrame(
        [("2017-01-02", "A", "59.9"), ("2017-01-03", "A", "-0.5"), ("2017-01-04", "A", "-99.0")],
        "date string, city string, temperature string").selectExpr(
        "to_date(date) AS date", "city", "CAST(temperature AS DECIMAL(4,1)) AS temperature")
    lines = spark.createDataFrame(
        [("01/02/2017", "A", "X", "1.50"), ("01/03/2017", "A", "X", "2.00"),
         ("01/04/2017", "A", "X", "9.00"), ("01/02/2017", "B", "X", "4.00")],
        "date string, city string, category_name string, v string").selectExpr(
        "date", "city", "category_name", "CAST(v AS DECIMAL(12,2)) AS volume_sold_ltr")
    rows = {r.band: r.volume_liters for r in weather.consumption_by_temperature(lines, dim).collect()}
    assert {k: float(v) for k, v in rows.items()} == {50: 1.5, -10: 2.0}
