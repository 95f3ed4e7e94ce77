import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from barrelhouse.plans import modelling
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("name, runner", [
    ("consumption_vs_county_factors", modelling.run_consumption_vs_county_factors),
    ("per_capita_income_regression", modelling.run_per_capita_income_regression),
    ("price_elasticity_by_category", modelling.run_price_elasticity_by_category),
    ("sales_change_drivers", modelling.run_sales_change_drivers),
])
def test_matches_sql(spark, sf001, name, runner):
    assert_matches_sql(runner(spark, sf001), name, sf001, rel_tol=1e-6)


def test_county_factor_regression_matches_numpy(spark, sf001):
    invoices = spark.read.parquet(f"{sf001}/liquor_invoices.parquet")
    dim = modelling._county_dim(spark, sf001)
    points = modelling.county_regression_points(invoices, dim).toPandas()
    x = np.column_stack([np.ones(len(points))] + [points[f].to_numpy() for f in modelling.REGRESSION_FACTORS])
    expected, *_ = np.linalg.lstsq(x, points["y"].to_numpy(), rcond=None)
    got = {r.term: r.coefficient for r in modelling.county_factor_regression(invoices, dim).collect()}
    terms = ["intercept", *modelling.REGRESSION_FACTORS]
    for term, value in zip(terms, expected):
        assert math.isclose(got[term], value, rel_tol=1e-6, abs_tol=1e-12)


def test_dependent_factors_give_null(spark):
    moments_rows = [(float(i), 2.0 * i, 1.0 + i) for i in range(10)]
    df = spark.createDataFrame(moments_rows, "a double, b double, y double")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("y").alias("s_y")]
    for i, a in enumerate(["a", "b"]):
        aggs += [F.sum(a).alias(f"s_{a}"), F.sum(F.col(a) * F.col("y")).alias(f"s_{a}_y")]
        aggs += [F.sum(F.col(a) * F.col(b)).alias(f"s_{a}_{b}") for b in ["a", "b"][i:]]
    moments = df.agg(*aggs).first().asDict()
    assert modelling.solve_least_squares(moments, ["a", "b"], 5) == [None, None, None]


def test_approx_queries_within_bounds(spark, sf001):
    invoices = spark.read.parquet(f"{sf001}/liquor_invoices.parquet")
    exact = {r[0]: r[1] for r in invoices.groupBy("county_name")
             .agg(F.count_distinct("item_num")).collect()}
    for r in modelling.approx_distinct_items_by_county(invoices).collect():
        assert abs(r.distinct_items - exact[r.county_name]) <= 0.1 * exact[r.county_name]

    amounts = invoices.select("category_name", F.substring("sale", 2, 9).cast("decimal(8,2)").alias("a")).toPandas()
    for r in modelling.approx_median_sale_by_category(invoices).collect():
        values = sorted(amounts.loc[amounts.category_name.isna() if r.category_name is None
                                    else amounts.category_name == r.category_name, "a"])
        n = len(values)
        assert r.lines == n
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.median_sale]
        assert any(abs(k - target) <= 0.01 * n + 1e-9 for k in ranks)

    total = float(invoices.agg(F.sum("volume_sold_ltr")).first()[0])
    per_item = {r[0]: float(r[1]) for r in invoices.groupBy("item_num").agg(F.sum("volume_sold_ltr")).collect()}
    top = {r.item_num: r.volume_liters for r in modelling.approx_top_items(invoices).collect()}
    assert len(top) <= 20
    for item, liters in per_item.items():
        if liters >= 0.02 * total:
            assert item in top
    for item, est in top.items():
        assert abs(est - per_item[item]) <= 0.005 * total


def test_forecast_and_clusters_shape(spark, sf0001):
    invoices = spark.read.parquet(f"{sf0001}/liquor_invoices.parquet")
    forecast = modelling.monthly_volume_forecast(invoices, horizon=3)
    rows = forecast.collect()
    counties = invoices.where("county_name IS NOT NULL").select("county_name").distinct().count()
    assert len(rows) == 3 * counties
    assert all(r.volume_liters_forecast >= 0 for r in rows)
    clusters = modelling.run_county_consumption_clusters(spark, sf0001).collect()
    assert clusters and all(0 <= r.cluster < 4 for r in clusters)
    assert len({r.county for r in clusters}) == len(clusters)


def test_forecast_beats_flat_mean_on_held_out_months(spark, sf001):
    invoices = spark.read.parquet(f"{sf001}/liquor_invoices.parquet")
    d = F.to_date("date", "MM/dd/yyyy")
    month_index = F.year(d) * 12 + F.month(d) - 1
    last = invoices.agg(F.max(month_index)).first()[0]
    cutoff = last - 6
    history = invoices.where(month_index <= cutoff)
    actual = (invoices.where((month_index > cutoff) & F.col("county_name").isNotNull())
              .groupBy("county_name", F.year(d).alias("year"), F.month(d).alias("month"))
              .agg(F.sum("volume_sold_ltr").cast("double").alias("actual")))
    forecast = modelling.monthly_volume_forecast(history, horizon=6)
    flat = (history.where(F.col("county_name").isNotNull())
            .groupBy("county_name", month_index.alias("t")).agg(F.sum("volume_sold_ltr").cast("double").alias("v"))
            .groupBy("county_name").agg(F.avg("v").alias("flat")))
    joined = (actual.join(forecast, ["county_name", "year", "month"], "left")
              .join(flat, "county_name", "left").fillna(0.0).collect())
    model_error = sum(abs(r.actual - r.volume_liters_forecast) for r in joined)
    flat_error = sum(abs(r.actual - r.flat) for r in joined)
    assert joined and model_error < flat_error


def test_clusters_are_repeatable_and_tighter_than_one_group(spark, sf001):
    first = {r.county: r.cluster for r in modelling.run_county_consumption_clusters(spark, sf001).collect()}
    second = {r.county: r.cluster for r in modelling.run_county_consumption_clusters(spark, sf001).collect()}
    assert first == second
    rows = modelling.run_county_consumption_clusters(spark, sf001).toPandas()
    features = ["volume_per_capita", "poverty", "income_per_cap", "unemployment", "crime_rate_per_100000"]
    z = (rows[features] - rows[features].mean()) / rows[features].std(ddof=0)
    total = float((z ** 2).sum().sum())
    within = float(sum(((g - g.mean()) ** 2).sum().sum() for _, g in z.groupby(rows["cluster"])))
    assert rows["cluster"].nunique() > 1 and within < total


def _priced(spark, rows):
    # Invented lines: item, category, sale date, retail price, bottles.
    return spark.createDataFrame([(f"INV-{k}", *r) for k, r in enumerate(rows)],
                                 "invoice_num string, item_num long, category_name string, date string, state_bottle_retail string, bottle_sold int")


def test_elasticity_adds_up_centred_sums(spark):
    rows = [(1, "Gin", "01/02/2016", "$10.00", 100), (1, "GIN", "02/02/2016", "$20.00", 50), (1, None, "03/02/2016", "$10.00", 60), (1, "Gin", "03/05/2016", "$10.00", 40),
            (2, "Gin", "01/02/2016", "$500.00", 7), (2, "Gin", "02/02/2016", "$250.00", 28), (3, None, "01/02/2016", "$12.34", 7), (3, None, "02/02/2016", "$12.34", 11)]
    found = {(r.category_name, r.item_num): (r.months, r.elasticity) for r in modelling.price_elasticity_by_category(_priced(spark, rows)).collect()}
    sxy = sxx = 0
    for item, x, y in [(1, [10, 20, 10], [100, 50, 100]), (2, [500, 250], [7, 28])]:
        x, y = np.log(x), np.log(y)
        own = ((x - x.mean()) * (y - y.mean())).sum(), ((x - x.mean()) ** 2).sum()
        assert found["GIN", item][0] == len(x) and abs(found["GIN", item][1] - own[0] / own[1]) < 1e-9
        sxy, sxx = sxy + own[0], sxx + own[1]
    assert found["GIN", None][0] == 5 and abs(found["GIN", None][1] - sxy / sxx) < 1e-9
    assert found[None, 3] == found[None, None] == (2, None)


def test_backtest_beats_the_year_before_and_sees_no_later_sales(spark, sf001):
    invoices = spark.read.parquet(f"{sf001}/liquor_invoices.parquet")
    found = {(r.county_name, r.month): r for r in modelling.forecast_backtest(invoices).collect()}
    months = sorted({m for _, m in found})
    assert len(months) == 12 and len(found) == 12 * invoices.select("county_name").distinct().count()
    error = sum(abs(r.forecast_liters - float(r.actual_liters)) for r in found.values())
    assert error <= sum(abs(r.naive_liters - r.actual_liters) for r in found.values())
    assert min(r.forecast_liters for r in found.values()) >= 0
    late = F.to_date("date", "MM/dd/yyyy") >= F.lit(months[6])
    changed = invoices.withColumn("volume_sold_ltr", F.when(late, F.col("volume_sold_ltr") * 3).otherwise(F.col("volume_sold_ltr")).cast("decimal(12,2)"))
    for r in modelling.forecast_backtest(changed).collect():
        if r.month <= months[6]:
            assert abs(r.forecast_liters - found[r.county_name, r.month].forecast_liters) < 1e-9


def test_backtest_is_the_monthly_forecast_of_an_earlier_day(spark, sf0001):
    invoices = spark.read.parquet(f"{sf0001}/liquor_invoices.parquet")
    found = {(r.county_name, r.month): r.forecast_liters for r in modelling.forecast_backtest(invoices).collect()}
    last = max(m for _, m in found)
    earlier = modelling.monthly_volume_forecast(invoices.where(F.to_date("date", "MM/dd/yyyy") < F.lit(last)), horizon=1).collect()
    assert {(r.year, r.month) for r in earlier} == {(last.year, last.month)}
    assert all(abs(r.volume_liters_forecast - found[r.county_name, last]) < 1e-9 for r in earlier)


def test_planted_spikes_and_drops_are_unusual_and_growth_is_not(spark):
    # Invented stores: seasons and noise, one that grows by 3 % a month, one that opened late.
    rng, rows = np.random.default_rng(8), []
    planted = {(1, 20): 6.0, (2, 40): 0.05, (3, 71): 5.0, (4, 0): 0.1, (2, 5): 8.0}
    for store in range(1, 7):
        for k in range(50 if store == 6 else 0, 72):
            litres = 400 * (1 + 0.5 * np.sin(k * np.pi / 6 + store)) * np.exp(0.08 * rng.normal()) * (1.03**k if store == 5 else 1)
            rows.append((store, f"{k % 12 + 1:02d}/15/{2012 + k // 12}", round(float(litres * planted.get((store, k), 1)), 2)))
    lines = spark.createDataFrame(rows, "store_num long, date string, v double").withColumn("volume_sold_ltr", F.col("v").cast("decimal(12,2)"))
    found = {(r.store_num, (r.month.year - 2012) * 12 + r.month.month - 1): r for r in modelling.unusual_store_sales(lines).collect()}
    assert found.keys() == planted.keys()
    assert all((found[k].score > 0) == (times > 1) for k, times in planted.items())
    assert modelling.unusual_store_sales(lines.limit(0)).count() == 0


def test_sales_changes_match_sql_on_odd_rows(spark, odd_dir):
    assert_matches_sql(modelling.run_sales_change_drivers(spark, odd_dir), "sales_change_drivers", odd_dir)


def test_sales_changes_add_up(spark, sf001):
    parts = F.col("price_effect") + F.col("quantity_effect") + F.col("new_items") + F.col("dropped_items")
    found = modelling.run_sales_change_drivers(spark, sf001)
    assert found.count() > 0 and found.where(F.abs(F.col("amount") - F.col("prior_amount") - parts) > 0.001).count() == 0
