"""Statistical models of consumption: correlations, regressions, forecasts, segments.

Models are fitted from aggregated moments, so the invoice lines are reduced by Spark
(partial aggregation, then a small shuffle) and only fixed-size sums reach the driver:
at most one row of moments per model, whatever the number of lines.

Each ``run_<name>(spark, raw_dir)`` reads the raw tables from ``raw_dir`` (one
``<table>.parquet`` per raw table) and returns the job's result as a DataFrame.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelhouse.functions import parse_money, per_capita, safe_ratio
from barrelhouse.operators.joins import join_small
from barrelhouse.operators.stats import line_fit, pearson
from barrelhouse.plans import staging
from barrelhouse.plans.consumption import litres, per_capita_by_county, sale_date
from barrelhouse.plans.deliveries import latest_per_invoice
from barrelhouse.plans.star import build_county_census_dim
from barrelhouse.sources import read_raw

COUNTY_FACTORS = ["total_pop", "poverty", "income", "unemployment", "crime_rate_per_100000"]
REGRESSION_FACTORS = ["income_per_cap", "poverty", "unemployment", "crime_rate_per_100000"]


def _category_litres_by_county(invoices: DataFrame) -> DataFrame:
    return (invoices.where(F.col("county_name").isNotNull())
            .groupBy("county_name", "category_name").agg(litres()))


def consumption_vs_county_factors(invoices: DataFrame, county_dim: DataFrame,
                                  factors: list[str] = COUNTY_FACTORS) -> DataFrame:
    """Pearson correlation, per category, of litres per resident with each county factor.

    Counties are the county dimension's rows with a non-zero population; a county where a
    category sold nothing counts as 0 litres. Zeros add nothing to the sums of ``y``,
    ``y^2`` and ``(f - mean_f) * y``, so only (category, county) pairs with sales are
    joined to the factors, and the per-factor moments supply the rest.
    """
    counties = county_dim.where(F.col("total_pop") != 0).select(
        "county", F.col("total_pop").alias("_pop"),
        *[F.col(f).cast("double").alias(f) for f in factors]).distinct()
    factor_rows = counties.drop("_pop").unpivot(["county"], factors, "factor", "f").where(F.col("f").isNotNull())
    moments = factor_rows.groupBy("factor").agg(
        F.count(F.lit(1)).alias("n"), F.avg("f").alias("mean_f"),
        (F.var_pop("f") * F.count(F.lit(1))).alias("sff"),
        F.min("f").alias("min_f"), F.max("f").alias("max_f"))
    centered = factor_rows.join(moments.select("factor", "mean_f"), "factor").select(
        "county", "factor", (F.col("f") - F.col("mean_f")).alias("fc"))

    sold = _category_litres_by_county(invoices)
    populations = counties.select("county", "_pop")
    per_resident = join_small(sold, populations, sold["county_name"] == populations["county"]).select(
        "county", "category_name", per_capita("volume_liters", "_pop").alias("y"))
    sums = per_resident.join(centered, "county").groupBy("category_name", "factor").agg(
        F.sum("y").alias("sy"), F.sum(F.col("y") * F.col("y")).alias("syy"),
        F.sum(F.col("fc") * F.col("y")).alias("sfy"), F.count(F.lit(1)).alias("with_sales"),
        F.min("y").alias("min_y"), F.max("y").alias("max_y"))

    # Every category present on matched lines gets one row per factor.
    grid = (per_resident.select("category_name").distinct()
            .select("category_name", F.explode(F.array(*[F.lit(f) for f in factors])).alias("factor")))
    sums = sums.withColumnRenamed("category_name", "_cat").withColumnRenamed("factor", "_factor")
    cond = grid["category_name"].eqNullSafe(sums["_cat"]) & (grid["factor"] == sums["_factor"])
    full = grid.join(sums, cond, "left").drop("_cat", "_factor").join(moments, "factor", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    with_sales = F.coalesce(F.col("with_sales"), F.lit(0))
    sy, syy, sfy = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("sy", "syy", "sfy"))
    zero_present = with_sales < n
    low = F.when(zero_present, F.least(F.lit(0.0), F.coalesce("min_y", F.lit(0.0)))).otherwise(F.col("min_y"))
    high = F.when(zero_present, F.greatest(F.lit(0.0), F.coalesce("max_y", F.lit(0.0)))).otherwise(F.col("max_y"))
    defined = (n >= 2) & (F.col("min_f") < F.col("max_f")) & (low < high)
    corr = sfy / F.sqrt(F.col("sff") * (syy - sy * sy / n))
    return full.select("category_name", "factor", F.when(defined, corr).alias("correlation"),
                       n.cast("bigint").alias("counties"))


def per_capita_income_regression(invoices: DataFrame, census: DataFrame,
                                 state: str = "Iowa") -> DataFrame:
    """Least-squares line of litres per resident on income per head across counties."""
    points = per_capita_by_county(invoices, census, state).where(
        F.col("volume_per_capita").isNotNull() & F.col("income_per_cap").isNotNull())
    x, y = F.col("income_per_cap").cast("double"), F.col("volume_per_capita")
    fit = line_fit(x, y)
    r = pearson(x, y)
    defined = (F.count(F.lit(1)) >= 2) & (F.min(x) < F.max(x))
    return points.agg(F.count(F.lit(1)).alias("counties"), fit["slope"].alias("slope"),
                      fit["intercept"].alias("intercept"), F.when(defined, r * r).alias("r2"))


def county_regression_points(invoices: DataFrame, county_dim: DataFrame,
                             factors: list[str] = REGRESSION_FACTORS) -> DataFrame:
    """One row per usable county: the factors and litres per resident (0 if no sales)."""
    complete = F.col("total_pop") > 0
    for f in factors:
        complete = complete & F.col(f).isNotNull()
    counties = county_dim.where(complete).select("county", "total_pop", *factors).distinct()
    totals = (invoices.where(F.col("county_name").isNotNull())
              .groupBy("county_name").agg(litres()))
    joined = counties.join(totals, counties["county"] == totals["county_name"], "left")
    y = F.coalesce(F.col("volume_liters"), F.lit(0)).cast("double") / F.col("total_pop").cast("double")
    return joined.select("county", *[F.col(f).cast("double").alias(f) for f in factors], y.alias("y"))


def solve_least_squares(moments: dict, factors: list[str], min_points: int) -> list[float | None]:
    """Coefficients (intercept first) from sums of products; None if under-determined."""
    n = moments["n"] or 0
    k = len(factors)
    if n < max(min_points, k + 1):
        return [None] * (k + 1)
    mean = np.array([moments[f"s_{f}"] / n for f in factors])
    mean_y = moments["s_y"] / n
    sxx = np.empty((k, k))
    sxy = np.empty(k)
    for i, a in enumerate(factors):
        sxy[i] = moments[f"s_{a}_y"] - n * mean[i] * mean_y
        for j, b in enumerate(factors):
            key = f"s_{a}_{b}" if i <= j else f"s_{b}_{a}"
            sxx[i, j] = moments[key] - n * mean[i] * mean[j]
    scale = np.sqrt(np.clip(np.diag(sxx), 0.0, None))
    if np.any(scale <= 0):
        return [None] * (k + 1)
    corr = sxx / np.outer(scale, scale)
    if np.linalg.eigvalsh(corr).min() < 1e-10:
        return [None] * (k + 1)
    beta = np.linalg.solve(sxx, sxy)
    return [float(mean_y - beta @ mean)] + [float(b) for b in beta]


def county_factor_regression(invoices: DataFrame, county_dim: DataFrame,
                             factors: list[str] = REGRESSION_FACTORS) -> DataFrame:
    """Least-squares coefficients of litres per resident on county factors.

    Spark reduces the counties to one row of sums of products; the driver solves the
    small normal equations (one unknown per factor plus the intercept).
    """
    points = county_regression_points(invoices, county_dim, factors)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("y").alias("s_y")]
    for i, a in enumerate(factors):
        aggs += [F.sum(a).alias(f"s_{a}"), F.sum(F.col(a) * F.col("y")).alias(f"s_{a}_y")]
        aggs += [F.sum(F.col(a) * F.col(b)).alias(f"s_{a}_{b}") for b in factors[i:]]
    moments = points.agg(*aggs).first().asDict()
    coefficients = solve_least_squares(moments, factors, min_points=5)
    terms = ["intercept", *factors]
    spark = invoices.sparkSession
    return spark.createDataFrame(list(zip(terms, coefficients)), "term string, coefficient double")


def _month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d) - 1


def _last_month(invoices: DataFrame) -> int | None:
    """The latest sale month, counted in months; the only value of a forecast that the driver reads."""
    return invoices.agg(F.max(_month_index(sale_date()))).first()[0]


def _forecast_months(invoices: DataFrame, last: int, targets: list[tuple[int, int]], season_weight: float) -> DataFrame:
    """``county_name, t, forecast, actual, naive`` for each county and target ``(t, cut)``: month ``t`` foreseen from those before ``cut``.

    Model: the county's mean monthly litres (months without sales count as 0) times a damped seasonal index,
    ``1 + season_weight * (calendar-month mean / overall mean - 1)``. Monthly county series here are mostly level plus noise; in
    backtests on held-out months a fitted trend or a full seasonal index did worse than this damped form. All targets come
    from one grouping of the monthly totals.
    """
    monthly = invoices.groupBy("county_name", _month_index(sale_date()).alias("t")).agg(F.sum("volume_sold_ltr").alias("v"))
    # Every month from a county's first sale to the end of the data; gaps count as zero.
    gaps = monthly.groupBy("county_name").agg(F.min("t").alias("t0")).select(
        "county_name", F.explode(F.sequence("t0", F.lit(last))).alias("t"), F.lit(0).alias("v"))
    filled = monthly.unionByName(gaps).groupBy("county_name", "t").agg(F.sum("v").cast("decimal(22,2)").alias("v"))
    asked = F.array(*[F.struct(F.lit(t).alias("target"), F.lit(cut).alias("cut")) for t, cut in targets])
    target, cut, t = F.col("target"), F.col("cut"), F.col("t")
    v = F.when(t < cut, F.col("v").cast("double"))
    # The season compares months with the whole history; the forecast starts from recent months, each
    # weighing half as much as the one a year later, so that it follows a county that grows or shrinks.
    weight = F.when(t < cut, F.pow(F.lit(0.5), (cut - t) / 12))
    level = F.sum(v * weight) / F.sum(weight)
    season = 1 + F.lit(season_weight) * (safe_ratio(F.avg(F.when(t % 12 == target % 12, v)), F.avg(v)) - 1)
    forecast = F.greatest(F.lit(0.0), F.coalesce(level * F.coalesce(season, F.lit(1.0)), F.lit(0.0)))
    sold = [F.sum(F.when(t == target - back, F.col("v")).otherwise(0)).cast("decimal(22,2)").alias(name) for name, back in (("actual", 0), ("naive", 12))]
    return (filled.select("*", F.inline(asked)).groupBy("county_name", "target", "cut")
            .agg(forecast.alias("forecast"), *sold).select("county_name", target.alias("t"), "forecast", "actual", "naive"))


def monthly_volume_forecast(invoices: DataFrame, horizon: int = 6,
                            season_weight: float = 0.25) -> DataFrame:
    """Per county, litres forecast for the ``horizon`` months after the data ends."""
    last = _last_month(invoices)
    if last is None:
        return invoices.sparkSession.createDataFrame(
            [], "county_name string, year int, month int, volume_liters_forecast double")
    found = _forecast_months(invoices.where(F.col("county_name").isNotNull()), last,
                             [(last + k, last + 1) for k in range(1, horizon + 1)], season_weight)
    return found.select("county_name", F.floor(F.col("t") / 12).cast("int").alias("year"), (F.col("t") % 12 + 1).cast("int").alias("month"),
                        F.col("forecast").alias("volume_liters_forecast"))


def forecast_backtest(invoices: DataFrame, months: int = 12, season_weight: float = 0.25) -> DataFrame:
    """The monthly forecast for each of the last ``months`` months, made from earlier sales only, beside what was sold.

    ``naive_liters`` repeats the same month of the year before. A county without earlier sales is forecast to sell nothing, and lines
    without a county are a group of their own.
    """
    last = _last_month(invoices)
    if last is None:
        return invoices.sparkSession.createDataFrame(
            [], "county_name string, month date, actual_liters decimal(22,2), naive_liters decimal(22,2), forecast_liters double")
    found = _forecast_months(invoices, last, [(t, t) for t in range(last - months + 1, last + 1)], season_weight)
    return found.select("county_name", F.make_date(F.floor(F.col("t") / 12).cast("int"), F.col("t") % 12 + 1, F.lit(1)).alias("month"),
                        F.col("actual").alias("actual_liters"), F.col("naive").alias("naive_liters"), F.col("forecast").alias("forecast_liters"))


def _middle(values: Column) -> Column:
    """Median of an array."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def unusual_store_sales(invoices: DataFrame, threshold: float = 6.0, least_spread: float = 0.1) -> DataFrame:
    """Store months whose litres depart sharply from the store's own level, trend and season.

    On a logarithmic scale, a month is expected to have the median of the 13 months around it plus the store's usual departure in
    that calendar month. ``score`` is what remains, in units of the store's usual remainder (at least ``least_spread``); months beyond
    ``threshold`` are returned. Medians let neither a spike nor a drop bend what is expected of other months, and steady growth
    is part of the level. Months without sales between a store's first and last count as 0. Everything after the first
    grouping runs over one row per store and month.
    """
    monthly = invoices.groupBy("store_num", _month_index(sale_date()).alias("t")).agg(F.sum("volume_sold_ltr").alias("v"))
    gaps = monthly.groupBy("store_num").agg(F.min("t").alias("t0"), F.max("t").alias("t1")).select(
        "store_num", F.explode(F.sequence("t0", "t1")).alias("t"), F.lit(0).alias("v"))
    filled = monthly.unionByName(gaps).groupBy("store_num", "t").agg(F.sum("v").cast("decimal(22,2)").alias("volume_liters"))
    y = F.log1p(F.col("volume_liters").cast("double"))
    around = Window.partitionBy("store_num").orderBy("t").rowsBetween(-6, 6)
    season, store = Window.partitionBy("store_num", F.col("t") % 12), Window.partitionBy("store_num")
    found = (filled.withColumn("y", y).withColumn("level", _middle(F.collect_list("y").over(around)))
             .withColumn("expected", F.col("level") + F.median(F.col("y") - F.col("level")).over(season))
             .withColumn("rest", F.col("y") - F.col("expected"))
             .withColumn("spread", F.greatest(F.lit(least_spread), 1.4826 * F.median(F.abs("rest")).over(store)))
             .withColumn("score", F.col("rest") / F.col("spread")))
    month = F.make_date(F.floor(F.col("t") / 12).cast("int"), F.col("t") % 12 + 1, F.lit(1))
    return found.where(F.abs("score") > threshold).select(
        "store_num", month.alias("month"), "volume_liters", F.greatest(F.lit(0.0), F.expm1("expected")).alias("expected_liters"), "score")


def price_elasticity_by_category(current_lines: DataFrame) -> DataFrame:
    """How bottles sold respond to the retail price, per item and per liquor category.

    The elasticity is the slope of the line through an item's months, with the logarithm of its mean price against that of its
    bottles sold. A category adds up its items' centred sums, so items of different price levels do not mix. Null where no
    price changed. ``current_lines`` has each invoice line once. Spark's moments merge stably, so no second pass is needed.
    """
    price = parse_money("state_bottle_retail")
    monthly = current_lines.groupBy("item_num", F.trunc(sale_date(), "month").alias("month")).agg(
        F.sum("bottle_sold").alias("bottles"), F.sum(price * F.col("bottle_sold")).alias("spent"), F.min(F.upper("category_name")).alias("category_name"))
    # Whole cents, so that equal mean prices are equal numbers.
    mean_price = (F.col("spent") * 100).cast("bigint").cast("double") / F.col("bottles").cast("double")
    point = (F.col("bottles") > 0) & (F.col("spent") > 0)
    points = monthly.select("item_num", "category_name", F.when(point, mean_price).alias("p"), F.when(point, F.log(F.col("bottles").cast("double"))).alias("y"))
    x, varied = F.log("p"), F.min("p") != F.max("p")
    items = points.groupBy("item_num").agg(
        F.min("category_name").alias("category_name"), F.count("p").alias("months"),
        F.when(varied, F.covar_pop(x, F.col("y")) * F.count("p")).alias("sxy"), F.when(varied, F.var_pop(x) * F.count("p")).alias("sxx")).where("months > 0")
    categories = items.groupBy("category_name").agg(*[F.sum(c).alias(c) for c in ("months", "sxy", "sxx")])
    both = items.unionByName(categories, allowMissingColumns=True)
    return both.select("category_name", "item_num", "months", (F.col("sxy") / F.col("sxx")).alias("elasticity"))


def sales_change_drivers(current_lines: DataFrame) -> DataFrame:
    """Each category's change in yearly sales, split into prices, quantities, new items and dropped ones.

    An item sold in both years adds what its bottles cost more than at last year's mean price to ``price_effect``, and the
    change in bottles at that price to ``quantity_effect``. Other items are new or dropped. The four parts add up to the change.
    ``current_lines`` has each invoice line once; they are summed by item and year before anything else.
    """
    yearly = current_lines.groupBy("item_num", F.year(sale_date()).alias("year")).agg(
        F.sum("bottle_sold").alias("q"), F.sum(parse_money("sale")).cast("decimal(18,2)").alias("a"), F.min(F.upper("category_name")).alias("category_name"))
    yearly = yearly.withColumn("category_name", F.min("category_name").over(Window.partitionBy("item_num")))
    first, last = current_lines.agg(F.min(F.year(sale_date())), F.max(F.year(sale_date()))).first()
    # Every item-year is one year's sales and, a year on, those of the year before.
    none = F.lit(0)
    both = yearly.select("item_num", "category_name", F.inline(F.array(
        F.struct("year", F.col("q").alias("q1"), F.col("a").alias("a1"), none.cast("bigint").alias("q0"), none.cast("decimal(18,2)").alias("a0")),
        F.struct((F.col("year") + 1).alias("year"), none.cast("bigint").alias("q1"), none.cast("decimal(18,2)").alias("a1"), F.col("q").alias("q0"), F.col("a").alias("a0")),
    ))).where(F.col("year").between(F.lit(first) + 1, F.lit(last)))
    items = both.groupBy("category_name", "item_num", "year").agg(*[F.sum(c).alias(c) for c in ("q1", "a1", "q0", "a0")])
    q1, a1, q0, a0 = (F.col(c).cast("double") for c in ("q1", "a1", "q0", "a0"))
    stays = (F.col("q0") > 0) & (F.col("q1") > 0)
    total = lambda value, name, kind="decimal(18,2)": F.coalesce(F.sum(value), F.lit(0)).cast(kind).alias(name)
    return items.groupBy("category_name", "year").agg(
        total("a1", "amount"), total("a0", "prior_amount"),
        total(F.when(stays, a1 - q1 * a0 / q0), "price_effect", "double"), total(F.when(stays, (q1 - q0) * a0 / q0), "quantity_effect", "double"),
        total(F.when(~stays, F.col("a1")), "new_items"), total(F.when(~stays, -F.col("a0")), "dropped_items"))


def county_consumption_clusters(invoices: DataFrame, county_dim: DataFrame, k: int = 4,
                                seed: int = 7) -> DataFrame:
    """Segment counties with k-means on per-resident litres per category and demographics.

    Features are standardised so that no unit dominates; the category columns come from
    a pivot over the (bounded) list of categories sold in matched counties.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    demographics = ["poverty", "income_per_cap", "unemployment", "crime_rate_per_100000"]
    known = county_dim.where(F.col("total_pop") > 0)
    # A missing figure says nothing about a county, so it takes the mean of the others.
    means = known.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in demographics]).first()
    counties = known.select(
        "county", "total_pop", *[F.coalesce(F.col(c).cast("double"), F.lit(means[c] or 0.0)).alias(c) for c in demographics]
    ).distinct()
    sold = _category_litres_by_county(invoices).withColumn(
        "category", F.coalesce("category_name", F.lit("(none)")))
    matched = join_small(sold, counties.select("county", "total_pop"), sold["county_name"] == counties["county"])
    per_resident = matched.select("county", "category", per_capita("volume_liters", "total_pop").alias("y"))
    categories = sorted(r[0] for r in per_resident.select("category").distinct().collect())
    wide = per_resident.groupBy("county").pivot("category", categories).agg(F.first("y"))
    # Rename by position: category names may differ only in case.
    renamed = wide.toDF("county", *[f"cat_{i}" for i in range(len(categories))])
    features = counties.join(renamed, "county", "left").fillna(0.0)
    cols = [f"cat_{i}" for i in range(len(categories))] + demographics
    assembled = VectorAssembler(inputCols=cols, outputCol="raw").transform(features)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True) \
        .fit(assembled).transform(assembled)
    n = scaled.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(scaled)
    total = sum((F.col(c) for c in cols[:len(categories)]), F.lit(0.0))
    return model.transform(scaled).select(
        "county", F.col("cluster").cast("int"), total.alias("volume_per_capita"), *demographics)


def approx_distinct_items_by_county(invoices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct items per county (relative error about ``rsd``)."""
    return invoices.groupBy("county_name").agg(
        F.approx_count_distinct("item_num", rsd).cast("bigint").alias("distinct_items"))


def approx_median_sale_by_category(invoices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median line amount per category (rank error about 1 / ``accuracy``)."""
    return invoices.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx(parse_money("sale"), 0.5, accuracy).alias("median_sale"))


def approx_top_items(invoices: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` items with the most litres, from one scan and one small shuffle.

    Partial aggregation reduces each task to one row per item before the shuffle, so the
    cost is one pass over the lines; the totals are exact, which meets any error bound.
    """
    totals = invoices.groupBy("item_num").agg(F.sum("volume_sold_ltr").cast("double").alias("volume_liters"))
    return totals.orderBy(F.desc("volume_liters"), F.asc("item_num")).limit(k)


def _county_dim(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_county_census_dim(staging.stage_census(read_raw(spark, raw_dir, "county_census")),
                                   staging.stage_crime(read_raw(spark, raw_dir, "county_crime")))


def _invoices(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_raw(spark, raw_dir, "liquor_invoices")


def run_consumption_vs_county_factors(spark: SparkSession, raw_dir: str) -> DataFrame:
    return consumption_vs_county_factors(_invoices(spark, raw_dir), _county_dim(spark, raw_dir))


def run_per_capita_income_regression(spark: SparkSession, raw_dir: str) -> DataFrame:
    return per_capita_income_regression(_invoices(spark, raw_dir), read_raw(spark, raw_dir, "county_census"))


def run_county_factor_regression(spark: SparkSession, raw_dir: str) -> DataFrame:
    return county_factor_regression(_invoices(spark, raw_dir), _county_dim(spark, raw_dir))


def run_monthly_volume_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    return monthly_volume_forecast(_invoices(spark, raw_dir))


def run_forecast_backtest(spark: SparkSession, raw_dir: str) -> DataFrame:
    return forecast_backtest(_invoices(spark, raw_dir))


def run_unusual_store_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return unusual_store_sales(_invoices(spark, raw_dir))


def run_price_elasticity_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    needed = ["invoice_num", "received_at", "item_num", "date", "bottle_sold", "state_bottle_retail", "category_name"]
    return price_elasticity_by_category(latest_per_invoice(_invoices(spark, raw_dir).select(needed)))


def run_county_consumption_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    return county_consumption_clusters(_invoices(spark, raw_dir), _county_dim(spark, raw_dir))


def run_approx_distinct_items_by_county(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx_distinct_items_by_county(_invoices(spark, raw_dir))


def run_approx_median_sale_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx_median_sale_by_category(_invoices(spark, raw_dir))


def run_approx_top_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx_top_items(_invoices(spark, raw_dir))


def run_sales_change_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    needed = ["invoice_num", "received_at", "date", "item_num", "category_name", "bottle_sold", "sale"]
    return sales_change_drivers(latest_per_invoice(_invoices(spark, raw_dir).select(needed)))
