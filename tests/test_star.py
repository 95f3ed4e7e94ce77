import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from barrelhouse import schemas
from barrelhouse.plans import staging, star

RUNNERS = {
    "stage_liquor_sales": staging.run_stage_liquor_sales,
    "stage_census": staging.run_stage_census,
    "stage_crime": staging.run_stage_crime,
    "build_store_dim": star.run_build_store_dim,
    "build_item_dim": star.run_build_item_dim,
    "build_time_dim": star.run_build_time_dim,
    "build_temperature_dim": star.run_build_temperature_dim,
    "build_county_census_dim": star.run_build_county_census_dim,
    "build_sales_fact": star.run_build_sales_fact,
}


def test_staged_schema(spark, sf0001):
    df = staging.run_stage_liquor_sales(spark, sf0001)
    assert df.schema.simpleString() == schemas.STAGING_LIQUOR_SALES.simpleString()


def test_sales_id_is_gap_free_and_independent_of_partitioning(spark, sf0001):
    staged = staging.stage_liquor_sales(spark.read.parquet(f"{sf0001}/liquor_invoices.parquet"))
    a = star.build_sales_fact(staged).collect()
    b = star.build_sales_fact(staged.repartition(3)).collect()
    ids = sorted(r.sales_id for r in a)
    assert ids == list(range(len(a)))
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    ordered = sorted(a, key=lambda r: r.sales_id)
    keys = [tuple((v is not None, v if v is not None else 0)
                  for v in (r.date.toordinal(), r.store_id, r.brand_id, r.item_id)) for r in ordered]
    assert keys == sorted(keys)


def _lines(spark, rows):
    # Invented invoice lines for the test.
    cols = schemas.RAW_SALES_TEXT.fieldNames()
    base = dict(invoice_num="INV-000000000001", date="01/05/2017", store_num=1, store_name="S",
                address="1 Main", city="C", zip="50000", store_location=None, county_num=1,
                county_name="Polk", category="1", category_name="X", vendor_num=1, vendor_name="V",
                item_num=1, item_name="I", pack=6, bottle_volume=750, state_bottle_cost="$15.00",
                state_bottle_retail="$22.50", bottle_sold=1, sale="$7.50",
                volume_sold_ltr=Decimal("0.75"), volume_sold_gal=Decimal("0.20"))
    data = [tuple({**base, **r}[c] for c in cols) for r in rows]
    return spark.createDataFrame(data, schemas.RAW_SALES_TEXT)


def test_fact_edge_cases(spark):
    lines = _lines(spark, [{"volume_sold_ltr": Decimal("0.38")}, {"volume_sold_ltr": Decimal("0.75")},
                           {"volume_sold_ltr": Decimal("2.50")}, {}, {}])
    fact = star.build_sales_fact(staging.type_sales_lines(lines)).collect()
    assert sorted(r.volume_sold for r in fact) == [0, 1, 1, 1, 3]
    assert sorted(r.sales_id for r in fact) == [0, 1, 2, 3, 4]
    items = star.build_item_dim(staging.type_sales_lines(lines)).collect()
    assert {r.state_bottle_cost for r in items} == {Decimal("15.00")}


def test_bad_values_fail(spark):
    with pytest.raises(Exception, match="money"):
        star.build_sales_fact(staging.type_sales_lines(_lines(spark, [{"sale": "abc"}]))).collect()
    with pytest.raises(Exception, match="date"):
        staging.type_sales_lines(_lines(spark, [{"date": "13/45/2017"}])).collect()
    with pytest.raises(Exception, match="zip_code"):
        star.build_store_dim(staging.type_sales_lines(_lines(spark, [{"zip": "50309-1234"}]))).collect()
    with pytest.raises(Exception, match="int"):
        staging.type_sales_lines(_lines(spark, [{"store_num": 2**40}])).collect()


def test_time_dim_weekday_and_county_match(spark):
    lines = _lines(spark, [{"date": "01/01/2017"}, {"date": "1/5/2017"}])
    rows = {r.date: r for r in star.build_time_dim(staging.type_sales_lines(lines)).collect()}
    assert rows[dt.date(2017, 1, 1)].weekday == 0
    assert rows[dt.date(2017, 1, 5)].day == 5
    census = spark.createDataFrame([("Iowa", "Polk County", 10), ("Texas", "Polk County", 20)],
                                   "state string, county string, total_pop int")
    for m in star.CENSUS_MEASURES[1:]:
        census = census.withColumn(m, F.lit(1))
    crime = spark.createDataFrame([("Polk County, IA", Decimal("5.0")), ("Polk County, TX", Decimal("9.0"))],
                                  "county_name string, crime_rate_per_100000 decimal(7,1)")
    dim = star.build_county_census_dim(census, crime).collect()
    assert [(r.county, r.total_pop, r.crime_rate_per_100000) for r in dim] == [("Polk", 10, Decimal("5.0"))]


def test_temperature_dim_only_evaluates_kept_rows(spark):
    rows = [("NA", "US", "Iowa", "A", 1, 5, 2017, Decimal("40.0")),
            ("NA", "US", "Ohio", "A", 2, 30, 2017, Decimal("41.0"))]
    df = spark.createDataFrame(rows, schemas.STAGING_TEMPERATURE)
    assert star.build_temperature_dim(df).count() == 1
    bad = spark.createDataFrame([("NA", "US", "Iowa", "A", 2, 30, 2017, Decimal("1.0"))], schemas.STAGING_TEMPERATURE)
    with pytest.raises(Exception, match="impossible date"):
        star.build_temperature_dim(bad).collect()


def test_sequential_ids_split_a_hot_group_of_equal_rows(spark):
    from barrelhouse.operators.keys import add_sequential_id
    rows = [(1, "hot")] * 3000 + [(i, f"k{i}") for i in range(2, 3002)]
    df = spark.createDataFrame(rows, "a int, b string")
    numbered = add_sequential_id(df, [F.col("a"), F.col("b")], num_partitions=6)
    slices = numbered.where(F.col("b") == "hot").select(F.spark_partition_id()).distinct().count()
    ids = sorted(r.id for r in numbered.collect())
    assert ids == list(range(6000))
    hot_ids = sorted(r.id for r in numbered.where(F.col("b") == "hot").collect())
    assert hot_ids == list(range(3000))
    assert slices > 1
