import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from barrelhouse import functions as bf
from barrelhouse import schemas
from barrelhouse.plans import consumption, staging


def _one(spark, expr, schema="x string", value=None):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).collect()[0].r


def test_parse_money(spark):
    df = spark.createDataFrame([("$12.50",), ("$104997.88",), (None,)], "s string")
    assert [r.v for r in df.select(bf.parse_money("s").alias("v")).collect()] == [
        Decimal("12.50"), Decimal("104997.88"), None]
    for bad in ["abc", "$1,000.00", "-$1.00", "$1.5", "$1234567.00"]:
        with pytest.raises(Exception, match="invalid money"):
            spark.createDataFrame([(bad,)], "s string").select(bf.parse_money("s")).collect()
        assert _one(spark, bf.parse_money(F.col("x"), strict=False), value=bad) is None


def test_dates_and_parts(spark):
    assert _one(spark, bf.parse_us_date("x"), value="01/05/2017") == dt.date(2017, 1, 5)
    assert _one(spark, bf.parse_us_date("x"), value="1/5/2017") == dt.date(2017, 1, 5)
    assert _one(spark, bf.parse_us_date("x", strict=False), value="2017-01-05") is None
    with pytest.raises(Exception, match="unparseable date"):
        _one(spark, bf.parse_us_date("x"), value="31/31/2017")
    df = spark.createDataFrame([(2017, 1, 5)], "y int, m int, d int")
    row = df.select(bf.make_date_strict("y", "m", "d").alias("d"),
                    F.concat(F.col("y").cast("string"), bf.zero_pad("m"), bf.zero_pad("d")).alias("t")).collect()[0]
    assert (row.d, row.t) == (dt.date(2017, 1, 5), "20170105")
    sunday = spark.createDataFrame([(dt.date(2017, 1, 1),)], "d date")
    r = sunday.select(bf.weekday_zero_based("d").alias("a"), bf.weekday_one_based("d").alias("b")).collect()[0]
    assert (r.a, r.b) == (0, 1)


def test_ratio_and_text(spark):
    df = spark.createDataFrame([(10, 0), (10, None), (10, 4)], "t int, p int")
    assert [r.v for r in df.select(bf.per_capita("t", "p").alias("v")).collect()] == [None, None, 2.5]
    names = spark.createDataFrame([("Polk County",), ("Ab",), ("Des Moines County County",)], "s string")
    got = names.select(bf.strip_suffix("s", 7).alias("a"), bf.take_right("s", 2).alias("b"),
                       bf.remove_word("s", " County").alias("c")).collect()
    assert [(r.a, r.b, r.c) for r in got] == [("Polk", "ty", "Polk"), ("", "Ab", "Ab"),
                                              ("Des Moines County", "ty", "Des Moines")]


def test_json_keys_match_exactly(spark, tmp_root):
    path = f"{tmp_root}/t.json"
    with open(path, "w") as fh:
        fh.write(json.dumps({"City": "Ames", "region": "NA", "temperature": 41.5}) + "\n{}\n")
    rows = staging.read_temperature_json(spark, path).collect()
    assert rows[0].city is None and rows[0].region == "NA" and rows[0].temperature == Decimal("41.5")
    assert all(v is None for v in rows[1])
    assert os.path.exists(path)


def test_county_match_is_exact_and_ties_go_to_smaller_key(spark):
    census = spark.createDataFrame(
        [("Iowa", "Polk County", 1, 100, 20000), ("Iowa", "Story County", 2, 100, 20000),
         ("Texas", "Polk County", 3, 100, 20000)],
        "state string, county string, county_id bigint, total_pop int, income_per_cap int")
    lines = spark.createDataFrame(
        [("POLK", Decimal("5.00")), (None, Decimal("5.00")), ("Polk", Decimal("1.00")),
         ("Story", Decimal("1.00"))], "county_name string, volume_sold_ltr decimal(12,2)")
    rows = consumption.top_counties_per_capita(lines, census, k=1).collect()
    assert [(r.county, r.volume_liters) for r in rows] == [("Polk", Decimal("1.00"))]
    enriched = consumption.enrich_sales_with_census(lines, census).collect()
    assert sorted(r.county_id for r in enriched) == [1, 2]


def test_money_text_round_trips(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    values = []

    @settings(max_examples=200, deadline=None)
    @given(st.integers(min_value=0, max_value=99_999_999))
    def collect(cents):
        values.append(cents)

    collect()
    texts = [(f"${c // 100}.{c % 100:02d}",) for c in values]
    rows = spark.createDataFrame(texts, "s string").select("s", bf.parse_money("s").alias("v")).collect()
    for r in rows:
        assert f"${r.v}" == r.s


def test_normalized_county_match(spark):
    census = spark.createDataFrame(
        [("Iowa", "Polk County", 1, 100, 20000)],
        "state string, county string, county_id bigint, total_pop int, income_per_cap int")
    lines = spark.createDataFrame(
        [("POLK", Decimal("5.00")), (" polk ", Decimal("1.00")), ("Polk", Decimal("2.00")), (None, Decimal("9.00"))],
        "county_name string, volume_sold_ltr decimal(12,2)")
    exact = consumption.per_capita_by_county(lines, census).collect()
    loose = consumption.per_capita_by_county(lines, census, normalize=True).collect()
    assert [(r.county, r.volume_liters) for r in exact] == [("Polk", Decimal("2.00"))]
    assert [(r.county, r.volume_liters) for r in loose] == [("POLK", Decimal("8.00"))]
    assert len(consumption.enrich_sales_with_census(lines, census, normalize=True).collect()) == 3


def test_money_text_allows_nothing_after_the_cents(spark):
    from barrelhouse.functions.money import is_valid_money
    rows = spark.createDataFrame([("$12.50",), ("$12.50\n",), ("$12.50\r\n",), ("$12.5",)], "m string")
    assert [r[0] for r in rows.select(is_valid_money("m")).collect()] == [True, False, False, False]
