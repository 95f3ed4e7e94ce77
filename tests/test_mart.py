import pytest

from barrelhouse.plans import mart, staging
from barrelhouse.plans.deliveries import latest_per_invoice
from barrelhouse.sources import read_raw
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name", ["build_consumption_mart", "conform_invoice_lines"])
def test_matches_sql(spark, folder, name, request):
    folder = request.getfixturevalue(folder)
    assert_matches_sql(getattr(mart, f"run_{name}")(spark, folder), name, folder)


def test_gaps_are_filled_from_the_same_store_or_item(spark):
    # Invented lines: the second has gaps, the last has no other line to learn from.
    rows = [("a", "01/01/2016", 1, "o'neal", "10", "Gin", 5, "Old", 7), ("b", "01/02/2016", 1, None, None, None, None, None, 7),
            ("c", "01/03/2016", 1, "ONEAL", "10", None, 5, "New", 7), ("d", "01/04/2016", 2, "Nowhere", None, "rum", None, "Own", 8),
            ("e", "01/03/2016", 1, "ONeal", "10", "dry gin", 5, "Mew", 9), ("f", "01/03/2016", 1, "ONeal", "11", None, 6, None, 9)]
    lines = spark.createDataFrame([(*r, 1, 1.0, "$2.00") for r in rows], "invoice_num string, date string, store_num long, county_name string, category string, "
                                  "category_name string, vendor_num long, vendor_name string, item_num long, bottle_sold int, volume_sold_ltr double, sale string")
    census = spark.createDataFrame([(19141, "Iowa", "O'Neal County")], "county_id long, state string, county string")
    found = {r.invoice_num: tuple(r)[3:9] + tuple(r)[-3:] for r in mart.conform_invoice_lines(lines, census).collect()}
    known = (19141, "O'Neal", "10", "DRY GIN", 5, "Mew")
    assert found == {"a": (*known, False, False, False), "b": (*known, True, True, True), "c": (*known, False, False, False), "e": (*known, False, False, False),
                     "d": (None, None, None, "RUM", None, "Own", False, False, False), "f": (19141, "O'Neal", "11", None, 6, None, False, False, False)}


def test_mart_and_quarantine_hold_every_line_once(spark, sf0001):
    wh = staging.fresh_warehouse(spark)
    invoices, *others = (read_raw(spark, sf0001, t) for t in ("liquor_invoices", "county_census", "county_crime", "temperature_readings"))
    found = mart.build_consumption_mart(wh, invoices, *others)
    quarantine = wh.read("consumption_quarantine")
    assert quarantine.columns == invoices.columns and quarantine.where("county_name is null").count() > 0
    assert quarantine.select("invoice_num").distinct().count() == quarantine.count()
    current = latest_per_invoice(invoices)
    assert quarantine.exceptAll(current).count() == 0
    total = lambda df, column: df.selectExpr(f"coalesce(sum({column}), 0)").first()[0]
    assert total(found, "bottles") + total(quarantine, "bottle_sold") == total(current, "bottle_sold")


def test_county_names_agree_whatever_case_and_apostrophes(spark):
    # Invented counties; two share a name.
    census = spark.createDataFrame([(19141, "Iowa", "O'Neal County", 10, 5, 1.5), (19143, "Iowa", "ONeal County", 20, 6, 2.5), (1, "Ohio", "O'Neal County", 30, 7, 3.5)],
                                   "county_id long, state string, county string, total_pop int, income_per_cap int, poverty double")
    crime = spark.createDataFrame([(19, 141, 7.0), (19, 141, 4.0), (1, 1, 1.0)], "fips_st int, fips_cty int, crime_rate_per_100000 double")
    (row,) = mart.county_facts(census, crime).collect()
    assert row.asDict() == {
        "county_id": 19141, "county_key": "oneal", "county": "O'Neal County", "total_pop": 10, "income_per_cap": 5, "poverty": 1.5, "crime_rate_per_100000": 4.0}
