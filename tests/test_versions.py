import datetime as dt

import pytest
from pyspark.sql import functions as F

from barrelhouse.plans import staging, versions
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_matches_sql(versions.run_build_versioned_star(spark, folder), "build_versioned_star", folder)


def line(num, day, name, cost="$1.00"):
    # An invented line of one store and one item.
    return (num, f"01/{day:02d}/2016", 1, name, None, 7, "gin", cost, "$2.00", 1, 1.0, "$2.00")


COLUMNS = ("invoice_num string, date string, store_num long, store_name string, address string, item_num long, item_name string, "
           "state_bottle_cost string, state_bottle_retail string, bottle_sold int, volume_sold_ltr double, sale string")


def test_an_old_name_starts_a_new_version_and_sales_name_theirs(spark):
    rows = [line("a", 1, None), line("b", 2, "Ann's"), line("c", 2, "Zed's"), line("d", 4, None), line("e", 6, "Bob's"), line("f", 9, "Ann's")]
    warehouse = staging.fresh_warehouse(spark)
    found = versions.build_versioned_star(warehouse, spark.createDataFrame(rows, COLUMNS)).where("dimension = 'store'").orderBy("version").collect()
    day = lambda k: dt.date(2016, 1, k)
    assert [(r.version, r.store_name, r.valid_from, r.valid_to, r.lines) for r in found] == [
        (1, "Ann's", day(1), day(5), 4), (2, "Bob's", day(6), day(8), 1), (3, "Ann's", day(9), None, 1)]
    sales = {r.invoice_num: (r.store_version, r.item_version) for r in warehouse.read("versioned_sales").collect()}
    assert sales == {"a": (1, 1), "b": (1, 1), "c": (1, 1), "d": (1, 1), "e": (2, 1), "f": (3, 1)}


def test_malformed_prices_fail_and_publish_nothing(spark):
    warehouse = staging.fresh_warehouse(spark)
    rows = spark.createDataFrame([line("a", 1, "Ann's"), line("b", 1, "Ann's", "$9")], COLUMNS)
    with pytest.raises(Exception, match="invalid money text"):
        versions.build_versioned_star(warehouse, rows)
    assert not warehouse.exists("store_versions")
    assert versions.build_versioned_star(warehouse, rows.where(F.lit(False))).count() == 0
