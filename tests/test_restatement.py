import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from barrelhouse.plans import restatement
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_matches_sql(restatement.run_month_totals_as_known(spark, folder), "month_totals_as_known", folder)


def _lines(spark, rows):
    return spark.createDataFrame([(n, d, Decimal(v), s, dt.datetime.fromisoformat(at)) for n, d, v, s, at in rows],
                                 "invoice_num string, date string, volume_sold_ltr decimal(12,2), sale string, received_at timestamp_ntz")


#: Invented lines: a correction that moves its sale to another month, a repeat, and a line that comes late.
ROWS = [("INV-1", "01/30/2017", "1.00", "$2.00", "2017-01-31T23:59:59"), ("INV-1", "01/30/2017", "1.00", "$2.00", "2017-01-31T23:59:59"),
        ("INV-1", "02/01/2017", "3.00", "$5.00", "2017-03-02T00:00:00"), ("INV-2", "01/05/2017", "4.00", "$8.00", "2017-02-10T08:00:00")]


def test_totals_follow_what_was_known(spark):
    found = {(str(r.sale_month), str(r.as_of)): tuple(r)[2:] for r in restatement.month_totals_as_known(_lines(spark, ROWS)).collect()}
    none = (0, Decimal("0.00"), Decimal("0.00"))
    assert found == {
        ("2017-01-01", "2017-01-31"): (1, Decimal("1.00"), Decimal("2.00")), ("2017-01-01", "2017-02-28"): (2, Decimal("5.00"), Decimal("10.00")),
        ("2017-01-01", "2017-03-31"): (1, Decimal("4.00"), Decimal("8.00")),
        ("2017-02-01", "2017-02-28"): none, ("2017-02-01", "2017-03-31"): (1, Decimal("3.00"), Decimal("5.00")),
    }


def test_later_rows_change_no_earlier_total(spark):
    before = {tuple(r) for r in restatement.month_totals_as_known(_lines(spark, ROWS)).collect()}
    more = [*ROWS, ("INV-2", "01/05/2017", "9.00", "$1.00", "2017-05-01T00:00:00"), ("INV-3", "01/06/2017", "9.00", "$1.00", "2017-04-01T00:00:00")]
    after = restatement.month_totals_as_known(_lines(spark, more))
    assert {tuple(r) for r in after.where(F.col("as_of") <= dt.date(2017, 3, 31)).collect()} == before


def test_no_lines(spark):
    assert restatement.month_totals_as_known(_lines(spark, ROWS).limit(0)).count() == 0
