import datetime as dt
import glob
import os
import shutil
from decimal import Decimal

import pytest

from barrelhouse import schemas
from barrelhouse.sources import Warehouse
from barrelhouse.streaming import dashboard


def _line(num, date, received, county="Polk", bottles=1, store=1, sale="$10.00"):
    # Invented invoice lines for the test.
    return (num, date, store, "S", "1 Main", "C", "50000", None, 1, county, "1", "X", 1, "V",
            1, "I", 6, 750, "$1.00", "$1.50", bottles, sale, Decimal("0.75") * bottles,
            Decimal("0.20"), f"f_{received:%Y%m%d}.csv", received)


T0 = dt.datetime(2017, 1, 3, 4, 0)
BATCH1 = [_line("INV-1001", "01/02/2017", T0), _line("INV-1001", "01/02/2017", T0),
          _line("INV-1002", "01/02/2017", T0, county=None)]
BATCH2 = [_line("INV-1001", "01/02/2017", T0 + dt.timedelta(days=5), bottles=2),
          _line("INV-1003", "11/20/2016", T0 + dt.timedelta(days=1))]
BATCH3 = [_line("INV-1004", "01/03/2017", T0 + dt.timedelta(days=2)),
          _line("INV-1003", "11/20/2016", T0 + dt.timedelta(days=6), bottles=3)]


def _all(spark, *batches):
    return spark.createDataFrame([r for b in batches for r in b], schemas.RAW_INVOICES)


@pytest.fixture()
def heap_store(spark):
    """A session that keeps stream state on the heap, as Spark does by default."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before, heap = spark.conf.get(name), "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(name, heap)
    yield
    after = spark.conf.get(name)
    spark.conf.set(name, before)
    assert after == heap


def _state_endings(checkpoint):
    return {path.rsplit(".", 1)[1] for path in glob.glob(f"{checkpoint}/state/0/*/*.*")}


def _totals(rows):
    return sorted(map(tuple, rows.collect()), key=repr)


def test_dashboard_adds_a_repeated_batch_once(spark, tmp_root):
    wh = Warehouse(spark, tmp_root)
    changes = dashboard.line_changes(_all(spark, BATCH1))
    for batch_id in (0, 0, 1, 1):
        dashboard.add_to_totals(wh, changes, batch_id, "t")
    found = {(r.dimension, r.value): r.lines for r in dashboard.read_totals(wh, "t").where("dimension in ('all', 'county_name')").collect()}
    assert found == {("all", None): 4, ("county_name", "Polk"): 2, ("county_name", None): 2}
