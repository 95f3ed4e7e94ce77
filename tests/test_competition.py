import collections
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from barrelhouse.plans import competition
from tests.oracle import assert_matches_sql

RUNNERS = {"nearest_rival_store": competition.run_nearest_rival_store, "items_bought_together": competition.run_items_bought_together}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name", sorted(RUNNERS))
def test_matches_sql(spark, name, folder, request):
    folder = request.getfixturevalue(folder)
    assert_matches_sql(RUNNERS[name](spark, folder), name, folder)


def _km(a, b):
    (lat, long), (lat2, long2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((long2 - long) / 2) ** 2
    return 2 * competition.EARTH_KM * math.asin(min(1, math.sqrt(h)))


def _stores(spark, places):
    rows = [(n, "01/02/2017", f"1 Main\nTOWN\n({lat:.6f}, {long:.6f})") for n, (lat, long) in places.items()]
    return spark.createDataFrame(rows, "store_num long, date string, store_location string")


def test_nearest_rival_matches_every_pair(spark):
    # Made-up stores: a dense town, a crowd at one place, the date line, both poles, and a lone island.
    chance = random.Random(2)
    spots = [(41.6 + chance.gauss(0, 0.02), -93.6 + chance.gauss(0, 0.02)) for _ in range(80)]
    spots += [(42.0, -91.5)] * 20 + [(10, 179.999), (10, -179.999), (89.99, 5), (89.99, -175), (-90, 0), (-20.5, 57.5)]
    places = {k + 1: (round(lat, 6), round(long, 6)) for k, (lat, long) in enumerate(spots)}
    found = {r.store_num: r for r in competition.nearest_rival_store(_stores(spark, places)).collect()}
    assert found.keys() == places.keys()
    for n, place in places.items():
        km, rival = min((round(_km(place, other), 6), m) for m, other in places.items() if m != n)
        assert found[n].rival_store_num == rival
        assert abs(found[n].distance_km - km) < 1e-5


def test_position_rules_and_a_single_store(spark):
    rows = [(1, "01/02/2017", "x (41.0, -93.0)"), (1, "01/03/2017", "x (42.5, -93.0)"), (1, "01/03/2017", "x (42.0, -92.0)"),
            (1, "01/03/2017", "x (42.0, -93.0)"), (1, "02/01/2017", "x (91.0, -93.0)"), (1, "02/02/2017", "no place"), (2, "01/02/2017", None)]
    invoices = spark.createDataFrame(rows, "store_num long, date string, store_location string")
    assert [tuple(map(float, r)) for r in competition.store_positions(invoices).collect()] == [(1, 42, -93)]
    assert [tuple(r) for r in competition.nearest_rival_store(invoices).collect()] == [(1, None, None)]
    assert competition.nearest_rival_store(invoices.limit(0)).count() == 0


def test_partners_of_a_huge_invoice(spark, monkeypatch):
    monkeypatch.setattr(competition, "BASKET_SLICE", 7)
    chance = random.Random(3)
    baskets = {"A": range(60), **{f"B{k}": chance.sample(range(40), 4) for k in range(80)}, "C": [5], "D": [99]}
    rows = [(f"{name}{n % 1000:03d}", item) for name, items in baskets.items() for n, item in enumerate([*items, *items])]
    lines = spark.createDataFrame(rows, "invoice_num string, item_num long")
    together = collections.Counter(p for items in baskets.values() for p in itertools.permutations(set(items), 2))
    holding = collections.Counter(i for items in baskets.values() for i in set(items))
    expected = set()
    for item in holding:
        best = sorted((-n, b) for (a, b), n in together.items() if a == item)[:5]
        expected |= {(item, k, b, -n, round(-n / holding[item], 9), round(-n / holding[item] / (holding[b] / len(baskets)), 9)) for k, (n, b) in enumerate(best, 1)}
    found = competition.items_bought_together(lines).withColumns({c: F.round(c, 9) for c in ("confidence", "lift")})
    assert {tuple(r) for r in found.collect()} == expected
    assert competition.items_bought_together(lines.limit(0)).count() == 0
