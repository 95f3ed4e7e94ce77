"""What stores sell beside each other: nearest rivals and items bought together.

Each ``run_<name>(spark, raw_dir)`` reads the raw tables from ``raw_dir`` (one
``<table>.parquet`` per raw table) and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelhouse.functions import strip_suffix
from barrelhouse.operators.joins import join_small
from barrelhouse.operators.relational import top_k
from barrelhouse.plans.consumption import sale_date
from barrelhouse.plans.deliveries import COORDINATES, latest_per_invoice
from barrelhouse.session import shared_dir
from barrelhouse.sources import read_raw

EARTH_KM = 6371.0
#: Edge of the first search cells; each further search has cells eight times as wide, up to the size of the globe.
FIRST_CELL_KM = 0.05
#: Invoices with more items than this are dealt to several tasks.
BASKET_SLICE = 100


def store_positions(invoices: DataFrame) -> DataFrame:
    """``store_num, lat, long``: where each store was on its latest sale date with a position.

    Of several positions on that day the smallest latitude counts, then the smallest longitude. Impossible ones are ignored.
    """
    lat, long = (F.regexp_extract("store_location", COORDINATES, k).try_cast("decimal(9,6)") for k in (1, 2))
    located = invoices.where(F.col("store_location").rlike(COORDINATES)).select("store_num", sale_date().alias("day"), lat.alias("lat"), long.alias("long"))
    located = located.where((F.abs("lat") <= 90) & (F.abs("long") <= 180))
    best = located.groupBy("store_num").agg(F.max(F.struct("day", (-F.col("lat")).alias("south"), (-F.col("long")).alias("west"))).alias("p"))
    return best.select("store_num", (-F.col("p.south")).alias("lat"), (-F.col("p.west")).alias("long"))


def _cell(width: float) -> list[Column]:
    return [F.floor(F.col(axis) / width).alias(f"{axis}_cell") for axis in "xyz"]


def nearest_places(places: DataFrame) -> DataFrame:
    """For each place (``x, y, z`` in km, ``store_num``) the nearest other one: ``store_num, rival, chord`` (km, straight through the earth).

    Space is cut into cubes. A place is compared with those in its own cube and the 26 around it, which holds every place
    within a cube's width. Only places without one so near search again, among wider cubes. These are thinly spread, so each
    search compares a place with few others on average, however unevenly the places lie.
    """
    places = places.select("store_num", "x", "y", "z").checkpoint()
    open_places, found, width = places, [], FIRST_CELL_KM
    around = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    while True:
        cells = ["x_cell", "y_cell", "z_cell"]
        asked = open_places.select(F.col("store_num").alias("asking"), *[F.col(a).alias(f"own_{a}") for a in "xyz"], *_cell(width))
        for cell in cells:
            asked = asked.withColumn("step", F.explode(around)).withColumn(cell, F.col(cell) + F.col("step")).drop("step")
        near = asked.join(places.select("store_num", "x", "y", "z", *_cell(width)), cells).where("asking <> store_num")
        chord = F.sqrt(sum((F.col(a) - F.col(f"own_{a}")) ** 2 for a in "xyz"))
        # Distances that differ by less than a millimetre are equal.
        best = near.groupBy("asking").agg(F.min(F.struct(F.round(chord, 6), F.col("store_num").alias("rival"), chord.alias("chord"))).alias("b"))
        best = best.where(F.col("b.chord") <= width).select(F.col("asking").alias("store_num"), "b.rival", "b.chord").checkpoint()
        found.append(best)
        open_places = open_places.join(best, "store_num", "left_anti").checkpoint()
        if width > 2 * EARTH_KM or open_places.isEmpty():
            break
        width *= 8
    rivals = found[0]
    for more in found[1:]:
        rivals = rivals.unionByName(more)
    return rivals


def nearest_rival_store(invoices: DataFrame) -> DataFrame:
    """Each store's nearest other store and the great-circle distance; null if no other store has a position.

    Ties go to the smaller number. Stores at the same place are each other's rivals at distance 0; for all others one
    store stands for each place.
    """
    shared_dir(invoices.sparkSession)
    stores = store_positions(invoices)
    here = Window.partitionBy("lat", "long").orderBy("store_num")
    stores = stores.select("*", F.row_number().over(here).alias("turn"), F.lead("store_num").over(here).alias("next"),
                           F.first("store_num").over(here).alias("first")).checkpoint()
    lat, long = F.radians(F.col("lat").cast("double")), F.radians(F.col("long").cast("double"))
    places = stores.where("turn = 1").select("store_num", (EARTH_KM * F.cos(lat) * F.cos(long)).alias("x"),
                                             (EARTH_KM * F.cos(lat) * F.sin(long)).alias("y"), (EARTH_KM * F.sin(lat)).alias("z"))
    same = F.when(F.col("turn") == 1, F.col("next")).otherwise(F.col("first"))
    arc = F.when(F.col("chord").isNotNull(), 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.col("chord") / (2 * EARTH_KM))))
    return stores.join(nearest_places(places), "store_num", "left").select(
        "store_num", F.coalesce(same, "rival").alias("rival_store_num"), F.when(same.isNotNull(), 0.0).otherwise(arc).alias("distance_km"))


def _pairs(baskets: DataFrame) -> DataFrame:
    """Every ordered pair of items in each basket, from a slice of the basket and the whole of it."""
    return baskets.select("items", F.explode("slice").alias("item_num")).select("item_num", F.explode("items").alias("partner_item_num"))


def items_bought_together(current_lines: DataFrame, k: int = 5) -> DataFrame:
    """For each item, the ``k`` other items that share the most invoices with it, with confidence and lift.

    ``current_lines`` has each invoice line once. An invoice's items are one array, no longer than the list of all items. Long
    ones are cut into slices that go to different tasks, since their pairs grow with the square of their length. Pairs are
    counted before they are shuffled.
    """
    shared_dir(current_lines.sparkSession)
    baskets = (current_lines.groupBy(strip_suffix("invoice_num", 3).alias("invoice"))
               .agg(F.collect_set("item_num").alias("items")).select("items").checkpoint())
    invoices = baskets.count()
    size = F.size("items")
    short = baskets.where(size <= BASKET_SLICE).withColumn("slice", F.col("items"))
    starts = F.sequence(F.lit(1), size, F.lit(BASKET_SLICE))
    long = baskets.where(size > BASKET_SLICE).select("items", F.explode(F.transform(starts, lambda s: F.slice("items", s, BASKET_SLICE))).alias("slice"))
    pairs = _pairs(short.unionByName(long.repartition(F.xxhash64("slice"))))
    together = pairs.where("item_num <> partner_item_num").groupBy("item_num", "partner_item_num").agg(F.count(F.lit(1)).alias("invoices_together"))
    best = top_k(together, k, [F.desc("invoices_together"), F.asc("partner_item_num")], ["item_num"])
    holding = baskets.select(F.explode("items").alias("item_num")).groupBy("item_num").agg(F.count(F.lit(1)).alias("holding")).checkpoint()
    joined = join_small(join_small(best, holding, "item_num"),
                        holding.select(F.col("item_num").alias("partner_item_num"), F.col("holding").alias("partner_holding")), "partner_item_num")
    confidence = F.col("invoices_together") / F.col("holding")
    return joined.select("item_num", "rank", "partner_item_num", "invoices_together", confidence.alias("confidence"),
                         (confidence / (F.col("partner_holding") / F.lit(invoices))).alias("lift"))


def run_nearest_rival_store(spark: SparkSession, raw_dir: str) -> DataFrame:
    return nearest_rival_store(read_raw(spark, raw_dir, "liquor_invoices"))


def run_items_bought_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    invoices = read_raw(spark, raw_dir, "liquor_invoices")
    return items_bought_together(latest_per_invoice(invoices.select("invoice_num", "received_at", "item_num")))
