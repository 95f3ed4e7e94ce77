"""Connected components of a graph that only exists as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelhouse.session import shared_dir

_SLICES = 64


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Give every linked node the smallest node id that it can reach.

    ``links`` has two columns of one ordered type (``a`` and ``b``); direction, repeats and
    self-links do not matter. Returns ``node, component`` for each node with a link to another
    one; a node without links is its own component and is left out.

    Each round joins every node to the smallest neighbour twice: first the larger neighbours,
    then the smaller ones, after which the links are stars. Minima are combined before each
    shuffle and the links of one node are dealt to many tasks, so no group of links is ever
    gathered. Every round is checkpointed, which keeps the plan short and survives lost
    executors.
    """
    spark = links.sparkSession
    shared_dir(spark)
    a, b = F.col("a"), F.col("b")
    stars = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a != b).distinct()
    stars, before = _settle(stars)
    for _ in range(max_rounds):
        if before is None:
            break
        stars, now = _settle(_small_star(_large_star(stars)))
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    members = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return members.unionByName(roots)


def _settle(stars: DataFrame) -> tuple[DataFrame, tuple | None]:
    """Write the links out and fingerprint them; None for an empty table."""
    stars = stars.checkpoint()
    n, mark = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return stars, (n, mark) if n else None


def with_least(links: DataFrame) -> DataFrame:
    """``a, b, least``: every link with the smallest ``b`` of its ``a``.

    The links of one ``a`` are dealt to up to ``_SLICES`` places, each of which learns the smallest ``b`` of all, so
    that a node with very many links does not meet them all in one task.
    """
    links = links.withColumn("slice", F.pmod(F.xxhash64("b"), F.lit(_SLICES)))
    least = (
        links.groupBy("a", "slice").agg(F.min("b").alias("least"))
        .groupBy("a").agg(F.min("least").alias("least"), F.collect_list("slice").alias("slices"))
        .select("a", "least", F.explode("slices").alias("slice"))
    )
    return links.join(least, ["a", "slice"]).select("a", "b", "least")


def _large_star(stars: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest node among it and its neighbours."""
    both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return with_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    hung = [F.struct(F.col(node).alias("a"), F.col("least").alias("b")) for node in ("a", "b")]
    return with_least(stars).select(F.inline(F.array(*hung))).where("a != b").distinct()
