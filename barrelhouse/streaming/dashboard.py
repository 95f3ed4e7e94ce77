"""Monthly sales totals that follow the stream of deliveries, with corrections replacing what they correct.

Spark's state store keeps the versions of every invoice line. A micro-batch turns the lines that it touches into signed
changes: the new latest version is added, and the one that counted before is taken back. The changes are summed per group
and added to the small table of totals, so the work of a batch depends on its own lines and not on the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelhouse.functions import parse_money
from barrelhouse.plans.consumption import sale_date
from barrelhouse.sources import Warehouse
from barrelhouse.streaming.jobs import read_invoice_stream, run_with_state

DIMENSIONS = ("county_name", "city", "category_name", "vendor_num")
KEYS = ("dimension", "value", "year", "month")
MEASURES = {"lines": "bigint", "bottles": "bigint", "volume_liters": "decimal(22,2)", "amount": "decimal(18,2)"}


def _version(*more: Column) -> Column:
    """What a delivered row says about its line, ordered by arrival."""
    d = sale_date()
    return F.struct("received_at", *more, F.year(d).alias("year"), F.month(d).alias("month"), *DIMENSIONS,
                    F.col("bottle_sold").cast("bigint").alias("bottles"), F.col("volume_sold_ltr").alias("volume_liters"),
                    parse_money("sale").alias("amount"))


def line_changes(lines: DataFrame) -> DataFrame:
    """Signed changes that the lines of each micro-batch bring: the versions that begin or cease to count.

    ``read_at`` is the time that Spark fixes for a micro-batch and keeps when it repeats one, so it tells this batch's rows from
    earlier ones. Rows delivered again, or older than what is known, change nothing.
    """
    versions = (lines.withColumn("read_at", F.current_timestamp())
                .groupBy("invoice_num").agg(F.collect_set(_version(F.col("read_at"))).alias("versions"))
                .withColumn("now", F.current_timestamp()))
    latest = versions.select(F.array_max("versions").alias("new"),
                             F.array_max(F.filter("versions", lambda v: v["read_at"] != F.col("now"))).alias("old"))
    changed = latest.where(F.col("old").isNull() | (F.col("old.received_at") < F.col("new.received_at")))
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("v")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("v")))
    return changed.select(F.inline(F.filter(signed, lambda s: s["v"].isNotNull()))).select("sign", "v.*").drop("received_at", "read_at")


def total_changes(changes: DataFrame) -> DataFrame:
    """Changes summed for each value of each dimension and month, and under the dimension ``all``."""
    groups = F.array(F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value")),
                     *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in DIMENSIONS])
    rows = changes.select("*", F.inline(groups), F.lit(1).alias("lines"))
    return rows.groupBy(*KEYS).agg(*[F.sum(F.col(m) * F.col("sign")).cast(t).alias(m) for m, t in MEASURES.items()])


def dashboard_totals(current_lines: DataFrame) -> DataFrame:
    """The totals of invoice lines that each occur once, in one pass."""
    return total_changes(current_lines.select(F.lit(1).alias("sign"), _version().alias("v")).select("sign", "v.*"))


def add_to_totals(warehouse: Warehouse, changes: DataFrame, batch_id: int, table: str) -> None:
    """Add the changes of one micro-batch to the table of totals, once even if the batch is repeated after a failure.

    Every row notes the last batch that the table holds. The new version of the table appears as a whole.
    """
    new = total_changes(changes)
    if warehouse.exists(table):
        held = warehouse.read(table)
        last = held.agg(F.max("batch_id")).first()[0]
        if last is not None and last >= batch_id:
            return
        new = held.drop("batch_id").unionByName(new).groupBy(*KEYS).agg(*[F.sum(m).cast(t).alias(m) for m, t in MEASURES.items()])
    # A group that a correction has emptied stays without lines; readers do not see it.
    warehouse.write(new.withColumn("batch_id", F.lit(batch_id).cast("bigint")), table)


def read_totals(warehouse: Warehouse, table: str = "dashboard_totals") -> DataFrame:
    """The totals after the last finished micro-batch; may be read at any time."""
    return warehouse.read(table).where("lines > 0").drop("batch_id")


def stream_dashboard_totals(spark: SparkSession, landing: str, output_root: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, table: str = "dashboard_totals") -> DataFrame:
    """Bring the totals up to date with all deliveries in ``landing`` and return them.

    The next run goes on where this one stopped. A table of totals belongs to one ``checkpoint``.
    """
    warehouse = Warehouse(spark, output_root)
    changes = line_changes(read_invoice_stream(spark, landing, "parquet", max_files_per_trigger))
    run_with_state(spark, changes.writeStream.outputMode("update")
                   .foreachBatch(lambda batch, batch_id: add_to_totals(warehouse, batch, batch_id, table))
                   .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    return read_totals(warehouse, table)
