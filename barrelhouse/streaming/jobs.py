"""Streaming jobs: incremental staging, running totals, dedupe, quarantine, windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barrelhouse import schemas
from barrelhouse.functions import parse_money
from barrelhouse.plans.consumption import sale_date
from barrelhouse.plans.staging import type_sales_lines
from barrelhouse.sources import Warehouse
from barrelhouse.sources.csv import READ_OPTIONS


def read_invoice_stream(spark: SparkSession, landing: str, fmt: str = "parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the delivery files of ``landing``, oldest first.

    Parquet deliveries carry all 26 columns; CSV deliveries carry the 24 line columns by
    position. ``max_files_per_trigger`` bounds the size of each micro-batch.
    """
    reader = spark.readStream.option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "csv":
        return reader.schema(schemas.RAW_SALES_TEXT).options(**READ_OPTIONS).csv(landing)
    return reader.schema(schemas.RAW_INVOICES).parquet(landing)


def finish(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


#: Spark's default store keeps all state on the heap, where a stream that learns ever more keys comes to a halt.
#: RocksDB keeps it on local disk.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_with_state(spark: SparkSession, writer: DataStreamWriter, output: str | None = None) -> StreamingQuery:
    """Run a stream that keeps state to its end, with ``STATE_STORE`` whatever the session sets for others.

    A stream takes its settings over when it starts. One that goes on from a checkpoint keeps the store it began with.
    """
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        query = writer.start(output)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    return finish(query)


def incremental_sales_load(spark: SparkSession, landing: str, output: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stage every CSV delivery not staged before, appending typed rows to ``output``.

    Runs until the files present at start are processed, then stops; the next run picks
    up files added since. The file sink's log makes each file's rows appear once.
    """
    lines = read_invoice_stream(spark, landing, "csv", max_files_per_trigger)
    staged = type_sales_lines(lines.select(*schemas.RAW_SALES_TEXT.fieldNames()))
    query = (staged.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(output))
    return finish(query)


def daily_county_volume(lines: DataFrame) -> DataFrame:
    """Lines and litres per sale date and county name (null county is a group)."""
    return lines.groupBy(sale_date().alias("date"), "county_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("volume_sold_ltr").alias("volume_liters"))


def stream_daily_county_volume(spark: SparkSession, landing: str, output_root: str,
                               checkpoint: str, max_files_per_trigger: int | None = None,
                               table: str = "daily_county_volume") -> DataFrame:
    """Keep running per-day, per-county totals as deliveries arrive.

    The running totals live in the checkpointed state store; each micro-batch writes the
    full result (bounded by days times counties) as a new table version, so readers always
    see one complete snapshot and a restart continues from the stored totals.
    """
    totals = daily_county_volume(read_invoice_stream(spark, landing, "parquet", max_files_per_trigger))
    warehouse = Warehouse(spark, output_root)

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        warehouse.write(batch, table)

    run_with_state(spark, totals.writeStream.outputMode("complete").foreachBatch(write_snapshot)
                   .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    return warehouse.read(table)


def first_delivered_lines(lines: DataFrame) -> DataFrame:
    """Each invoice number's first delivered row, emitted once across all micro-batches.

    Within a micro-batch the earliest received row wins, a row without an arrival time last. Each
    task keeps one row per number before the shuffle, so a number that fills much of a batch costs
    one row per task, and again after it. Built-in deduplication then remembers the numbers seen.
    """

    # Defined here so that both are shipped to the Python workers by value.
    def first_rows(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        if not held:
            return []
        table = pa.Table.from_batches(held).combine_chunks()
        number = table["invoice_num"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        arrival = table["received_at"].cast(pa.int64()).fill_null(2**63 - 1).to_numpy()
        order = np.lexsort((arrival, number))
        first = np.diff(number[order], prepend=-1) != 0
        return table.take(pa.array(order[first])).to_batches()

    def earliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, settled = [], 0, 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows > 2 * settled + 50_000:
                held = first_rows(held)
                rows = settled = sum(map(len, held))
        yield from first_rows(held)

    schema = lines.schema
    return (lines.mapInArrow(earliest, schema).repartition("invoice_num").mapInArrow(earliest, schema)
            .dropDuplicates(["invoice_num"]))


def stream_dedupe_invoice_lines(spark: SparkSession, landing: str, output: str, checkpoint: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each invoice number's first delivered row to ``output`` exactly once."""
    firsts = first_delivered_lines(read_invoice_stream(spark, landing, "parquet", max_files_per_trigger))
    run_with_state(spark, firsts.writeStream.format("parquet").outputMode("append")
                   .option("checkpointLocation", checkpoint).trigger(availableNow=True), output)
    return spark.read.parquet(output)


def is_late(days: int = 30):
    """True when a line arrived more than ``days`` calendar days after its sale date."""
    return F.datediff(F.to_date("received_at"), sale_date()) > days


def stream_late_line_quarantine(spark: SparkSession, landing: str, quarantine: str, staging: str,
                                checkpoint_root: str, days: int = 30,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Route late lines to ``quarantine`` and the others to ``staging``, each exactly once."""
    lines = read_invoice_stream(spark, landing, "parquet", max_files_per_trigger)
    late = F.coalesce(is_late(days), F.lit(False))
    queries = [
        lines.where(late).writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_root}/quarantine")
        .trigger(availableNow=True).start(quarantine),
        lines.where(~late).writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_root}/staging")
        .trigger(availableNow=True).start(staging),
    ]
    for q in queries:
        finish(q)
    return spark.read.parquet(quarantine)


def store_revenue_windows(lines: DataFrame, window: str = "1 day", lateness: str = "3 days") -> DataFrame:
    """Revenue per store and arrival-time window, closed once the watermark passes it.

    Rows arriving more than ``lateness`` behind the latest arrival seen are dropped, which
    bounds the state to the open windows.
    """
    amount = parse_money("sale")
    # Watermarks need a zoned timestamp. Arrival times are read as UTC, whatever the session's zone, so days start at midnight.
    epoch = "timestamp_ntz'1970-01-01 00:00:00'"
    arrivals = lines.withColumn("_arrival", F.expr(f"timestamp_micros(timestampdiff(MICROSECOND, {epoch}, received_at))"))
    return (arrivals.withWatermark("_arrival", lateness)
            .groupBy(F.window("_arrival", window).alias("w"), "store_num")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(amount).alias("revenue"))
            .select(*[F.expr(f"timestampadd(SECOND, unix_seconds(w.{edge}), {epoch})").alias(f"window_{edge}") for edge in ("start", "end")],
                    "store_num", "lines", "revenue"))


def stream_store_revenue_watermark(spark: SparkSession, landing: str, output: str, checkpoint: str,
                                   window: str = "1 day", lateness: str = "3 days",
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each closed (window, store) revenue row to ``output``."""
    windows = store_revenue_windows(read_invoice_stream(spark, landing, "parquet", max_files_per_trigger),
                                    window, lateness)
    run_with_state(spark, windows.writeStream.format("parquet").outputMode("append")
                   .option("checkpointLocation", checkpoint).trigger(availableNow=True), output)
    return spark.read.parquet(output)
