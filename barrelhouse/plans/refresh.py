"""The warehouse refresh: stage the sources, gate, build the star, gate again, report.

Writes go to new table versions (see :class:`Warehouse`), so a refresh that fails a gate
leaves the previous star current, and running it twice on the same input gives the same
tables, generated keys included. The append-style load reproduces the script workflow,
where staging and star tables accumulate rows across runs.

Each ``run_<name>(spark, raw_dir)`` reads the raw tables from ``raw_dir`` (one
``<table>.parquet`` per raw table) and returns the job's result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelhouse import fs, schemas
from barrelhouse.operators import quality
from barrelhouse.operators.joins import join_small
from barrelhouse.operators.relational import conform_to_schema
from barrelhouse.plans import deliveries, staging, star
from barrelhouse.plans.consumption import amount, lines, litres, orphan_sales_counties, sale_date
from barrelhouse.sources import Warehouse, read_raw

log = logging.getLogger(__name__)

STAGING_ORDER = ["staging_census", "staging_crime", "staging_temperature", "staging_liquor_sales"]
STAR_ORDER = ["store_dim", "item_dim", "time_dim", "temperature_dim", "county_census_dim", "sales_fact"]
SOURCE_OF = {"staging_census": "county_census", "staging_crime": "county_crime",
             "staging_temperature": "temperature_readings", "staging_liquor_sales": "liquor_invoices"}


def read_sources(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """The four raw sources keyed by the staging table they feed."""
    return {table: read_raw(spark, raw_dir, raw) for table, raw in SOURCE_OF.items()}


def read_delivered_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four sources as delivered, keyed like :func:`read_sources`.

    ``folder`` holds ``liquor_invoices.csv``, ``county_census.csv``, ``county_crime.csv`` (header CSV, read by
    column position) and ``temperature_readings.json`` (one record per line), each a file or a folder of files.
    """
    return {
        "staging_census": staging.read_census_csv(spark, f"{folder}/county_census.csv"),
        "staging_crime": staging.read_crime_csv(spark, f"{folder}/county_crime.csv"),
        "staging_temperature": staging.read_temperature_json(spark, f"{folder}/temperature_readings.json"),
        "staging_liquor_sales": staging.read_sales_csv(spark, f"{folder}/liquor_invoices.csv"),
    }


def assert_source_widths(sources: dict[str, DataFrame]) -> None:
    """Fail naming every source column that holds text wider than declared."""
    raw = {SOURCE_OF[table]: df for table, df in sources.items()}
    quality.assert_text_widths(quality.text_width_report(raw, schemas.RAW_TEXT_WIDTHS))


def _staged(table: str, raw: DataFrame) -> DataFrame:
    return {
        "staging_census": staging.stage_census,
        "staging_crime": staging.stage_crime,
        "staging_temperature": staging.stage_temperature,
        "staging_liquor_sales": staging.stage_liquor_sales,
    }[table](raw)


def table_counts(warehouse: Warehouse, names: list[str]) -> DataFrame:
    return quality.count_tables({n: warehouse.read(n) for n in names})


def counts_frame(spark: SparkSession, counts: dict[str, int], names: list[str],
                 with_passed: bool = False) -> DataFrame:
    """A small report frame from counts already known (one row per table)."""
    if with_passed:
        rows = [(n, counts[n], counts[n] > 0) for n in names]
        return spark.createDataFrame(rows, "table_name string, row_count bigint, passed boolean")
    return spark.createDataFrame([(n, counts[n]) for n in names], "table_name string, row_count bigint")


def write_staging(warehouse: Warehouse, sources: dict[str, DataFrame]) -> dict[str, int]:
    """Write the four staging tables concurrently; returns the rows written to each."""
    return warehouse.write_many({t: _staged(t, sources[t]) for t in STAGING_ORDER})


def stage_sources(warehouse: Warehouse, sources: dict[str, DataFrame]) -> DataFrame:
    """Write the four staging tables; returns their row counts."""
    return counts_frame(warehouse.spark, write_staging(warehouse, sources), STAGING_ORDER)


def build_star_schema(warehouse: Warehouse) -> DataFrame:
    """Write the five dimensions, then the fact; returns their row counts."""
    return counts_frame(warehouse.spark, star.write_star(warehouse), STAR_ORDER)


def gate(counts: dict[str, int], names: list[str]) -> None:
    """Fail naming the first table, in order, that is missing or has no rows."""
    for name in names:
        log.info("table %s has %s rows", name, counts.get(name))
        if not counts.get(name):
            raise ValueError(f"quality check failed: table {name} is empty or missing")


def write_gated_star(warehouse: Warehouse) -> dict[str, int]:
    """Write the six star tables aside, check them, and only then let readers see them."""
    held = warehouse.held()
    counts = star.write_star(held)
    gate(counts, STAR_ORDER)
    held.publish()
    return counts


def gated_full_refresh(warehouse: Warehouse, sources: dict[str, DataFrame],
                       check_widths: bool = False) -> DataFrame:
    """Stage, check staging, rebuild the star, check the star; report all ten tables.

    Row counts are observed while each table is written, so the gates and the report
    scan nothing again. No star table changes unless all four staging tables and all six new
    star tables have rows; otherwise the previous star stays current. With ``check_widths``
    nothing at all is written if a source holds text wider than declared.
    """
    if check_widths:
        assert_source_widths(sources)
    counts = write_staging(warehouse, sources)
    gate(counts, STAGING_ORDER)
    counts.update(write_gated_star(warehouse))
    return counts_frame(warehouse.spark, counts, STAGING_ORDER + STAR_ORDER, with_passed=True)


def daily_refresh(warehouse: Warehouse, landing: str, reference: dict[str, DataFrame],
                  checkpoint: str) -> DataFrame:
    """The daily run: stage newly delivered invoice files once, then rebuild and gate the star.

    Invoice CSV files in ``landing`` are staged incrementally (each file exactly once,
    tracked in ``checkpoint``) into an append-only folder, which is the table
    ``staging_liquor_sales`` itself, so earlier lines are never copied. Census, crime and temperature
    come from ``reference`` (keyed by staging table) and are staged in full. Gates and the
    ten-table report are as in :func:`gated_full_refresh`.
    """
    from barrelhouse.streaming.jobs import incremental_sales_load

    sales = "staging_liquor_sales"
    incremental_sales_load(warehouse.spark, landing, f"{warehouse.table_path(sales)}/deliveries", checkpoint)
    warehouse.adopt(sales, "deliveries")
    counts = warehouse.write_many({t: _staged(t, reference[t]) for t in STAGING_ORDER if t != sales})
    counts[sales] = warehouse.count(sales)
    gate(counts, STAGING_ORDER)
    counts.update(write_gated_star(warehouse))
    return counts_frame(warehouse.spark, counts, STAGING_ORDER + STAR_ORDER, with_passed=True)


def reconcile_sales_fact(fact: DataFrame, invoices: DataFrame) -> DataFrame:
    """Lines, money and litres of the fact beside those of the raw lines, for each month of sale on either side.

    A month passes with equal lines and amounts and litres within half a litre per line, since the fact holds whole litres.
    Each side is summed by month before they meet.
    """
    sold = sale_date()
    source = invoices.groupBy(F.year(sold).alias("year"), F.month(sold).alias("month")).agg(
        lines("source_lines"), amount("source_amount"), litres("source_liters"))
    facts = fact.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        lines("fact_lines"), F.sum("sales").alias("fact_amount"), F.sum("volume_sold").alias("fact_liters"))
    types = {"source_lines": "bigint", "fact_lines": "bigint", "source_amount": "decimal(18,2)", "fact_amount": "decimal(18,2)",
             "source_liters": "decimal(22,2)", "fact_liters": "bigint"}
    both = source.join(facts, ["year", "month"], "full").select(
        "year", "month", *[F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c) for c, t in types.items()])
    close = F.abs(F.col("source_liters") - F.col("fact_liters")) <= F.col("source_lines") * F.lit(0.5)
    return both.withColumn("passed", (F.col("source_lines") == F.col("fact_lines")) & (F.col("source_amount") == F.col("fact_amount")) & close)


def assert_reconciled(report: DataFrame) -> None:
    """Fail naming every month of :func:`reconcile_sales_fact` that does not pass."""
    failed = [f"{r.year}-{r.month:02d}" for r in report.where(~F.col("passed")).orderBy("year", "month").collect()]
    if failed:
        raise ValueError(f"sales fact differs from the invoice lines in {', '.join(failed)}")


def superseded_table_versions(warehouse: Warehouse) -> DataFrame:
    """Stored copies of tables that readers no longer see, or never saw, with their files and bytes.

    Sizes come from the file system's records; no data is read. Once nobody needs a copy its ``folder`` can be deleted.
    """
    rows = []
    for table, folder in warehouse.superseded():
        written = dt.datetime.strptime(folder.rsplit("=", 1)[1][:14], "%Y%m%d%H%M%S")
        rows.append((table, folder, written, *fs.folder_size(warehouse.spark, folder)))
    return warehouse.spark.createDataFrame(rows, "table_name string, folder string, written_at timestamp_ntz, files bigint, size_bytes bigint")


def warehouse_report(warehouse: Warehouse, show: int = 5) -> DataFrame:
    """Row counts of the ten tables; prints up to ``show`` rows of each. Asserts nothing."""
    names = [n for n in STAGING_ORDER + STAR_ORDER if warehouse.exists(n)]

    def sample(name: str) -> None:
        print("\n".join([f"table {name}:", *(str(r.asDict()) for r in warehouse.read(name).take(show))]))

    with ThreadPoolExecutor(max_workers=4) as pool:
        for done in [pool.submit(sample, n) for n in names]:
            done.result()
    return table_counts(warehouse, names)


def create_tables(warehouse: Warehouse) -> DataFrame:
    """Create any of the ten tables that does not exist yet, empty and typed.

    Returns each table's columns in order and whether this run created the table.
    """
    created = [name for name in schemas.WAREHOUSE_TABLES if not warehouse.exists(name)]
    for name in created:
        warehouse.create(name, schemas.WAREHOUSE_TABLES[name])
    report = quality.schema_report({n: warehouse.read(n) for n in schemas.WAREHOUSE_TABLES})
    return report.select("table_name", "position", "column_name", "data_type",
                         F.col("table_name").isin(created).alias("created"))


def drop_tables(warehouse: Warehouse, names: list[str] | None = None) -> DataFrame:
    """Drop the named tables (by default all ten) where they exist.

    Returns each table's rows just before the drop, null if it was absent, and whether readers still find it.
    """
    names = STAGING_ORDER + STAR_ORDER if names is None else names
    rows = []
    for name in dict.fromkeys(names):
        count = warehouse.count(name) if warehouse.exists(name) else None
        warehouse.drop(name)
        rows.append((name, count, warehouse.exists(name)))
    return warehouse.spark.createDataFrame(rows, "table_name string, row_count bigint, exists boolean")


NARROW_COLUMNS = {"store_dim": schemas.STORE_DIM_WIDTHS, "temperature_dim": schemas.TEMPERATURE_DIM_WIDTHS}


def conformed(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` coerced to ``table``'s declared columns and types; over-wide text fails."""
    return conform_to_schema(rows, schemas.WAREHOUSE_TABLES[table], NARROW_COLUMNS.get(table))


def insert_select(warehouse: Warehouse, rows: DataFrame, table: str) -> str:
    """Append ``rows`` to ``table`` after coercing them to its declared columns and types.

    Text longer than a declared width fails instead of being cut.
    """
    return warehouse.append(conformed(rows, table), table)


def reset_warehouse(warehouse: Warehouse) -> None:
    """Make all ten tables current and empty."""
    warehouse.reset(schemas.WAREHOUSE_TABLES)


def append_load(warehouse: Warehouse, sources: dict[str, DataFrame]) -> None:
    """Append staged rows, then append each star table's rows built from staging as it stands.

    Dimensions do not look at rows already stored, and new facts continue the key after the
    largest stored ``sales_id``.
    """
    warehouse.append_many({t: conformed(_staged(t, sources[t]), t) for t in STAGING_ORDER})
    sales = warehouse.read("staging_liquor_sales")
    dimensions = {
        "store_dim": star.build_store_dim(sales),
        "item_dim": star.build_item_dim(sales),
        "time_dim": star.build_time_dim(sales),
        "temperature_dim": star.build_temperature_dim(warehouse.read("staging_temperature")),
        "county_census_dim": star.build_county_census_dim(warehouse.read("staging_census"),
                                                          warehouse.read("staging_crime")),
    }
    warehouse.append_many({t: conformed(df, t) for t, df in dimensions.items()})
    last = warehouse.read("sales_fact").agg(F.max("sales_id")).first()[0]
    first_id = 0 if last is None else last + 1
    insert_select(warehouse, star.build_sales_fact(sales, first_id), "sales_fact")


def write_partitioned_sales_fact(warehouse: Warehouse, fact: DataFrame,
                                 table: str = "sales_fact_by_month") -> DataFrame:
    """Write the fact under one folder per sale (year, month); returns facts per month.

    A month's facts come together, and a large month is split over several tasks and files.
    Readers filtering on year and month then list and read only those folders. A rewrite
    is a new version of the table, replacing the earlier contents for readers.
    """
    dated = fact.withColumns({"year": F.year("date"), "month": F.month("date")})
    warehouse.write(dated.hint("rebalance", "year", "month"), table, partition_by=["year", "month"])
    return (warehouse.read(table).groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("row_count")))


def _unique_by_key(dim: DataFrame, key: list[str], attrs: list[str]) -> DataFrame:
    """One row per key; keys held by several rows keep null attributes, so joins never fan out."""
    grouped = dim.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*attrs)).alias("_a"))
    return grouped.select(*key, *[F.when(F.col("_n") == 1, F.col(f"_a.{a}")).alias(a) for a in attrs])


def star_join(fact: DataFrame, stores: DataFrame, items: DataFrame, time_dim: DataFrame,
              temperature_dim: DataFrame, county_dim: DataFrame) -> DataFrame:
    """Widen each fact with store, item, calendar, temperature and county attributes.

    Every dimension is first made unique on its key, so the fact's row count never
    changes; each is joined with a left join, broadcast after a size check.
    """
    store_attrs = ["store_name", "address", "zip_code"]
    item_attrs = ["item_name", "brand_name", "bottle_volume", "state_bottle_cost", "state_bottle_retail"]
    time_attrs = ["year", "month", "day", "weekday"]
    county_attrs = [c for c in schemas.COUNTY_CENSUS_DIM.fieldNames() if c != "county"]
    readings = temperature_dim.groupBy("date", "city").agg(
        F.count(F.lit(1)).alias("_n"), F.first("temperature").alias("_t"))
    temps = readings.select("date", "city", F.when(F.col("_n") == 1, F.col("_t")).alias("temperature"))
    out = fact
    out = join_small(out, _unique_by_key(stores, ["store_id"], store_attrs), ["store_id"], "left")
    out = join_small(out, _unique_by_key(items, ["item_id"], item_attrs), ["item_id"], "left")
    out = join_small(out, _unique_by_key(time_dim, ["date"], time_attrs), ["date"], "left")
    out = join_small(out, temps, ["date", "city"], "left")
    out = join_small(out, _unique_by_key(county_dim, ["county"], county_attrs), ["county"], "left")
    columns = (schemas.SALES_FACT.fieldNames() + store_attrs + item_attrs + time_attrs
               + ["temperature"] + county_attrs)
    return out.select(*columns)


def built_warehouse(spark: SparkSession, raw_dir: str) -> Warehouse:
    """A fresh warehouse after a gated full refresh of ``raw_dir``'s sources."""
    wh = staging.fresh_warehouse(spark)
    gated_full_refresh(wh, read_sources(spark, raw_dir))
    return wh


def run_stage_sources(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stage_sources(staging.fresh_warehouse(spark), read_sources(spark, raw_dir))


def run_build_star_schema(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = staging.fresh_warehouse(spark)
    stage_sources(wh, read_sources(spark, raw_dir))
    return build_star_schema(wh)


def run_gated_full_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    return gated_full_refresh(staging.fresh_warehouse(spark), read_sources(spark, raw_dir))


def run_warehouse_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return warehouse_report(built_warehouse(spark, raw_dir))


def run_reconcile_sales_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the fact and compare it with the raw lines."""
    return reconcile_sales_fact(star.run_build_sales_fact(spark, raw_dir), read_raw(spark, raw_dir, "liquor_invoices"))


def run_superseded_table_versions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refresh a fresh warehouse twice and list what the second refresh replaced."""
    wh = built_warehouse(spark, raw_dir)
    gated_full_refresh(wh, read_sources(spark, raw_dir))
    return superseded_table_versions(wh)


def run_create_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage the sources into a fresh warehouse, then create the tables still missing."""
    wh = staging.fresh_warehouse(spark)
    write_staging(wh, read_sources(spark, raw_dir))
    return create_tables(wh)


def run_drop_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refresh a fresh warehouse and drop its ten tables."""
    return drop_tables(built_warehouse(spark, raw_dir))


def run_append_star_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reset a fresh warehouse, run the append-style load twice, report the ten tables."""
    wh = staging.fresh_warehouse(spark)
    reset_warehouse(wh)
    sources = read_sources(spark, raw_dir)
    append_load(wh, sources)
    append_load(wh, sources)
    return table_counts(wh, STAGING_ORDER + STAR_ORDER)


def run_write_partitioned_sales_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = staging.fresh_warehouse(spark)
    staging.load_liquor_sales(wh, read_raw(spark, raw_dir, "liquor_invoices"))
    fact_path = wh.write(star.build_sales_fact(wh.read("staging_liquor_sales")), "sales_fact")
    log.info("sales fact written to %s", fact_path)
    return write_partitioned_sales_fact(wh, wh.read("sales_fact"))


def write_latest_versions(warehouse: Warehouse, invoices: DataFrame) -> None:
    """Store one row per store and per item (latest version) as warehouse tables."""
    warehouse.write_many({"store_latest": deliveries.latest_store_version(invoices),
                          "item_latest": deliveries.latest_item_version(invoices)})


def run_star_join(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refresh the star, store the latest store and item versions, and widen every fact."""
    wh = built_warehouse(spark, raw_dir)
    write_latest_versions(wh, read_raw(spark, raw_dir, "liquor_invoices"))
    return star_join(wh.read("sales_fact"), wh.read("store_latest"), wh.read("item_latest"),
                     wh.read("time_dim"), wh.read("temperature_dim"), wh.read("county_census_dim"))


def run_audit_primary_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = built_warehouse(spark, raw_dir)
    dims = {name: wh.read(name) for name in schemas.DIMENSION_KEYS}
    return quality.audit_primary_keys(dims, schemas.DIMENSION_KEYS)


def run_audit_foreign_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = built_warehouse(spark, raw_dir)
    refs = {
        "date": ("time_dim", wh.read("time_dim"), "date"),
        "store_id": ("store_dim", wh.read("store_dim"), "store_id"),
        "item_id": ("item_dim", wh.read("item_dim"), "item_id"),
        "county": ("county_census_dim", wh.read("county_census_dim"), "county"),
    }
    return quality.audit_foreign_keys(wh.read("sales_fact"), refs)


def run_join_census_crime(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Iowa census rows paired with their crime rows by shortened county name."""
    pairs = star.join_census_crime(staging.stage_census(read_raw(spark, raw_dir, "county_census")),
                                   staging.stage_crime(read_raw(spark, raw_dir, "county_crime")))
    return pairs.select("county_key", "county_id", "county", "crime_county_name",
                        "total_pop", "crime_rate_per_100000")


def run_orphan_sales_counties(spark: SparkSession, raw_dir: str) -> DataFrame:
    county_dim = star.build_county_census_dim(
        staging.stage_census(read_raw(spark, raw_dir, "county_census")),
        staging.stage_crime(read_raw(spark, raw_dir, "county_crime")))
    return orphan_sales_counties(read_raw(spark, raw_dir, "liquor_invoices"), county_dim)
