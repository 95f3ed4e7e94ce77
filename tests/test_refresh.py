import pytest
from pyspark.sql import functions as F

from barrelhouse import fs
from barrelhouse.plans import refresh, staging
from barrelhouse.sources import Warehouse

RUNNERS = {
    "stage_sources": refresh.run_stage_sources,
    "build_star_schema": refresh.run_build_star_schema,
    "gated_full_refresh": refresh.run_gated_full_refresh,
    "warehouse_report": refresh.run_warehouse_report,
    "append_star_load": refresh.run_append_star_load,
    "write_partitioned_sales_fact": refresh.run_write_partitioned_sales_fact,
    "audit_primary_keys": refresh.run_audit_primary_keys,
    "audit_foreign_keys": refresh.run_audit_foreign_keys,
    "orphan_sales_counties": refresh.run_orphan_sales_counties,
    "join_census_crime": refresh.run_join_census_crime,
    "star_join": refresh.run_star_join,
    "reconcile_sales_fact": refresh.run_reconcile_sales_fact,
}


def _snapshot(wh, names):
    return {n: sorted(map(tuple, wh.read(n).collect()), key=repr) for n in names}


def test_rerun_gives_identical_tables(spark, sf0001, tmp_root):
    wh = Warehouse(spark, f"{tmp_root}/wh")
    sources = refresh.read_sources(spark, sf0001)
    refresh.gated_full_refresh(wh, sources)
    first = _snapshot(wh, refresh.STAR_ORDER)
    refresh.gated_full_refresh(wh, sources)
    assert _snapshot(wh, refresh.STAR_ORDER) == first


def test_empty_staging_stops_before_star(spark, sf0001, tmp_root):
    wh = Warehouse(spark, f"{tmp_root}/wh")
    sources = refresh.read_sources(spark, sf0001)
    refresh.gated_full_refresh(wh, sources)
    before = wh.current_path("sales_fact")
    broken = dict(sources, staging_crime=sources["staging_crime"].where(F.lit(False)))
    with pytest.raises(ValueError, match="staging_crime"):
        refresh.gated_full_refresh(wh, broken)
    assert wh.current_path("sales_fact") == before


def test_failed_load_keeps_old_version(spark, tmp_root):
    wh = Warehouse(spark, f"{tmp_root}/wh")
    wh.write(spark.createDataFrame([(1,)], "x int"), "t")
    bad = spark.createDataFrame([("x",)], "s string").select(F.raise_error(F.lit("boom")).alias("x"))
    with pytest.raises(Exception):
        wh.write(bad, "t")
    assert [r.x for r in wh.read("t").collect()] == [1]


def test_star_join_keeps_fact_rows(spark, sf0001):
    joined = refresh.run_star_join(spark, sf0001)
    facts = spark.read.parquet(f"{sf0001}/liquor_invoices.parquet").count()
    assert joined.count() == facts
    assert joined.select("sales_id").distinct().count() == facts
    assert "temperature" in joined.columns and "crime_rate_per_100000" in joined.columns


def test_partitioned_fact_prunes_months(spark, sf0001, tmp_root):
    wh = Warehouse(spark, f"{tmp_root}/wh")
    staging.load_liquor_sales(wh, spark.read.parquet(f"{sf0001}/liquor_invoices.parquet"))
    from barrelhouse.plans import star
    fact = star.build_sales_fact(wh.read("staging_liquor_sales"))
    counts = refresh.write_partitioned_sales_fact(wh, fact)
    assert counts.agg(F.sum("row_count")).first()[0] == fact.count()
    pruned = wh.read("sales_fact_by_month").where("year = 2016 AND month = 3")
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan


def test_create_tables_then_insert_conforms(spark, tmp_root):
    wh = Warehouse(spark, f"{tmp_root}/wh")
    state = refresh.create_tables(wh)
    assert state.where("table_name = 'sales_fact' AND created").count() == 10
    assert state.where("table_name = 'staging_census' AND created").count() == 37
    assert refresh.create_tables(wh).where("created").count() == 0
    rows = spark.createDataFrame([(7, "S", "A", "C", "50309", "Polk")],
                                 "store_id bigint, store_name string, address string, city string, "
                                 "zip_code string, county string")
    refresh.insert_select(wh, rows, "store_dim")
    assert wh.read("store_dim").schema == refresh.schemas.STORE_DIM
    too_wide = rows.withColumn("zip_code", F.lit("50309-1234"))
    with pytest.raises(Exception, match="zip_code"):
        refresh.insert_select(wh, too_wide, "store_dim")
    assert wh.count("store_dim") == 1


def test_failed_star_gate_keeps_the_previous_star(spark, sf0001, tmp_root):
    wh = Warehouse(spark, f"{tmp_root}/wh")
    sources = refresh.read_sources(spark, sf0001)
    refresh.gated_full_refresh(wh, sources)
    before = {name: wh.current_path(name) for name in refresh.STAR_ORDER}
    elsewhere = dict(sources, staging_crime=sources["staging_crime"].withColumn("fips_st", F.lit(1)))
    elsewhere["staging_census"] = sources["staging_census"].where("state != 'Iowa'")
    with pytest.raises(ValueError, match="county_census_dim"):
        refresh.gated_full_refresh(wh, elsewhere)
    assert {name: wh.current_path(name) for name in refresh.STAR_ORDER} == before


def test_dropped_table_is_absent_until_created_anew(spark, tmp_root):
    wh = Warehouse(spark, f"{tmp_root}/wh")
    for name in ("store_dim", "item_dim"):
        wh.write(spark.createDataFrame([(1,)], "x int"), name)
    report = {r.table_name: (r.row_count, r.exists) for r in refresh.drop_tables(wh, ["store_dim", "time_dim"]).collect()}
    assert report == {"store_dim": (1, False), "time_dim": (None, False)}
    with pytest.raises(KeyError):
        wh.read("store_dim")
    assert wh.count("item_dim") == 1
    assert [name for name, _ in wh.superseded()] == ["store_dim"]
    refresh.create_tables(wh)
    assert wh.count("store_dim") == 0 and wh.count("item_dim") == 1


def test_width_check_stops_a_refresh_before_it_writes(spark, sf0001, tmp_root):
    wh = Warehouse(spark, f"{tmp_root}/wh")
    sources = refresh.read_sources(spark, sf0001)
    wide = sources["staging_liquor_sales"].withColumn("vendor_name", F.repeat(F.lit("x"), 500))
    with pytest.raises(ValueError, match="liquor_invoices.vendor_name"):
        refresh.gated_full_refresh(wh, dict(sources, staging_liquor_sales=wide), check_widths=True)
    assert not any(wh.exists(name) for name in refresh.STAGING_ORDER)


def test_large_month_is_written_by_several_tasks(spark, tmp_root):
    wh = Warehouse(spark, f"{tmp_root}/wh")
    fact = spark.range(200_000).select("id", F.to_date(F.lit("2016-03-01")).alias("date"), F.rand(1).alias("x"))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        counts = refresh.write_partitioned_sales_fact(wh, fact)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert [tuple(r) for r in counts.collect()] == [(2016, 3, 200_000)]
    assert len(wh.read("sales_fact_by_month").inputFiles()) > 1


def test_star_changes_at_once_or_not_at_all(spark, sf0001, tmp_root, monkeypatch):
    wh = Warehouse(spark, f"{tmp_root}/wh")
    sources = refresh.read_sources(spark, sf0001)
    refresh.gated_full_refresh(wh, sources)
    before = {name: wh.current_path(name) for name in refresh.STAR_ORDER}
    calls = []

    def broken(*args):
        calls.append(args)
        raise OSError("the file system went away")

    with monkeypatch.context() as patch:
        patch.setattr(fs, "rename", broken)
        with pytest.raises(OSError, match="went away"):
            refresh.gated_full_refresh(wh, sources)
    assert len(calls) == 1
    assert {name: wh.current_path(name) for name in refresh.STAR_ORDER} == before
    unseen = {r.table_name: r for r in refresh.superseded_table_versions(wh).collect()}
    assert set(unseen) == set(refresh.STAGING_ORDER + refresh.STAR_ORDER)
    assert all(r.files > 0 and r.size_bytes > 0 for r in unseen.values())
    refresh.gated_full_refresh(wh, sources)
    assert not {wh.current_path(name) for name in refresh.STAR_ORDER} & set(before.values())
    wh.write(spark.createDataFrame([(1,)], "x int"), "store_dim")
    assert wh.count("store_dim") == 1 and wh.count("time_dim") > 1


def test_reconciliation_names_the_months_that_differ(spark, sf0001):
    fact = refresh.star.run_build_sales_fact(spark, sf0001)
    invoices = spark.read.parquet(f"{sf0001}/liquor_invoices.parquet")
    refresh.assert_reconciled(refresh.reconcile_sales_fact(fact, invoices))
    first, gone = F.col("sales_id") == 0, F.year("date") * 100 + F.month("date") == 201503
    changed = fact.withColumn("sales", F.when(first, F.col("sales") + 1).otherwise(F.col("sales"))).where(~gone)
    with pytest.raises(ValueError, match="invoice lines in 2012-01, 2015-03$"):
        refresh.assert_reconciled(refresh.reconcile_sales_fact(changed, invoices))
