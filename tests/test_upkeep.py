import datetime as dt

import pytest
from pyspark.sql import functions as F

from barrelhouse import fs
from barrelhouse.plans import upkeep
from barrelhouse.plans.deliveries import latest_per_invoice
from barrelhouse.sources import blocks, read_raw


def same(left, right):
    return left.columns == right.columns and left.exceptAll(right).count() == right.exceptAll(left).count() == 0


def test_a_delivery_rewrites_only_the_blocks_it_touches(spark, sf0001, tmp_root):
    invoices = read_raw(spark, sf0001, "liquor_invoices")
    table = upkeep.merged_lines(spark, tmp_root, block_digits=5)
    upkeep.upsert_invoice_lines(table, invoices)
    before = table.files()
    touched, *others = sorted(before)
    assert others
    upkeep.upsert_invoice_lines(table, invoices.where(F.col("invoice_num").startswith(touched)).limit(5))
    after = table.files()
    assert after[touched] != before[touched] and all(after[b] == before[b] for b in others)
    assert same(table.read(), latest_per_invoice(invoices))


def test_only_lines_that_a_delivery_changes_are_merged(spark, tmp_root, monkeypatch):
    # Made-up lines: number 13 comes again in a later version, number 14 is new.
    schema = "invoice_num string, received_at timestamp_ntz, bottle_sold int"
    at = [dt.datetime(2020, 1, d) for d in (1, 2, 3)]
    first = [(f"1{k}", at[1], k) for k in range(4)]
    table, merge, sizes = upkeep.merged_lines(spark, tmp_root, block_digits=1), upkeep.merge_invoice_lines, []
    upkeep.upsert_invoice_lines(table, spark.createDataFrame(first, schema))
    monkeypatch.setattr(upkeep, "merge_invoice_lines", lambda held, new: sizes.append((held.count(), new.count())) or merge(held, new))
    more = [*first, ("12", at[0], 9), ("13", at[2], 8), ("14", at[0], 4)]
    upkeep.upsert_invoice_lines(table, spark.createDataFrame(more, schema))
    assert sizes == [(1, 3)]
    assert sorted((r.invoice_num, r.bottle_sold) for r in table.read().collect()) == [("10", 0), ("11", 1), ("12", 2), ("13", 8), ("14", 4)]


def test_first_lines_are_merged_without_shuffling_those_that_come_once(spark, monkeypatch):
    # Made-up lines: number 1 comes twice, and so do lines without a number.
    at = [dt.datetime(2020, 1, d) for d in (1, 2)]
    rows = [("1", at[0], 1), ("1", at[1], 2), ("2", at[0], 3), ("3", at[0], 4), (None, at[0], 5), (None, at[1], 6)]
    lines, merge, sizes = spark.createDataFrame(rows, "invoice_num string, received_at timestamp_ntz, bottle_sold int"), upkeep.merge_invoice_lines, []
    monkeypatch.setattr(upkeep, "merge_invoice_lines", lambda held, new: sizes.append(new.count()) or merge(held, new))
    assert same(upkeep.merge_first_lines(lines), latest_per_invoice(lines))
    monkeypatch.setattr(upkeep, "BROADCAST_NUMBERS", 1)
    assert same(upkeep.merge_first_lines(lines), latest_per_invoice(lines))
    assert sizes == [4, 6]


def test_withdrawn_files_can_come_again(spark, sf0001, tmp_root, monkeypatch):
    invoices = read_raw(spark, sf0001, "liquor_invoices")
    faulty = invoices.where(F.weekday("received_at") == 0).select("file_name").distinct()
    table = upkeep.merged_lines(spark, tmp_root)
    upkeep.upsert_invoice_lines(table, invoices)
    with monkeypatch.context() as broken:
        broken.setattr(fs, "write_text", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upkeep.withdraw_deliveries(table, invoices, faulty)
    assert same(table.read(), latest_per_invoice(invoices))
    upkeep.withdraw_deliveries(table, invoices, faulty)
    assert same(table.read(), latest_per_invoice(invoices.join(faulty, "file_name", "left_anti").select(invoices.columns)))
    files = table.files()
    upkeep.withdraw_deliveries(table, invoices, faulty)
    assert table.files() == files
    upkeep.upsert_invoice_lines(table, invoices.join(faulty, "file_name", "left_semi").select(invoices.columns))
    assert same(table.read(), latest_per_invoice(invoices))


def test_compacting_keeps_every_row_and_leaves_merged_months(spark, sf0001, tmp_root, monkeypatch):
    invoices = read_raw(spark, sf0001, "liquor_invoices").where("date like '%2016'")
    table = upkeep.monthly_lines(spark, tmp_root)
    table.write(invoices, file_per="file_name")
    with monkeypatch.context() as broken:
        broken.setattr(blocks.fs, "write_text", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upkeep.compact_months(table)
    assert same(table.read(), invoices)
    report = upkeep.compact_months(table, file_bytes=100_000).collect()
    assert len(report) == 12 and all(r.files_before > r.files_after >= 1 for r in report) and max(r.files_after for r in report) > 1
    assert same(table.read(), invoices)
    files = table.files()
    table.merge_files(100_000)
    assert table.files() == files
    table.write(invoices.where("date like '03/%'").limit(3))
    assert table.merge_files(100_000) == ["2016-03"]
    assert table.read().count() == invoices.count() + 3


def test_reading_many_small_files_lists_each_month_once(spark, tmp_root):
    date = "format_string('%02d/01/%d', id % 40 % 12 + 1, 2010 + id % 40 div 12)"
    rows = spark.range(80).selectExpr("id", f"{date} AS date", "id AS part")
    table = upkeep.monthly_lines(spark, tmp_root)
    table.write(rows, file_per="part")
    assert [len(files) for files in table.files().values()] == [2] * 40
    spark.sparkContext.setJobGroup("reading", "")
    try:
        back = table.read()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = spark.sparkContext.statusTracker()
    stages = [s for j in jobs.getJobIdsForGroup("reading") for s in jobs.getJobInfo(j).stageIds]
    assert sum(jobs.getStageInfo(s).numTasks for s in stages) <= 40
    assert same(back, rows)
