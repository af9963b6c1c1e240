"""The stored shaped ledger: complete, replaced as a whole, and read by month."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens import jobs, tables as t
from ledgerlens.operators.shaping import SHAPED_COLUMNS, shape_ledger
from ledgerlens.plans.snapshot import read_snapshot, store_snapshot
from ledgerlens.schemas import SHAPED_SCHEMA
from ledgerlens.session import new_work_dir
from ledgerlens.sources.layers import LayerStore
from tests.fixtures import aliases, labels, small_sample


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_holds_every_shaped_row(spark, odd_dir):
    shaped = jobs.shape_ledger(spark, odd_dir)
    assert SHAPED_SCHEMA.fieldNames() == SHAPED_COLUMNS
    assert [(f.name, f.dataType) for f in shaped.schema] == [(f.name, f.dataType) for f in SHAPED_SCHEMA]
    stored = jobs.shaped_ledger(spark, odd_dir)
    assert stored.exceptAll(shaped).isEmpty() and shaped.exceptAll(stored).isEmpty()
    months = {r.year_month: r for r in jobs.shaped_ledger_snapshot(spark, odd_dir).collect()}
    assert sum(r.lines for r in months.values()) == shaped.count()
    one = max(months)
    same = shaped.where(F.col("year_month") == one)
    assert months[one].cost == same.agg(F.sum("cost")).first()[0] and months[one].merchants == same.select("id").distinct().count()
    assert months[one].uncategorized == same.where("category = 'not_found'").count()


def test_reports_read_the_stored_rows_and_only_their_months(spark, odd_dir):
    assert "Window" not in plan(jobs.monthly_category_spend(spark, odd_dir))
    store = LayerStore(spark, new_work_dir(spark, "test-snapshot"))
    tables = [t.read_table(spark, odd_dir, name) for name in jobs.SHAPED_FROM]
    store_snapshot(store, *tables)
    month = read_snapshot(store).agg(F.max("year_month")).first()[0]
    assert "isnotnull(year_month" in plan(read_snapshot(store, [month])).split("PartitionFilters: [")[1]
    store_snapshot(store, tables[0].where(F.date_format("date", "yyyy-MM") != month), *tables[1:])
    assert read_snapshot(store, [month]).isEmpty() and not read_snapshot(store).isEmpty()
    store_snapshot(store, tables[0].limit(0), *tables[1:])
    assert read_snapshot(store).isEmpty()


def test_lines_are_moved_once_and_not_sorted_before(spark, sf_small):
    tables = [t.read_table(spark, sf_small, name) for name in jobs.SHAPED_FROM]
    above, *below = plan(shape_ledger(*tables, month_parts=2)).split("Exchange hashpartitioning")
    assert "Window" in above and len(below) == 1 and "Sort" not in below[0]


def test_lines_are_sorted_once_for_repeats_and_for_storing(spark):
    shaped = shape_ledger(small_sample(spark), F.broadcast(labels(spark)), aliases(spark), month_parts=2)
    assert plan(shaped.sortWithinPartitions("year_month")).count("Sort [") == 1
    assert not shaped.schema["year_month"].nullable  # else Spark sorts by a changed copy of the column


def test_lines_without_invoice_date_have_no_month(spark):
    lines = small_sample(spark).withColumn("date", F.when(F.col("line_id") > 1, F.col("date")))
    store = LayerStore(spark, new_work_dir(spark, "test-undated"))
    store_snapshot(store, lines, labels(spark), aliases(spark))
    assert {r.line_id: r.year_month for r in read_snapshot(store).collect()} == {1: None, 2: "2026-01", 3: "2026-01", 4: "2026-02"}
