"""Inputs that are odd in form: replies, dictionaries, amounts, headers, and writes that fail half-way."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.parsing import money
from ledgerlens.operators.shaping import shape_ledger, with_canonical
from ledgerlens.session import new_work_dir
from ledgerlens.sources.layers import EmptyContentError, LayerStore
from ledgerlens.streaming.ledger_stream import shaped_lines
from tests import fixtures as fx

NUMBERS = {"a": T.StructType([T.StructField("x", T.LongType())]), "b": T.StructType([T.StructField("x", T.LongType())])}


def test_money_ignores_no_break_spaces(spark):
    df = spark.createDataFrame([("R$ 1.200,00",)], "raw string")
    assert str(df.select(money(F.col("raw"))).first()[0]) == "1200.00"


def test_store_recovers_from_a_write_that_failed(spark):
    store = LayerStore(spark, new_work_dir(spark, "failed-write"), NUMBERS)
    store.create()
    good = spark.range(3).select(F.col("id").alias("x"))
    bad = good.select(F.raise_error(F.lit("stopped half-way")).cast("long").alias("x"))
    with pytest.raises(Exception, match="half-way"):
        store.commit(appends={"a": good, "b": bad})
    assert store.read("a").count() == 0
    store.commit(appends={"a": good, "b": good})
    assert store.read("a").count() == store.read("b").count() == 3
    with pytest.raises(EmptyContentError):
        store.replace("a", good.limit(0))
    assert store.read("a").count() == 3
    version, content = store.manifest()
    with pytest.raises(RuntimeError, match="another writer"):
        store._publish(version - 1, content)


def test_thousands_of_aliases_give_the_same_names_in_batch_and_stream(spark):
    few = [("Shop", ["SHOP"], 0)]
    many = few + [(f"Other {i}", [f"QX{i}Z"], i) for i in range(1, 2500)]
    schema = "canonical string, patterns array<string>, position int"
    lines = spark.createDataFrame([("my shop 12", "food"), ("QX77Z", "food"), ("none", None)], "id string, category string")
    full = lines.select("id", "category", F.lit(1).alias("line_id"), F.lit("2025-01-01").cast("date").alias("date"),
                        F.lit("2025-01-01").cast("date").alias("date_buy"), F.lit(1).alias("cost"), F.current_timestamp().alias("ingested_at"))
    for aliases, expected in ((few, {"Shop", "QX77Z", "none"}), (many, {"Shop", "Other 77", "none"})):
        df = spark.createDataFrame(aliases, schema)
        batch = with_canonical(lines, df).select(F.coalesce("canonical", "id").alias("id"))
        assert {r.id for r in batch.collect()} == expected
        assert {r.id for r in shaped_lines(full, df).collect()} == expected


def test_any_number_of_categories(spark):
    """Thousands of further categories, made up for the test, change no shaped row."""
    more = spark.range(3000).selectExpr("concat('extra', id) AS category", "'Extra' AS label", "cast(id + 100 AS int) AS position")
    few, many = (shape_ledger(fx.small_sample(spark), labels, fx.aliases(spark))
                 for labels in (fx.labels(spark), fx.labels(spark).union(more)))
    assert sorted(map(str, few.collect())) == sorted(map(str, many.collect()))
    assert few.where("category_label is null").isEmpty()
