"""Distributed positions and running sums equal a plain sequential computation."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerlens.operators.ordering import global_row_number, running_sum


def test_global_row_number_matches_sorting(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", "c", None]), rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v int, i int").repartition(5)
    order = [F.col("k").asc_nulls_first(), F.col("v").desc(), F.col("i")]
    got = {r.i: r.pos for r in global_row_number(df, order, "pos", partitions=7).collect()}
    expected = sorted(rows, key=lambda r: ((r[0] is not None, r[0] or ""), -r[1], r[2]))
    assert got == {r[2]: n + 1 for n, r in enumerate(expected)}


def test_running_sum_matches_prefix_sums(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(1, 100)) for i in range(2000)]
    df = spark.createDataFrame(rows, "i int, v long").repartition(4)
    got = {r.i: r.run for r in running_sum(df, [F.col("v").desc(), F.col("i")], "v", "run", partitions=6).collect()}
    total = 0
    expected = {}
    for i, v in sorted(rows, key=lambda r: (-r[1], r[0])):
        total += v
        expected[i] = total
    assert got == expected


def test_empty_input(spark):
    df = spark.createDataFrame([], "i int, v long")
    assert global_row_number(df, [F.col("i")], "pos").count() == 0
    assert running_sum(df, [F.col("i")], "v", "run").count() == 0
