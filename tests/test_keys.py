"""Dense keys and keep-first deduplication against brute-force versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tillroll.operators.keys import dense_key, keep_first


@pytest.mark.parametrize("partitions", [5, None])
def test_dense_key_equals_global_numbering(spark, partitions):
    rng = random.Random(3)
    rows = [(rng.randint(0, 50) if rng.random() > 0.1 else None, i, rng.random()) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, i int, x double").repartition(7)
    order = [F.col("g").asc_nulls_last(), F.col("i")]
    keyed = dense_key(df, order, "k", partitions=partitions).collect()
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0, r[1]))
    got = sorted(keyed, key=lambda r: r.k)
    assert [r.k for r in got] == list(range(1, len(rows) + 1))
    assert [(r.g, r.i) for r in got] == [(g, i) for g, i, _ in expected]


def test_keep_first_equals_first_in_order(spark):
    rng = random.Random(5)
    rows = []
    for pos in range(2000):
        a = rng.choice(["a", "b", None, "c"])
        b = rng.choice(["x", None, "y"])
        rows.append((a, b, rng.randint(0, 10), pos))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "a string, b string, t int, pos int").repartition(6)
    got = {(r.a, r.b): (r.t, r.pos) for r in keep_first(df, ["a", "b"], ["t", "pos"]).collect()}
    expected = {}
    for a, b, t, pos in sorted(rows, key=lambda r: (r[2], r[3])):
        expected.setdefault((a, b), (t, pos))
    assert got == expected


def test_hot_key_is_limited_before_the_shuffle(spark):
    df = spark.range(20000).select((F.col("id") % 3 == 0).cast("int").alias("k"), F.col("id").alias("o"))
    plan = keep_first(df, ["k"], ["o"])._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in plan and "WindowGroupLimit" in plan
