"""The chunked order operators equal their single-window definitions, whatever the
partitioning and the chunk width."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.ordered import carry_forward_max, dense_ids, previous_values, sequence_key


@pytest.fixture(scope="module")
def data(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        g = "hot" if rnd.random() < 0.4 else f"g{rnd.randint(0, 20)}"
        rows.append((g, rnd.randint(0, 3_600_000), i, rnd.choice(["a", "b", None])))
    return spark.createDataFrame(rows, "g string, ts long, k int, v string")


@pytest.mark.parametrize("width", [1_000, 60_000, 10_000_000])
@pytest.mark.parametrize("parts", [1, 7])
def test_sequence_key_equals_row_number(data, width, parts):
    df = data.repartition(parts)
    got = sequence_key(df, ["ts", "k"], start_after=100, width_ms=width).select("k", "seq")
    want = data.select("k", (F.row_number().over(Window.orderBy("ts", "k")) + 100).alias("seq"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_sequence_key_per_group(data):
    got = sequence_key(data, ["ts", "k"], partition=["g"], width_ms=5_000).select("k", "seq")
    want = data.select("k", F.row_number().over(Window.partitionBy("g").orderBy("ts", "k")).alias("seq"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("width", [1_000, 60_000])
def test_previous_values_equals_lag(data, width):
    got = previous_values(data, ["g"], ["ts", "k"], ["v", "k"], width_ms=width).select("k", "prev_v", "prev_k")
    w = Window.partitionBy("g").orderBy("ts", "k")
    want = data.select("k", F.lag("v").over(w).alias("prev_v"), F.lag("k").over(w).alias("prev_k"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_carry_forward_equals_running_max(data):
    marked = data.withColumn("o", F.when(F.col("k") % 13 == 0, F.col("ts")))
    got = carry_forward_max(marked, ["g"], ["ts", "k"], "o", "cur", width_ms=2_000).select("k", "cur")
    w = Window.partitionBy("g").orderBy("ts", "k").rowsBetween(Window.unboundedPreceding, 0)
    want = marked.select("k", F.max("o").over(w).alias("cur"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_dense_ids_are_dense_and_unique(data):
    ids = dense_ids(data, "g", "i", buckets=4).collect()
    assert sorted(r.i for r in ids) == list(range(len(ids)))
    assert len({r.g for r in ids}) == len(ids)


def test_bucketed_sequence_key_is_dense_and_repeatable(data):
    a = sequence_key(data.repartition(3), ["ts", "k"], buckets=8, width_ms=60_000).select("k", "seq")
    b = sequence_key(data.repartition(5), ["ts", "k"], buckets=8, width_ms=60_000).select("k", "seq")
    rows = sorted(map(tuple, a.collect()))
    assert rows == sorted(map(tuple, b.collect()))
    assert sorted(r[1] for r in rows) == list(range(1, data.count() + 1))
