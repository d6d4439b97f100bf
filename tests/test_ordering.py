"""The distributed ordering helper: both plans (single window and bucketed) against a brute-force order."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lexiflow.operators.ordering import average_ranks, positions, prefix_offsets


@pytest.mark.parametrize("single_task_rows", [None, 0])
def test_positions_two_keys(spark, single_task_rows):
    rnd = random.Random(5)
    rows = [(g, rnd.randint(0, 4), i) for g in ("a", "b") for i in range(600)]
    df = spark.createDataFrame(rows, "g string, k long, id long")
    out = positions(df, ["g"], [F.col("k"), F.col("id")], ["k", "id"], buckets=8,
                    single_task_rows=single_task_rows).collect()
    for g in ("a", "b"):
        got = sorted((r["pos"], r["k"], r["id"]) for r in out if r["g"] == g)
        want = sorted((k, i) for gg, k, i in rows if gg == g)
        assert [(k, i) for _, k, i in got] == want and [p for p, _, _ in got] == list(range(600))


@pytest.mark.parametrize("single_task_rows", [None, 0])
def test_hashed_positions(spark, single_task_rows):
    df = spark.range(0, 2000).select(F.xxhash64("id").alias("h"), "id", F.lit(1).alias("g"))
    out = positions(df, ["g"], [F.col("h")], ["h", "id"], hashed=True, single_task_rows=single_task_rows)
    got = [r["id"] for r in out.orderBy("pos").collect()]
    want = [r["id"] for r in df.orderBy("h", "id").collect()]
    assert got == want


@pytest.mark.parametrize("single_task_rows", [None, 0])
def test_weighted_offsets_descending(spark, single_task_rows):
    rows = [("x", n, t) for n, t in [(5, "b"), (5, "a"), (3, "c"), (9, "d"), (1, "e"), (5, "c")]]
    df = spark.createDataFrame(rows, "g string, n long, t string")
    out = prefix_offsets(df, ["g"], [-F.col("n")], [F.col("n").desc(), F.col("t").asc()], weight="n",
                         buckets=4, single_task_rows=single_task_rows)
    got = {(r["n"], r["t"]): r["before"] for r in out.collect()}
    assert got == {(9, "d"): 0, (5, "a"): 9, (5, "b"): 14, (5, "c"): 19, (3, "c"): 24, (1, "e"): 27}


def test_average_ranks_example(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([.1, .4, .4, .5, .7, .9, None])], "id int, v double")
    df = df.withColumn("g", F.lit("m"))
    got = [r["rank"] for r in average_ranks(df, ["g"], "v").orderBy("id").collect()]
    assert got == [1.0, 2.5, 2.5, 4.0, 5.0, 6.0, None]
