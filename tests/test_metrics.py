"""Held-out accuracy with its majority-class baseline, on small built predictions."""

from __future__ import annotations

import pytest

from lexiflow.operators.metrics import held_out_accuracy


def test_held_out_accuracy_per_group_and_overall(spark):
    rows = [("a", "x", "x"), ("a", "x", "y"), ("a", "y", "y"), ("a", "x", "x"),
            ("b", "z", "z"), ("b", "z", None), ("b", "y", "z")]
    df = spark.createDataFrame(rows, "g string, truth string, pred string")
    got = {r["g"]: (r["n"], r["accuracy"], r["majority_share"]) for r in held_out_accuracy(df, "truth", "pred", ["g"]).collect()}
    assert got["a"] == (4, pytest.approx(0.75), pytest.approx(0.75))
    assert got["b"] == (3, pytest.approx(1 / 3), pytest.approx(2 / 3))
    overall = held_out_accuracy(df, "truth", "pred").first()
    assert (overall["n"], overall["accuracy"], overall["majority_share"]) == (7, pytest.approx(4 / 7), pytest.approx(3 / 7))
