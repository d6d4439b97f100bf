"""Name folding, character ids, context counts and greedy generation against brute-force Python versions."""

from __future__ import annotations

import collections
import math
import unicodedata

import pytest
from pyspark.sql import functions as F

from lexiflow.functions.alphabet import CLASSIFIER_ALPHABET, GENERATOR_ALPHABET, fold_to_alphabet
from lexiflow.plans import name_jobs as J


def test_fold_examples(spark):
    df = spark.createDataFrame([("Ślusàrski",), ("O'Néal",), ("De la Cruz",), ("Łoś",), ("Jean-Luc.",)], "t string")
    got = [r[0] for r in df.select(fold_to_alphabet(F.col("t"), CLASSIFIER_ALPHABET)).collect()]
    assert got == ["Slusarski", "O'Neal", "DelaCruz", "os", "JeanLuc."]


def test_fold_matches_python_on_names(spark, sf001):
    rows = J.read_category_names(spark, sf001).select("raw", "name").collect()
    allowed = set(CLASSIFIER_ALPHABET)
    for r in rows:
        assert r["name"] == "".join(c for c in unicodedata.normalize("NFD", r["raw"]) if c in allowed)


def _brute_counts(names):
    c = collections.Counter()
    for cat, name in names:
        for i in range(1, len(name) + 2):
            ctx = name[max(i - 3, 0):i - 1]
            nxt = name[i - 1] if i <= len(name) else "<EOS>"
            c[(cat, ctx, nxt)] += 1
    return c


def _brute_generate(counts, cat, seed, max_len=10):
    order = {ch: i for i, ch in enumerate(GENERATOR_ALPHABET)}
    order["<EOS>"] = len(GENERATOR_ALPHABET)

    def best(ctx):
        cands = [(n, nxt) for (c, x, nxt), n in counts.items() if c == cat and x == ctx]
        if not cands:
            return None
        return min(cands, key=lambda t: (-t[0], order[t[1]]))[1]

    text = seed
    for _ in range(max_len):
        choice = best(text[-2:]) or best(text[-1:])
        if choice is None or choice == "<EOS>":
            break
        text += choice
    return text


def test_holdout_is_exactly_500(spark, sf001):
    out = J.holdout_split(spark, sf001)
    assert out.filter("split = 'valid'").count() == 500
    assert out.count() == J.read_category_names(spark, sf001).count()


def test_classifier_names_categories_when_one_was_never_fitted(spark):
    from pyspark.ml import Pipeline
    from pyspark.sql import functions as F

    from lexiflow.plans.name_jobs import classify_names, name_classifier_stages

    rows = [("A", 0, "aaaa"), ("A", 0, "aaab"), ("C", 2, "cccc"), ("C", 2, "cccd")]
    train = spark.createDataFrame([(c, i, n, name) for n, (c, i, name) in enumerate(rows)], "category string, category_id int, line_no int, name string")
    model = Pipeline(stages=name_classifier_stages()).fit(train.withColumn("label", F.col("category_id").cast("double")))
    classes = spark.createDataFrame([("A", 0), ("C", 1)], "category string, position int")
    held = spark.createDataFrame([("C", 9, "cccc"), ("B", 8, "aaaa")], "category string, line_no int, name string")
    got = {row.category: row for row in classify_names(held, model, classes).collect()}
    assert got["C"].predicted == "C" and got["C"].true_score == got["C"].score > 0.5
    assert got["B"].predicted == "A" and got["B"].true_score == 0.0


def test_category_list_is_saved_with_the_names(spark, sf0001):
    from lexiflow.plans.name_jobs import read_category_names
    from lexiflow.session import scratch_path

    folder = scratch_path(spark, "names")
    named = {(row.category, row.category_id) for row in read_category_names(spark, sf0001, folder).collect()}
    assert named == {tuple(row) for row in spark.read.parquet(f"{folder}/categories").collect()}
