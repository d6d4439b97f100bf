"""Random order, training batches, learned blends, full-vocabulary classifiers and resumable runs against plain versions."""

from __future__ import annotations

import math
import os
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lexiflow.operators import blend as B
from lexiflow.operators import classifiers, shuffle
from lexiflow.plans import batch_jobs, name_jobs, vector_jobs

MODELS = ["m1", "m2", "m3"]


@pytest.fixture(scope="module")
def keys(spark):
    return spark.range(1000).select((F.col("id") * 7).alias("review_id"), (F.col("id") % 5).cast("int").alias("kfold"))


def test_random_order_is_the_same_however_rows_lie(spark, keys, tmp_path):
    want = {row.review_id: row.id for row in shuffle.shuffle_rows(keys, "review_id").collect()}
    assert sorted(want.values()) == list(range(1, 1001))
    again = shuffle.shuffle_rows(keys.repartition(7, "kfold"), "review_id", bucket_rows=30)  # many small buckets
    assert {row.review_id: row.id for row in again.collect()} == want
    assert {row.review_id: row.id for row in shuffle.shuffle_rows(keys, "review_id", seed=1).collect()} != want
    assert abs(np.corrcoef(list(want.keys()), list(want.values()))[0, 1]) < 0.1

    shuffle.write_in_order(again, str(tmp_path / "table"), files=10)
    sample = shuffle.sample_rows(spark, str(tmp_path / "table"), 50)
    assert {row.review_id for row in sample.collect()} == {key for key, place in want.items() if place <= 50}
    assert sample.select(F.input_file_name()).distinct().count() == 1


def test_training_batches_match_a_sort_for_each_fold(keys):
    order = {row.review_id: row.id for row in shuffle.shuffle_rows(keys, "review_id").collect()}
    got = shuffle.training_batches(keys, "review_id", "kfold", range(5), bucket_rows=100).collect()
    want, fold_of = set(), {n * 7: n % 5 for n in range(1000)}
    for fold in range(5):
        for part, size, rows in (("train", 32, sorted((key for key in order if fold_of[key] != fold), key=order.get)),
                                 ("valid", 16, sorted(key for key in order if fold_of[key] == fold))):
            want |= {(fold, part, place // size, place % size, key) for place, key in enumerate(rows)}
    assert len(got) == 5000 and {tuple(row) for row in got} == want


def test_batches_of_reviews(spark, sf0001):
    ids = batch_jobs.shuffled_review_ids(spark, sf0001)
    batches = batch_jobs.training_batches(spark, sf0001)
    assert batches.count() == 5 * ids.count() and batches.filter("part = 'valid'").select("review_id").distinct().count() == ids.count()


@pytest.fixture(scope="module")
def matrix(spark):
    random = np.random.default_rng(9)
    label = random.integers(0, 2, 400)
    scores = np.clip(label[:, None] * 0.25 + random.random((400, 3)) * 0.75, 0, 1).round(2)
    frame = pd.DataFrame({"review_id": range(400), "kfold": np.arange(400) % 4, "label": label} | dict(zip(MODELS, scores.T)))
    return spark.createDataFrame(frame).withColumns({c: F.col(c).cast("int") for c in ("kfold", "label")}), frame


def plain_auc(label, score):
    label, score = np.asarray(label), np.asarray(score)
    return np.mean([(p > n) + (p == n) / 2 for p in score[label == 1] for n in score[label == 0]])


def test_histograms_judge_many_weights(matrix):
    frame, rows = matrix
    candidates = np.array([[1, 1, 1], [1, 0, -0.5], [0, 0, 0], [0.2, 3, 1]], float)
    histograms = B.score_histograms(frame, MODELS, [0, 1, 2, 3], candidates)
    assert histograms.sum() == 400 * len(candidates)
    for fold in range(4):
        train = rows[rows.kfold != fold]
        auc = B.histogram_auc(histograms.sum(axis=0) - histograms[fold])
        assert auc == pytest.approx([plain_auc(train.label, train[MODELS] @ w) for w in candidates], abs=0.002)


def test_learned_blends_are_judged_on_unseen_folds(matrix):
    frame, rows = matrix
    got = {row.method: row for row in B.learned_blend_report(frame, MODELS).collect()}
    assert set(got) == {"linear", "auc_optimized", "boosted"} and {row.n for row in got.values()} == {400}
    predicted = np.zeros(400)
    for fold in range(4):
        train, held = rows[rows.kfold != fold], rows.kfold == fold
        weights = np.linalg.lstsq(np.column_stack([np.ones(len(train)), train[MODELS]]), train.label, rcond=None)[0]
        predicted[held] = weights[0] + rows[held][MODELS] @ weights[1:]
    assert got["linear"].pooled_auc == pytest.approx(plain_auc(rows.label, predicted))
    assert got["linear"].fold_auc == pytest.approx(np.mean([plain_auc(rows.label[rows.kfold == f], predicted[rows.kfold == f]) for f in range(4)]))
    assert got["auc_optimized"].pooled_auc > max(plain_auc(rows.label, rows[m]) for m in MODELS) - 0.02
    assert 0.7 < got["boosted"].pooled_auc < 1


def test_agreement_and_misjudged_reviews(spark):
    nan = float("nan")
    rows = [(1, 0, 1, 0.2, 0.1, 0.5), (2, 0, 0, 0.9, 0.8, None), (3, 0, 1, 0.6, 0.2, 0.5), (4, 0, 0, None, nan, 0.5), (5, 0, 0, None, None, nan),
            (6, 0, 1, 0.6, 0.3, 0.5), (7, 0, 0, nan, 0.51, None)]
    frame = spark.createDataFrame(rows, "review_id long, kfold int, label int, m1 double, m2 double, m3 double")
    got = {(row.model_a, row.model_b): row for row in B.score_agreement(frame, MODELS).collect()}
    assert set(got) == set(combinations(MODELS, 2))
    both = pd.DataFrame({"a": [0.2, 0.9, 0.6, 0.6], "b": [0.1, 0.8, 0.2, 0.3]})
    assert tuple(got["m1", "m2"])[2:] == pytest.approx((4, both.corr().iloc[0, 1], both.rank().corr().iloc[0, 1], 0.5))
    assert tuple(got["m1", "m3"])[2:] == pytest.approx((3, None, None, 2 / 3))  # all scores of m3 are equal
    assert {tuple(row) for row in B.misjudged_by_all(frame, MODELS).select("review_id", "n_models").collect()} == {(1, 3), (2, 2), (7, 1)}


def test_copies_in_other_folds(spark):
    rows = [(1, 0, 1, 0.9), (2, 1, 1, 0.2), (3, 0, 0, 0.5), (4, 0, 0, 0.4), (5, 1, 1, None), (6, 1, 0, 0.1), (7, 2, 1, 0.6)]
    frame = spark.createDataFrame(rows, "review_id long, kfold int, label int, m1 double").withColumn("m2", F.lit(None).cast("double"))
    texts = spark.createDataFrame([(1, ["a"]), (2, ["b", "c"]), (5, ["b", "c"]), (3, ["d"]), (4, ["d"]), (6, []), (7, ["b", "c"])],
                                  "review_id long, tokens array<string>")
    got = {row.model: tuple(row)[1:] for row in B.leaked_copy_effect(frame, texts, ["m1", "m2"]).collect()}
    assert got["m1"] == pytest.approx((6, 2, plain_auc([1, 1, 0, 0, 0, 1], [0.9, 0.2, 0.5, 0.4, 0.1, 0.6]), 1.0))
    assert got["m2"] == (0, 0, None, None)


def test_gains_of_blends_over_models(matrix):
    frame, rows = matrix
    ranks = rows[MODELS].rank()
    joined = frame.join(frame.sparkSession.createDataFrame(ranks.rename(columns=lambda m: f"{m}_rank").assign(review_id=rows.review_id)), "review_id")
    got = {(row.blend, row.model): row for row in B.blend_gains(joined, MODELS).collect()}
    assert len(got) == 12

    def places(score):
        score, label = np.round(np.asarray(score, float), 9), rows.label.to_numpy()
        return np.array([np.mean([(s > o) + (s == o) / 2 for o in score[label == 0]]) if own else np.mean([(o > s) + (o == s) / 2 for o in score[label == 1]])
                         for s, own in zip(score, label)])

    for blend, score in (("mean", rows[MODELS].mean(axis=1)), ("rank", ranks.mean(axis=1))):
        one, other, label = places(score), places(rows.m2), rows.label == 1
        d, row = one - other, got[blend, "m2"]
        error = np.sqrt(d[label].var(ddof=1) / label.sum() + d[~label].var(ddof=1) / (~label).sum())
        assert tuple(row)[2:] == pytest.approx((400, one[label].mean(), other[label].mean(), d[label].mean(), error, d[label].mean() / error))


@pytest.fixture(scope="module")
def small_tables(spark, tmp_path_factory):
    """Made-up reviews whose words tell their sentiment."""
    root, random = str(tmp_path_factory.mktemp("tables")), np.random.default_rng(4)
    good, bad, plain = "great lovely fine superb".split(), "awful boring poor weak".split(), [f"thing{n}s" for n in range(40)]
    rows = [(n, " ".join(random.permutation([*random.choice(good if n % 2 else bad, 3), *random.choice(plain, 8)])), "positive" if n % 2 else "negative")
            for n in range(240)] + [(900, "odd", "neutral"), (901, None, "positive")]
    spark.createDataFrame(rows, "review_id long, review string, sentiment string").write.parquet(f"{root}/reviews.parquet")
    spark.createDataFrame([(f"thing{n}s", f"thing{n}", "n") for n in range(40)], "form string, lemma string, pos string").write.parquet(f"{root}/lemma_lexicon.parquet")
    return root


def plain_bleu(pairs):
    logs, lengths = 0.0, [sum(len(pair[side].split()) for pair in pairs) for side in (0, 1)]
    for size in range(1, 5):
        match = total = 0
        for output, reference in pairs:
            out, ref = (Counter(tuple(t[n:n + size]) for n in range(len(t) - size + 1)) for t in (output.split(), reference.split()))
            match, total = match + sum((out & ref).values()), total + sum(out.values())
        if not match:
            return 0.0
        logs += math.log(match / total) / 4
    return 100 * math.exp(min(0, 1 - lengths[1] / lengths[0]) + logs)


def test_characters_and_coverage(spark, sf0001):
    got = name_jobs.decode_character_ids(spark, sf0001).collect()
    names = {(row.category, row.line_no): row.name for row in name_jobs.generator_names(spark, sf0001).collect()}
    assert {(row.category, row.line_no): row.name for row in got} == names and all(row.rest == row.name[1:] for row in got)
    words = Counter(t for row in vector_jobs.filtered_reviews(spark, sf0001).collect() for t in row.tokens)
    known = {}
    for row in vector_jobs.read_word_vectors(spark, sf0001).collect():
        known.setdefault(row.file, set()).add(row.token)
    assert {tuple(row) for row in vector_jobs.embedding_coverage(spark, sf0001).collect()} == {
        (file, len(words), len(tokens & set(words)), sum(words.values()), sum(words[t] for t in tokens)) for file, tokens in known.items()}
