"""Out-of-fold classifiers and learned blends against plain versions on small tables, and their quality on reviews."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexiflow.functions.text import with_bigrams
from lexiflow.operators import backtest
from lexiflow.operators import blend as B
from lexiflow.operators import classifiers as C
from lexiflow.plans import ensemble_jobs, model_jobs, subword_jobs, vector_jobs
from lexiflow.plans.feature_jobs import folded_reviews


def test_naive_bayes_matches_plain_version(spark):
    rows = [(1, 0, 1, ["good", "film", "film"]), (2, 0, 0, ["bad", "film"]), (3, 1, 1, ["good", "only"]),
            (4, 1, 0, ["bad", "bad", "good"]), (5, 1, 1, []), (6, 0, 0, ["unseen"])]
    docs = spark.createDataFrame(rows, "review_id long, kfold int, label int, tokens array<string>")
    got = {r.review_id: r.pred for r in C.naive_bayes_oof(docs, "tokens").collect()}
    assert set(got) == {r[0] for r in rows}
    for key, fold, _, tokens in rows:
        train = [r for r in rows if r[1] != fold]
        counts = {c: Counter(t for r in train if r[2] == c for t in r[3]) for c in (0, 1)}
        words = set(counts[0]) | set(counts[1])
        log = [math.log(sum(r[2] == c for r in train) / len(train)) + sum(
            math.log((counts[c][t] + 1) / (sum(counts[c].values()) + len(words))) for t in tokens if t in words) for c in (0, 1)]
        assert got[key] == pytest.approx(1 / (1 + math.exp(log[0] - log[1])))


def test_held_out_rows_lose_tokens_of_their_own_fold_only(spark):
    docs = spark.createDataFrame([(1, 0, ["a", "b"]), (2, 1, ["a"]), (3, 1, ["c"]), (4, 1, [])],
                                 "review_id long, kfold int, tokens array<string>")
    vectors = spark.createDataFrame([("a", [1.0]), ("b", [3.0])], "token string, vector array<double>")
    got = {r.review_id: (r.pooled, r.held_out_pooled)
           for r in vector_jobs.fold_pooled_vectors(docs, vectors, dim=1).collect()}
    assert got == {1: ([2.0, 3.0], [1.0, 1.0]), 2: ([1.0, 1.0], [1.0, 1.0]), 3: ([0.0, 0.0], [0.0, 0.0]),
                   4: ([0.0, 0.0], [0.0, 0.0])}


@pytest.fixture(scope="module")
def small_matrix(spark):
    random = np.random.default_rng(5)
    label = random.integers(0, 2, 120)
    scores = np.clip(label[:, None] * 0.3 + random.random((120, 2)) * [0.5, 0.7], 0, 1)
    rows = [(i, i % 4, int(label[i]), *map(float, scores[i])) for i in range(120)]
    frame = spark.createDataFrame(rows, "review_id long, kfold int, label int, m1 double, m2 double")
    return frame, np.arange(120) % 4, label, scores


def test_least_squares_weights_match_numpy(small_matrix):
    frame, fold, label, scores = small_matrix

    def fit(without):
        keep = ~np.isin(fold, without)
        return np.linalg.lstsq(np.column_stack([np.ones(keep.sum()), scores[keep]]), label[keep], rcond=None)[0]

    coefs, held_out = B.least_squares_by_fold(frame, ["m1", "m2"]), B.held_out_slopes(frame, ["m1", "m2"])
    for f in range(4):
        assert np.allclose(coefs[f], fit([f]))
        assert np.allclose(held_out[f], np.mean([fit([f, g])[1:] for g in range(4) if g != f], axis=0))


def test_weight_search_beats_equal_weights(small_matrix):
    frame, fold, label, scores = small_matrix
    rows = {r.kfold: r for r in B.auc_search_weights(frame, ["m1", "m2"]).collect()}

    def auc(values, truth):
        gap = values[truth == 1][:, None] - values[truth == 0][None]
        return ((gap > 0) + 0.5 * (gap == 0)).mean()

    for f in range(4):
        values = scores @ [rows[f].w_m1, rows[f].w_m2]
        assert rows[f].train_auc == pytest.approx(auc(values[fold != f], label[fold != f]))
        assert rows[f].valid_auc == pytest.approx(auc(values[fold == f], label[fold == f]))
        assert rows[f].train_auc >= auc(scores[fold != f].sum(axis=1), label[fold != f]) - 1e-12
    assert rows[None].valid_auc is None


def test_linear_blend_report_is_held_out(spark, sf001):
    report = {r.kind: r.auc for r in ensemble_jobs.linear_blend_report(spark, sf001).collect()}
    assert set(report) == {"score", "rank_score"} and all(0.9 < auc <= 1 for auc in report.values())


@pytest.mark.parametrize("job", [model_jobs.oof_naive_bayes, model_jobs.oof_logistic_counts, model_jobs.oof_logistic_ngrams,
                                 model_jobs.oof_logistic_stem_ngrams], ids=lambda job: job.__name__)
def test_every_review_is_scored_by_a_useful_model(spark, sf001, job):
    scores = job(spark, sf001)
    ids = [r.review_id for r in scores.select("review_id").collect()]
    assert sorted(ids) == sorted(r.review_id for r in folded_reviews(spark, sf001).select("review_id").collect())
    assert scores.filter("pred is null or pred < 0 or pred > 1").isEmpty()
    assert model_jobs.pooled_auc(scores) > 0.75


def test_permuted_labels_teach_nothing(spark, sf001):
    docs = model_jobs.folded_tokens(spark, sf001).select("review_id", "kfold", "label", "tokens")
    known = docs.select("review_id", "label").orderBy("review_id").toPandas()
    known["label"] = np.random.default_rng(1).permutation(known["label"])
    mixed = docs.drop("label").join(spark.createDataFrame(known), "review_id")
    assert abs(model_jobs.pooled_auc(C.naive_bayes_oof(mixed, "tokens")) - 0.5) < 0.06


def test_emotion_classifier_beats_majority(spark, sf001):
    for row in subword_jobs.emotion_accuracy(spark, sf001).collect():
        assert row.accuracy > row.majority_share


def _exchanges(df) -> list[str]:
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]


def test_terms_are_counted_without_a_row_for_each_text(spark):
    docs = spark.createDataFrame([(1, 0, ["a", "b", "a"]), (2, 1, ["a"]), (3, 1, [])], "review_id long, kfold int, tokens array<string>")
    counts = C.term_fold_counts(docs, "tokens", [0, 1])
    assert len(_exchanges(counts)) == 1
    assert {r["term"]: tuple(r)[1:] for r in counts.collect()} == {"a": (2, 1, 1, 1, 3, 2), "b": (1, 1, 0, 0, 1, 1)}


def test_naive_bayes_moves_whole_texts(spark):
    docs = spark.createDataFrame([(n, n % 2, n // 2 % 2, ["good" if n // 2 % 2 else "bad", "film"]) for n in range(8)],
                                 "review_id long, kfold int, label int, tokens array<string>")
    scores = C.naive_bayes_oof(docs, "tokens")
    assert not [line for line in _exchanges(scores) if "term" in line.split("ENSURE")[0]]
    assert all((r["pred"] > 0.5) == (r["label"] == 1) for r in scores.collect())


def test_naive_bayes_scores_texts_in_place(spark):
    docs = spark.createDataFrame([(n, n % 2, (["good", "good"] if n % 2 else ["bad"]) + ["film"]) for n in range(8)], "id long, label int, tokens array<string>")
    scores = C.NaiveBayesTables.fit(docs, "tokens").score(docs, "id", "tokens")
    assert not _exchanges(scores)
    # 8 tokens "good", 4 "bad", 8 "film"; class totals 8 and 12, three terms.
    assert {round(r["pred"], 9) for r in scores.collect()} == {
        round(1 / (1 + (5 / 11 * 5 / 11) / (1 / 15 * 5 / 15)), 9), round(1 / (1 + (1 / 11) ** 2 * 5 / 11 / ((9 / 15) ** 2 * 5 / 15)), 9)}


def test_backtest_keeps_no_row_for_each_token(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(backtest, "materialize", lambda df: kept.append(df.columns) or df.cache())
    docs = spark.createDataFrame([(n, n // 4, n % 2, ["good" if n % 2 else "bad"]) for n in range(8)], "id long, period int, label int, tokens array<string>")
    scores = backtest.naive_bayes_backtest(docs, "id", "period", "label", "tokens").collect()
    assert kept and all("id" not in columns for columns in kept)
    assert all((r["score"] > 0) == (r["label"] == 1) for r in scores if r["period"]) and len(scores) == 8


def test_many_rows_are_fitted_one_fold_at_a_time():
    assert C.fits_at_once(1_000) > 1 and C.fits_at_once(10**7) == 1


def test_pairs_of_rare_words_are_never_counted(spark):
    texts = [["a", "b", "a", "b", "x"], ["a", "b", "y", "a", "b"], ["b", "a", "z", "a"], ["a", "a", "b", "w"]]
    docs = spark.createDataFrame([(n, n % 2, t) for n, t in enumerate(texts)], "review_id long, kfold int, tokens array<string>")
    words = C.frequent_words(C.term_fold_counts(docs, "tokens", [0, 1]), [0, 1], 2)
    assert words == ["a", "b"]
    kept = [r["tokens"] for r in C.frequent_grams(docs, "tokens", words).orderBy("review_id").collect()]
    assert kept[0] == ["a", "b", "a", "b", "a b", "b a", "a b"] and kept[2] == ["b", "a", "a", "b a"]

    every = docs.withColumn("tokens", with_bigrams("tokens"))
    top = [[C.fold_vocabulary(C.term_fold_counts(d, "tokens", [0, 1]), f, 2) for f in (0, 1)] for d in (every, C.frequent_grams(docs, "tokens", words))]
    assert top[0] == top[1]


def test_all_cores_get_rows_of_each_fit(spark):
    from pyspark.ml.classification import LogisticRegression

    seen = []

    class Watched(LogisticRegression):
        def fit(self, dataset):
            seen.append([row["count"] for row in dataset.groupBy(F.spark_partition_id()).count().collect()])
            return super().fit(dataset)

    rows = spark.range(10_000).coalesce(1).select(
        (F.col("id") % 2).cast("int").alias("fit"), F.col("id").alias("review_id"), F.expr("cast(id div 2 % 2 as int)").alias("kfold"),
        F.expr("cast(id div 4 % 2 as int)").alias("label"), F.array(F.expr("double(id div 4 % 2)"), F.rand(1)).alias("components"))
    scores = C.classify_components(rows, Watched).collect()
    assert len(scores) == 5_000 and all((row.pred > 0.5) == row.label for row in scores)
    assert len(seen) == 2 and all(len(parts) == 4 and min(parts) > 400 for parts in seen)


def test_boosted_trees_of_many_rows_are_fitted_in_turn(small_matrix, monkeypatch):
    seen, run = [], B.run_folds
    monkeypatch.setattr(C, "SMALL_ROWS", 100)
    monkeypatch.setattr(B, "run_folds", lambda folds, fit, threads: seen.append(threads) or run(folds, fit, threads))
    assert B.boosted_stacking(small_matrix[0], ["m1", "m2"], max_iter=2).count() == 120 and seen == [1]
