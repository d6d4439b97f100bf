"""Vocabulary and feature jobs: reference SQL, fold properties, LSA against NumPy, exact CSV round trip."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexiflow.operators import features as FT
from lexiflow.operators.folds import assign_folds, random_holdout
from lexiflow.plans import feature_jobs as J
from lexiflow.plans import feature_sql as S
from tests.oracle import assert_matches_sql, duckdb_over, normalized_rows

CASES = [
    (J.term_vocabulary, S.TERM_VOCABULARY_SQL),
    (J.count_vectors, S.COUNT_VECTORS_SQL),
    (J.tfidf_weights, S.TFIDF_WEIGHTS_SQL),
    (J.hot_movie_term_report, S.HOT_MOVIE_TERM_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), sql, folder)


def test_terms_are_weighed_within_each_text(spark):
    docs = spark.createDataFrame([(1, ["b", "a", "b", "x"]), (2, []), (None, ["b"])], "review_id long, tokens array<string>").repartition(3)
    counts = FT.count_rows(docs, "review_id", ["a", "b", "c"])
    weights = FT.tfidf_rows(counts, "review_id", ["a", "b", "c"], 3)
    plan = weights._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan and "Aggregate" not in plan  # the test's own repartition
    assert {tuple(r) for r in FT.vector_rows(counts, "review_id", "features_counts", "n").collect()} == {(1, 0, 1.0), (1, 1, 2.0), (None, 1, 1.0)}
    a, b = np.log(4 / 2) + 1, 2 * (np.log(4 / 3) + 1)
    got = {(r.review_id, r.term_id): r.weight for r in weights.collect()}
    assert got == pytest.approx({(1, 0): a / np.hypot(a, b), (1, 1): b / np.hypot(a, b), (None, 1): 1.0})


@pytest.mark.parametrize("job", [J.count_vectors, J.tfidf_weights])
@pytest.mark.parametrize("text,sentiment", [("some words", "unclear"), (None, "positive")])
def test_reviews_without_terms_give_no_rows(spark, tmp_path, job, text, sentiment):
    row = [(1, 1, text, sentiment)]
    spark.createDataFrame(row, "review_id long, movie_id long, review string, sentiment string").write.parquet(f"{tmp_path}/reviews.parquet")
    assert job(spark, str(tmp_path)).count() == 0


def test_csv_roundtrip_is_exact(spark, odd):
    got = J.csv_review_roundtrip(spark, odd)
    assert_matches_sql(got, S.CSV_REVIEW_ROUNDTRIP_SQL, odd, places=12)


def test_folds_are_balanced_and_stable(spark):
    rows = [(i, i % 3 == 0 and 1 or 0) for i in range(1, 1004)]
    df = spark.createDataFrame(rows, "review_id long, label int")
    a = assign_folds(df, k=5, seed=7)
    sizes = {}
    for r in a.groupBy("label", "kfold").count().collect():
        sizes.setdefault(r["label"], []).append(r["count"])
    for counts in sizes.values():
        assert len(counts) == 5 and max(counts) - min(counts) <= 1
    b = assign_folds(df.repartition(7).orderBy(F.rand(3)), k=5, seed=7)
    assert sorted(a.collect()) == sorted(b.select(*a.columns).collect())
    c = assign_folds(df, k=5, seed=8)
    assert sorted(a.collect()) != sorted(c.select(*a.columns).collect())


def test_fold_example_sizes(spark):
    df = spark.createDataFrame([(i, "A") for i in range(7)] + [(100 + i, "B") for i in range(3)],
                               "review_id long, label string")
    per = {}
    for r in assign_folds(df, k=5).collect():
        per.setdefault(r["label"], []).append(r["kfold"])
    assert sorted(per["A"]) == [0, 0, 1, 1, 2, 3, 4]
    assert sorted(per["B"]) == [0, 1, 2]


def test_holdout_exact_size_and_seeded(spark):
    df = spark.createDataFrame([("c", i) for i in range(50)], "category string, line_no long")
    a = random_holdout(df, ["category", "line_no"], 12, seed=3)
    assert a.filter("split = 'valid'").count() == 12 and a.count() == 50
    b = random_holdout(df.repartition(5), ["category", "line_no"], 12, seed=3)
    assert sorted(a.collect()) == sorted(b.select(*a.columns).collect())
    assert random_holdout(df, ["category", "line_no"], 500).filter("split = 'valid'").count() == 50


def test_lsa_matches_numpy_svd(spark, sf0001):
    got = {r["review_id"]: np.array(r["lsa"]) for r in J.lsa_components(spark, sf0001, k=10).collect()}
    tf = J.tfidf_weights(spark, sf0001).collect()
    ids = sorted(got)
    index = {i: n for n, i in enumerate(ids)}
    x = np.zeros((len(ids), 750))
    for r in tf:
        x[index[r["review_id"]], r["term_id"]] = r["weight"]
    _, s, vt = np.linalg.svd(x, full_matrices=False)
    v = vt[:10].T
    lead = v[np.argmax(np.abs(v), axis=0), np.arange(10)]
    v = v * np.where(lead < 0, -1.0, 1.0)
    want = x @ v
    separated = [j for j in range(10) if min(abs(s[j] - s[i]) for i in range(11) if i != j) > 1e-6 * s[0]]
    mine = np.array([got[i] for i in ids])
    assert np.allclose(mine[:, separated], want[:, separated], atol=1e-6)


def test_terms_are_counted_once_for_all_passes(spark):
    docs = spark.createDataFrame([(1, ["b", "a", "b", "x"]), (2, []), (None, ["b"])], "review_id long, tokens array<string>")
    vocab = spark.createDataFrame([("b", 1), ("a", 0)], "term string, term_id int")
    vectors = J.tfidf_vectors(docs, vocab, 3)
    kept = [line for line in vectors._jdf.queryExecution().executedPlan().toString().splitlines() if "InMemoryTableScan" in line]
    assert len(kept) == 1 and "features_counts" in kept[0]
    a, b = np.log(4 / 2) + 1, 2 * (np.log(4 / 3) + 1)
    got = {r.review_id: r.features.toArray() for r in vectors.collect()}
    assert got[1] == pytest.approx([a / np.hypot(a, b), b / np.hypot(a, b)])
    assert list(got[2]) == [0.0, 0.0] and list(got[None]) == [0.0, 1.0]


def test_reviews_of_a_movie_stand_together(spark):
    rows = spark.createDataFrame([(n, 0 if n % 2 else n % 20, "text") for n in range(400)], "review_id long, movie_id long, review string").repartition(8)
    counts = rows.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    placed = J.reviews_by_movie(rows, counts, 50).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("part").alias("parts")).collect()
    assert sum(r["n"] for r in placed) == 400
    assert all(r["parts"] == (5 if r["movie_id"] == 0 else 1) for r in placed)
