"""Retraining replayed quarter by quarter, word vectors learned from reviews, and a whole translation training run."""

from __future__ import annotations

import collections
import datetime
import math
import random

import numpy as np
import pytest

from lexiflow.operators import backtest
from lexiflow.plans import model_jobs


def test_each_period_is_scored_by_what_came_before(spark):
    # Made-up tokens and labels.
    pick = random.Random(3)
    rows = [(n, pick.choice([1, 1, 2, 4, 5]) if n > 3 else 1, int(n > 3 and n % 3 == 0), pick.choices("abcdefgh" if n % 3 else "efghijkl", k=n % 9) or None)
            for n in range(120)]
    rows = [(n, time, 0 if time == 1 else label, tokens) for n, time, label, tokens in rows]  # the first period has one label only
    got = {r.id: r for r in backtest.naive_bayes_backtest(
        spark.createDataFrame(rows, "id long, time int, label int, tokens array<string>"), "id", "time", "label", "tokens").collect()}
    assert len(got) == len(rows)
    for n, time, _, tokens in rows:
        earlier = [row for row in rows if row[1] < time]
        counts = {c: collections.Counter(t for _, _, label, ts in earlier if label == c for t in ts or []) for c in (0, 1)}
        docs = collections.Counter(row[2] for row in earlier)
        words = set(counts[0]) | set(counts[1])
        assert got[n].n_train == len(earlier)
        if len(docs) < 2:
            assert got[n].score is None
            continue
        odds = [math.log(docs[c]) + sum(math.log((counts[c][t] + 1) / (counts[c].total() + len(words))) for t in tokens or [] if t in words) for c in (0, 1)]
        assert got[n].score == pytest.approx(odds[1] - odds[0], abs=2e-6)


def test_backtest_of_reviews(spark, sf001):
    rows = sorted(model_jobs.retraining_backtest(spark, sf001).collect(), key=lambda r: r.quarter)
    assert [r.n_train for r in rows] == [sum(r.n for r in rows[:k]) for k in range(len(rows))]
    assert rows[0].accuracy is None and rows[0].auc is None and rows[0].quarter.day == 1
    assert rows[0].quarter >= datetime.date(2019, 1, 1)
    assert np.mean([r.auc for r in rows[8:] if r.n >= 50]) > 0.7


def neighbour_matrix(texts, least, reach):
    counts = collections.Counter(t for text in texts for t in text)
    words = sorted(t for t, n in counts.items() if n >= least)
    at = {t: n for n, t in enumerate(words)}
    near = np.zeros((len(words), len(words)))
    for text in texts:
        for i, word in enumerate(text):
            for other in text[max(0, i - reach):i] + text[i + 1:i + 1 + reach]:
                if word in at and other in at:
                    near[at[word], at[other]] += 1
    with np.errstate(divide="ignore", invalid="ignore"):
        info = np.log(near * near.sum() / np.outer(near.sum(1), near.sum(0)))
    return words, counts, np.where(near > 0, np.maximum(info, 0), 0)


def assert_best_directions(got, texts, size, least=5, reach=5):
    words, counts, info = neighbour_matrix(texts, least, reach)
    assert {r.token: r.n for r in got} == {t: counts[t] for t in words} and all(len(r.vector) == size for r in got)
    vectors = np.array([r.vector for r in sorted(got, key=lambda r: r.token)]).reshape(len(words), size)
    best = np.sort(np.linalg.eigvalsh(info) ** 2)[::-1][:size].sum()
    assert 0.99 * best <= (vectors ** 2).sum() <= best * (1 + 1e-9)
    # The rows are a projection on orthonormal directions if the matrix gives these back from them.
    directions = np.linalg.pinv(info) @ vectors
    used = np.linalg.norm(vectors, axis=0) > 1e-6
    if np.linalg.matrix_rank(info) == len(words):
        assert np.allclose((directions.T @ directions)[np.ix_(used, used)], np.eye(used.sum()), atol=1e-5)
