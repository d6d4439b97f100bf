"""Word-vector parsing and features on small built tables."""

from __future__ import annotations

import numpy as np
import pytest
from lexiflow.plans import vector_jobs as V
from lexiflow.sources.tables import read_table, unique_reviews


def test_sentence_vectors_match_numpy_over_whole_table(spark, sf0001):
    labelled = unique_reviews(read_table(spark, sf0001, "reviews")).filter("lower(trim(sentiment)) in ('positive', 'negative', 'pos', 'neg')")
    reviews = V.sentence_tokens(labelled.select("review_id", "review"))
    table = {r["token"]: np.array(r["vector"]) for r in V.crawl_vectors(spark, sf0001).collect()}
    got = {r["review_id"]: r["vec"] for r in V.sentence_vectors(spark, sf0001).collect()}
    kept = {r["review_id"]: r["kept"] for r in reviews.select("review_id", "kept").collect()}
    assert set(got) == set(kept)
    for rid, toks in kept.items():
        total = sum((table[t] for t in toks if t in table), np.zeros(V.DIM))
        norm = np.linalg.norm(total)
        want = total / norm if norm > 0 else total
        assert np.allclose(got[rid], want, atol=1e-9), rid
