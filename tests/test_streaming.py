"""Streaming jobs against reference SQL and against their batch counterparts, including a restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexiflow.operators import history as H
from lexiflow.session import scratch_path
from lexiflow.sources.tables import read_table
from lexiflow.streaming import jobs as J
from lexiflow.streaming import reference_sql as S
from tests.oracle import assert_matches_sql

CASES = [
    (J.review_ingest_upsert, S.REVIEW_INGEST_UPSERT_SQL),
    (J.streaming_movie_sentiment, S.STREAMING_MOVIE_SENTIMENT_SQL),
    (J.streaming_token_counts, S.STREAMING_TOKEN_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


def test_monitor_matches_batch(spark, sf001):
    got = sorted(tuple(r) for r in J.streaming_training_monitor(spark, sf001).collect())
    values = H.epoch_values(read_table(spark, sf001, "fit_history"), "valid_acc", prefer_larger=True)
    want = sorted(tuple(r) for r in H.training_summary(values, 7).select(
        "run_id", "best_epoch", "best_value", "stop_epoch").collect())
    assert got == want


def test_scoring_equals_batch_and_survives_restart(spark, sf0001):
    out_dir = scratch_path(spark, "scoring-test")
    streamed = {r["review_id"]: r["pred"] for r in J.streaming_review_scoring(spark, sf0001, out_dir).collect()}
    batch = {r["review_id"]: r["pred"] for r in J.score_table_with_saved_model(spark, sf0001, f"{out_dir}/model").collect()}
    assert streamed == batch
    scores = spark.read.parquet(f"{out_dir}/scores")
    assert scores.count() == scores.select("review_id").distinct().count()


def test_folder_table_streams_like_a_single_file(spark, odd):
    folder = scratch_path(spark, "folder-table")
    read_table(spark, odd, "reviews").repartition(5).write.parquet(f"{folder}/reviews.parquet")
    for job, sql in CASES:
        assert_matches_sql(job(spark, folder), sql, odd)
