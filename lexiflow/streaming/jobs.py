"""Streaming jobs over the review stream and the training-log stream.

Repeated review_ids are dropped by Structured Streaming's stateful deduplication (its state is checkpointed,
so a restart does not count a review twice), aggregates are streaming aggregations in update mode, and the
per-run training monitor is a custom stateful operator (`applyInPandasWithState`) whose state per run is the
run's kept epoch values. Every job runs to completion with Trigger.AvailableNow, restarts once from its
checkpoint, and returns the resulting table.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from lexiflow.functions.text import PUNCT_TOKEN_PATTERN, sentiment_label, tokenize_punct, tokens_or_empty
from lexiflow.operators import features as FT
from lexiflow.session import scratch_path
from lexiflow.sources.tables import clean_labelled_reviews, read_table, unique_reviews
from lexiflow.streaming.sinks import batch_writer, latest_per_key, read_versioned, run_available, table_stream

REVIEW_COLUMNS = ["review_id", "movie_id", "user_id", "review", "label", "rating", "posted_at", "ingested_at"]


def review_stream(spark: SparkSession, root: str) -> DataFrame:
    schema = read_table(spark, root, "reviews").schema
    return table_stream(spark, root, schema, "reviews")


def review_ingest_upsert(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The clean review table keyed by review_id, built from the review stream; rows whose sentiment is not a
    valid label keep a NULL label and are also written to a quarantine table."""
    out_dir = out_dir or scratch_path(spark, "review-ingest")
    stream = review_stream(spark, root).dropDuplicates(["review_id"]).withColumn("label", sentiment_label("sentiment"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.select(*REVIEW_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/clean/batch_id={batch_id}")
        batch.filter(F.col("label").isNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        batch.unpersist()

    run_available(stream, f"{out_dir}/checkpoint", upsert)
    return read_versioned(spark, f"{out_dir}/clean").select(*REVIEW_COLUMNS)


def streaming_movie_sentiment(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per movie: distinct reviews, positive and negative counts and mean non-NULL rating, kept up to date
    from the review stream."""
    out_dir = out_dir or scratch_path(spark, "movie-sentiment")
    stream = review_stream(spark, root).dropDuplicates(["review_id"]).withColumn("label", sentiment_label("sentiment"))
    agg = stream.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum((F.col("label") == 1).cast("long")).alias("n_positive"),
        F.sum((F.col("label") == 0).cast("long")).alias("n_negative"),
        F.sum("rating").alias("_rating_sum"), F.count("rating").alias("_rating_n"))
    run_available(agg, f"{out_dir}/checkpoint", batch_writer(f"{out_dir}/table"), output_mode="update")
    latest = latest_per_key(read_versioned(spark, f"{out_dir}/table"), ["movie_id"])
    return latest.select("movie_id", "n_reviews", F.coalesce("n_positive", F.lit(0)).alias("n_positive"),
                         F.coalesce("n_negative", F.lit(0)).alias("n_negative"),
                         (F.col("_rating_sum") / F.when(F.col("_rating_n") > 0, F.col("_rating_n"))).alias("mean_rating"))


def streaming_token_counts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Running corpus token occurrences and document frequencies from the review stream."""
    out_dir = out_dir or scratch_path(spark, "token-counts")
    stream = review_stream(spark, root).dropDuplicates(["review_id"])
    toks = tokens_or_empty(tokenize_punct("review"))
    events = F.concat(F.transform(toks, lambda t: F.struct(t.alias("token"), F.lit(1).alias("occ"), F.lit(0).alias("doc"))),
                      F.transform(F.array_distinct(toks),
                                  lambda t: F.struct(t.alias("token"), F.lit(0).alias("occ"), F.lit(1).alias("doc"))))
    agg = stream.select(F.inline(events)).groupBy("token").agg(F.sum("occ").cast("long").alias("n"),
                                                               F.sum("doc").cast("long").alias("docs"))
    run_available(agg, f"{out_dir}/checkpoint", batch_writer(f"{out_dir}/table"), output_mode="update")
    return latest_per_key(read_versioned(spark, f"{out_dir}/table"), ["token"]).select("token", "n", "docs")


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sentiment_pipeline_model(spark: SparkSession, root: str, max_features: int = 750) -> PipelineModel:
    """The TF-IDF logistic recipe fitted on all clean labelled reviews, tokenization included, as one
    PipelineModel that can be saved, reloaded and applied to a stream."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import SQLTransformer

    tokenizer = SQLTransformer(statement=(
        "SELECT *, coalesce(regexp_extract_all(lower(review), " + _sql_string(PUNCT_TOKEN_PATTERN)
        + ", 0), array()) AS tokens FROM __THIS__"))
    docs = tokenizer.transform(clean_labelled_reviews(read_table(spark, root, "reviews"))).cache()
    n = docs.count()
    vocab = FT.top_terms(FT.term_totals(FT.explode_tokens(docs, ["review_id"], "tokens")), max_features)
    vocabulary = FT.collect_vocabulary(vocab)
    in_vocab = FT.explode_tokens(docs, ["review_id"], "tokens").join(F.broadcast(vocab.select("term")), "term")
    dfreq = {r[0]: r[1] for r in in_vocab.select("review_id", "term").distinct().groupBy("term").count().collect()}
    idf = FT.idf_values([dfreq.get(t, 0) for t in vocabulary], n)
    lr = LogisticRegression(featuresCol="features", labelCol="_y", maxIter=200, regParam=1.0 / n,
                            standardization=False)
    fitted = Pipeline(stages=FT.vector_stages(vocabulary, "tokens", idf) + [lr]).fit(
        docs.withColumn("_y", F.col("label").cast("double")))
    return PipelineModel([tokenizer] + fitted.stages)


def streaming_review_scoring(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Score each newly arriving review once with a saved sentiment model and append the scores."""
    from pyspark.ml.functions import vector_to_array

    out_dir = out_dir or scratch_path(spark, "review-scoring")
    sentiment_pipeline_model(spark, root).write().overwrite().save(f"{out_dir}/model")
    model = PipelineModel.load(f"{out_dir}/model")
    stream = review_stream(spark, root).dropDuplicates(["review_id"]).select("review_id", "review")
    scored = model.transform(stream).select("review_id", vector_to_array("probability")[1].alias("pred"))
    run_available(scored, f"{out_dir}/checkpoint", batch_writer(f"{out_dir}/scores"))
    return read_versioned(spark, f"{out_dir}/scores").select("review_id", "pred")


def score_table_with_saved_model(spark: SparkSession, root: str, model_path: str) -> DataFrame:
    """The same saved model applied to the whole review table in one batch."""
    from pyspark.ml.functions import vector_to_array

    reviews = unique_reviews(read_table(spark, root, "reviews")).select("review_id", "review")
    return PipelineModel.load(model_path).transform(reviews).select(
        "review_id", vector_to_array("probability")[1].alias("pred"))


MONITOR_STATE = "epochs array<int>, logged array<timestamp>, vals array<double>"
MONITOR_OUTPUT = "run_id long, best_epoch int, best_value double, stop_epoch int"


def _monitor(patience: int):
    def update(key, batches, state):
        if state.exists:
            epochs, logged, vals = state.get
            kept = {int(e): (pd.Timestamp(t), float(v)) for e, t, v in zip(epochs, logged, vals)}
        else:
            kept = {}
        for pdf in batches:
            for e, t, v in zip(pdf["epoch"], pdf["logged_at"], pdf["value"]):
                cand = (pd.Timestamp(t), float(v))
                if int(e) not in kept or cand > kept[int(e)]:
                    kept[int(e)] = cand
        order = sorted(kept)
        state.update(([int(e) for e in order], [kept[e][0].to_pydatetime() for e in order],
                      [kept[e][1] for e in order]))
        best, best_epoch, bad, stop = None, None, 0, None
        for e in order:
            v = kept[e][1]
            if best is None or v > best:
                best, best_epoch = v, e
            else:
                bad += 1
                if stop is None and bad > patience:
                    stop = e
        yield pd.DataFrame({"run_id": [int(key[0])], "best_epoch": [best_epoch], "best_value": [best],
                            "stop_epoch": pd.array([stop], dtype="Int32")})

    return update


def streaming_training_monitor(spark: SparkSession, root: str, out_dir: str | None = None,
                               patience: int = 7) -> DataFrame:
    """Per run, from the training-log stream: first epoch reaching the best validation accuracy, that
    accuracy, and the epoch at which non-improving epochs (never reset) first exceed the patience."""
    out_dir = out_dir or scratch_path(spark, "training-monitor")
    schema = read_table(spark, root, "fit_history").schema
    stream = table_stream(spark, root, schema, "fit_history")
    rows = stream.filter((F.col("metric") == "valid_acc") & F.col("value").isNotNull() & ~F.isnan("value"))
    out = rows.select("run_id", "epoch", "logged_at", "value").groupBy("run_id").applyInPandasWithState(
        _monitor(patience), MONITOR_OUTPUT, MONITOR_STATE, "update", GroupStateTimeout.NoTimeout)
    run_available(out, f"{out_dir}/checkpoint", batch_writer(f"{out_dir}/table"), output_mode="update")
    return latest_per_key(read_versioned(spark, f"{out_dir}/table"), ["run_id"]).select(
        "run_id", "best_epoch", "best_value", "stop_epoch")
