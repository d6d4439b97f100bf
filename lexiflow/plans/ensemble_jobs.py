"""Jobs over the out-of-fold score hand-off table `fold_scores` and the training log `fit_history`.

Each job takes a session and the folder holding the input tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.functions.text import tokenize_punct, tokens_or_empty
from lexiflow.operators import blend as B
from lexiflow.operators import history as H
from lexiflow.operators.metrics import binary_cross_entropy_with_logits, binned_auc, clipped_logit
from lexiflow.operators.ordering import average_ranks
from lexiflow.sources.tables import read_table, unique_reviews, unique_scores


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fold_scores")


def blend_mean(spark: SparkSession, root: str) -> DataFrame:
    """Plain mean of the five base models' scores per review."""
    return B.blend(B.score_matrix(_scores(spark, root)), "mean")


def blend_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Weighted mean of the five base models' scores with the fixed weights 2, 3, 1.5, 1, 1.5."""
    return B.blend(B.score_matrix(_scores(spark, root)), "weighted")


def blend_rank(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the five per-model average ranks of each review."""
    return B.blend(B.score_matrix(_scores(spark, root), with_ranks=True), "rank")


def blend_rank_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Weighted mean of per-model ranks with the fixed weights 2, 1.5, 1.5, 1, 3."""
    return B.blend(B.score_matrix(_scores(spark, root), with_ranks=True), "weighted_rank")


def blend_report(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and AUC of each base model and each fixed blend."""
    return B.blend_report(B.score_matrix(_scores(spark, root), with_ranks=True))


def model_fold_report(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and AUC per model and fold, plus per model over all folds."""
    return B.model_fold_report(_scores(spark, root))


def average_rank(spark: SparkSession, root: str) -> DataFrame:
    """Each model's ascending average rank of every scored review."""
    rows = unique_scores(_scores(spark, root))
    return average_ranks(rows, ["model"], "pred", "rank").select("review_id", "model", "pred", "rank")


def linear_blend_weights(spark: SparkSession, root: str) -> DataFrame:
    """Per fold least-squares blend weights and their held-out AUC."""
    return B.linear_blend_weights(B.score_matrix(_scores(spark, root)))


def linear_blend_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every review scored by the fold-averaged least-squares slopes, on scores and on ranks."""
    return B.linear_blend_scores(B.score_matrix(_scores(spark, root), with_ranks=True))


def linear_blend_report(spark: SparkSession, root: str) -> DataFrame:
    """Held-out AUC of averaged least-squares weights, on scores and on ranks."""
    return B.linear_blend_report(B.score_matrix(_scores(spark, root), with_ranks=True))


def auc_optimized_weights(spark: SparkSession, root: str) -> DataFrame:
    """Per fold weights found by maximising training AUC, and the fold-averaged weights."""
    return B.auc_search_weights(B.score_matrix(_scores(spark, root)))


def learned_blend_report(spark: SparkSession, root: str) -> DataFrame:
    """AUC of the learned blends on reviews that their weights were not fitted on."""
    return B.learned_blend_report(B.score_matrix(_scores(spark, root)))


def model_score_correlation(spark: SparkSession, root: str) -> DataFrame:
    """How strongly the scores and ranks of each pair of base models agree."""
    return B.score_agreement(B.score_matrix(_scores(spark, root)))


def misjudged_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews that every base model puts on the wrong side, with their text and rating: wrong labels and hard cases."""
    reviews = unique_reviews(read_table(spark, root, "reviews").select("review_id", "movie_id", "rating", "review"))
    return B.misjudged_by_all(B.score_matrix(_scores(spark, root))).join(reviews, "review_id", "left")


def leaked_copy_effect(spark: SparkSession, root: str) -> DataFrame:
    """How much of each base model's AUC comes from reviews whose text also stands in the folds it learned from."""
    reviews = unique_reviews(read_table(spark, root, "reviews").select("review_id", "review"))
    texts = reviews.select("review_id", tokens_or_empty(tokenize_punct("review")).alias("tokens"))
    return B.leaked_copy_effect(B.score_matrix(_scores(spark, root)), texts)


def blend_gain_test(spark: SparkSession, root: str) -> DataFrame:
    """AUC gain of each fixed blend over each base model, with its standard error."""
    return B.blend_gains(B.score_matrix(_scores(spark, root), with_ranks=True))


def boosted_stacking(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold predictions of a boosted-tree stack over the five model scores."""
    return B.boosted_stacking(B.score_matrix(_scores(spark, root)))


def binary_log_loss(spark: SparkSession, root: str) -> DataFrame:
    """Mean binary cross-entropy of each model's scores (as clipped logits) per model and fold."""
    rows = unique_scores(_scores(spark, root)).filter(F.col("pred").isNotNull())
    loss = binary_cross_entropy_with_logits(clipped_logit(F.col("pred")), F.col("sentiment").cast("double"))
    return rows.groupBy("model", "kfold").agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("log_loss"))


def approx_auc_binned(spark: SparkSession, root: str) -> DataFrame:
    """Per model AUC from 1,000 equal score bins."""
    rows = unique_scores(_scores(spark, root)).filter(F.col("pred").isNotNull())
    return binned_auc(rows, "sentiment", "pred", ["model"], bins=1000)


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fit_history")


def block_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean training loss over full blocks of 50 steps per run and epoch."""
    return H.block_means(_log(spark, root), every=50)


def best_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    """Epochs where each run's validation loss strictly improves."""
    return H.best_checkpoints(_log(spark, root))


def early_stop_epochs(spark: SparkSession, root: str) -> DataFrame:
    """First epoch per run where non-improving validation accuracy epochs exceed patience 8."""
    return H.early_stop_epochs(_log(spark, root), patience=8)
