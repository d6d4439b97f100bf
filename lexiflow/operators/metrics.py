"""Evaluation aggregates: accuracy, exact and binned ROC AUC, log losses and perplexity.

AUC is the Mann-Whitney statistic with ties counted half:
(sum of positives' average ranks - P(P+1)/2) / (P*N). It is computed on distinct scores per group with
their positive and negative counts, and a distributed prefix sum of negatives below each score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.operators.ordering import prefix_offsets


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact AUC per group `by`: one row per group with columns `by..., auc` (NULL for a one-class group).

    Rows with a NULL label or score are left out.
    """
    by = list(by)
    rows = df.filter(F.col(label).isNotNull() & F.col(score).isNotNull())
    key = "_g" if not by else None
    if key:
        rows = rows.withColumn(key, F.lit(0))
        groups = [key]
    else:
        groups = by
    per_score = rows.groupBy(*groups, score).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("_pos"),
        F.sum((F.col(label) == 0).cast("long")).alias("_neg"),
    )
    ranked = prefix_offsets(per_score, groups, [F.col(score)], [F.col(score)], "_neg", "_neg_before")
    out = ranked.groupBy(*groups).agg(
        F.sum(F.col("_pos") * (F.col("_neg_before") + 0.5 * F.col("_neg"))).alias("_wins"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
    )
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                 F.col("_wins") / (F.col("_p").cast("double") * F.col("_n")))
    out = out.select(*groups, auc.alias("auc"))
    return out.drop(key) if key else out


def binned_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = (), bins: int = 1000) -> DataFrame:
    """AUC from `bins` equal-width score bins on [0, 1]; pairs inside one bin count half.

    One aggregate to a table of groups x bins rows; the error is at most the share of positive-negative
    pairs that fall in a common bin.
    """
    by = list(by)
    rows = df.filter(F.col(label).isNotNull() & F.col(score).isNotNull())
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    per_bin = rows.groupBy(*by, b.alias("_bin")).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("_pos"),
        F.sum((F.col(label) == 0).cast("long")).alias("_neg"),
    )
    from pyspark.sql import Window

    w = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy("_bin")
    per_bin = per_bin.withColumn(
        "_neg_before", F.coalesce(F.sum("_neg").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = per_bin.groupBy(*by).agg(
        F.sum(F.col("_pos") * (F.col("_neg_before") + 0.5 * F.col("_neg"))).alias("_wins"),
        F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_wins") / (F.col("_p").cast("double") * F.col("_n")))
    return out.select(*by, (F.col("_p") + F.col("_n")).alias("n"), auc.alias("auc_approx"))


def accuracy(df: DataFrame, label: str, pred: Column, by: Sequence[str] = ()) -> DataFrame:
    """Share of rows with `pred` equal to `label`, per group; rows with a NULL prediction are left out."""
    by = list(by)
    rows = df.withColumn("_pred", pred).filter(F.col("_pred").isNotNull())
    return rows.groupBy(*by).agg(F.avg((F.col("_pred") == F.col(label)).cast("double")).alias("accuracy"))


def clipped_logit(p: Column, eps: float = 1e-6) -> Column:
    """ln(p / (1 - p)) with p clipped to [eps, 1 - eps]."""
    q = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    return F.log(q / (1 - q))


def binary_cross_entropy_with_logits(z: Column, y: Column) -> Column:
    """Numerically stable max(z, 0) - z*y + ln(1 + exp(-|z|))."""
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))


def log_sum_exp(logits: Column) -> Column:
    """Stable log-sum-exp over an array of doubles."""
    m = F.array_max(logits)
    return m + F.log(F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))


def softmax_nll(logits: Column, true_index: Column) -> Column:
    """Negative log-likelihood of the class at 0-based `true_index` under a softmax of `logits`."""
    return log_sum_exp(logits) - F.element_at(logits, true_index + 1)


def held_out_accuracy(predictions: DataFrame, truth: str, predicted: str, by: list[str] | None = None) -> DataFrame:
    """by..., n, accuracy, majority_share: held-out size, share predicted right, and the share of the most
    frequent true class (the accuracy of always answering it), from one count per (group, class)."""
    by = by or []
    per_class = predictions.groupBy(*by, truth).agg(
        F.count(F.lit(1)).alias("_n"), F.sum((F.col(truth) == F.col(predicted)).cast("long")).alias("_right"))
    rows = per_class.groupBy(*by).agg(F.sum("_n").alias("n"), F.sum("_right").alias("_right"), F.max("_n").alias("_top"))
    return rows.select(*by, "n", (F.col("_right") / F.col("n")).alias("accuracy"),
                       (F.col("_top") / F.col("n")).alias("majority_share"))
