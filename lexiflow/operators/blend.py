"""Ensembles of out-of-fold scores: the score matrix, fixed blends, rank blends and learned weights.

The long score table (review_id, model, kfold, sentiment, pred) is pivoted once on review_id into a wide
matrix with one column per model. Ranks come from the distributed `average_ranks`, and learned weights are
fitted from per-fold aggregates (training statistics = totals minus the held-out fold).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.operators.classifiers import fits_at_once, run_folds
from lexiflow.operators.metrics import roc_auc
from lexiflow.operators.ordering import average_ranks, prefix_offsets
from lexiflow.session import materialize
from lexiflow.sources.tables import unique_scores

BASE_MODELS = ["lr_cnt", "lr_tfidf", "lr_lemma", "rf_lsa", "mlp_lsa"]
# Fixed blend weights in model order (lr_cnt, lr_tfidf, lr_lemma, rf_lsa, mlp_lsa).
SCORE_WEIGHTS = [2.0, 3.0, 1.5, 1.0, 1.5]
RANK_WEIGHTS = [2.0, 1.5, 1.5, 1.0, 3.0]
SEARCH_BINS = 2000


def score_matrix(fold_scores: DataFrame, models: Sequence[str] = BASE_MODELS, with_ranks: bool = False) -> DataFrame:
    """One row per review_id: review_id, kfold, label, one score column per model (NULL if missing) and,
    with `with_ranks`, `<model>_rank` columns holding each model's average rank of the review.

    Label and fold come from the first model in `models` that has a row for the review.
    """
    models = list(models)
    long = unique_scores(fold_scores).filter(F.col("model").isin(models))
    if with_ranks:
        long = average_ranks(long, ["model"], "pred", "rank")
    aggs: list[Column] = []
    for m in models:
        own = F.col("model") == m
        aggs += [F.max(F.when(own, F.col("pred"))).alias(m),
                 F.max(F.when(own, F.col("kfold"))).alias(f"_k_{m}"),
                 F.max(F.when(own, F.col("sentiment"))).alias(f"_s_{m}")]
        if with_ranks:
            aggs.append(F.max(F.when(own, F.col("rank"))).alias(f"{m}_rank"))
    wide = long.groupBy("review_id").agg(*aggs)
    wide = wide.withColumn("kfold", F.coalesce(*[F.col(f"_k_{m}") for m in models]).cast("int"))
    wide = wide.withColumn("label", F.coalesce(*[F.col(f"_s_{m}") for m in models]).cast("int"))
    rank_cols = [f"{m}_rank" for m in models] if with_ranks else []
    return wide.select("review_id", "kfold", "label", *models, *rank_cols)


def weighted_mean(cols: Sequence[str], weights: Sequence[float] | None = None) -> Column:
    """Weighted mean of columns; NULL when any is NULL. Plain mean without weights."""
    if weights is None:
        total = None
        for c in cols:
            total = F.col(c) if total is None else total + F.col(c)
        return total / float(len(cols))
    total = None
    for c, w in zip(cols, weights):
        term = F.lit(float(w)) * F.col(c)
        total = term if total is None else total + term
    return total / float(sum(weights))


def weighted_sum(cols: Sequence[str], weights: Sequence[float]) -> Column:
    """Unnormalised weighted sum; NULL when any input is NULL."""
    total = None
    for c, w in zip(cols, weights):
        term = F.lit(float(w)) * F.col(c)
        total = term if total is None else total + term
    return total


def blend(matrix: DataFrame, method: str, models: Sequence[str] = BASE_MODELS) -> DataFrame:
    """review_id, kfold, label, score for one of the fixed blends: mean, weighted, rank, weighted_rank."""
    models = list(models)
    ranks = [f"{m}_rank" for m in models]
    exprs = {
        "mean": lambda: weighted_mean(models),
        "weighted": lambda: weighted_mean(models, SCORE_WEIGHTS),
        "rank": lambda: weighted_mean(ranks),
        "weighted_rank": lambda: weighted_mean(ranks, RANK_WEIGHTS),
    }
    return matrix.select("review_id", "kfold", "label", exprs[method]().alias("score"))


def method_scores(matrix: DataFrame, models: Sequence[str] = BASE_MODELS) -> DataFrame:
    """Long table review_id, label, method, score over base models and the four fixed blends."""
    models = list(models)
    ranks = [f"{m}_rank" for m in models]
    methods = [(m, F.col(m)) for m in models] + [
        ("mean", weighted_mean(models)),
        ("weighted", weighted_mean(models, SCORE_WEIGHTS)),
        ("rank", weighted_mean(ranks)),
        ("weighted_rank", weighted_mean(ranks, RANK_WEIGHTS)),
    ]
    arr = F.array(*[F.struct(F.lit(name).alias("method"), expr.cast("double").alias("score")) for name, expr in methods])
    return matrix.select("review_id", "label", F.inline(arr))


def blend_report(matrix: DataFrame, models: Sequence[str] = BASE_MODELS) -> DataFrame:
    """method, n, accuracy (score > 0.5 against label; NULL for rank blends), auc."""
    scores = method_scores(matrix, models).filter(F.col("score").isNotNull())
    acc = scores.groupBy("method").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(((F.col("score") > 0.5).cast("int") == F.col("label")).cast("double")).alias("_acc"))
    acc = acc.withColumn("accuracy", F.when(~F.col("method").isin("rank", "weighted_rank"), F.col("_acc")))
    auc = roc_auc(scores, "label", "score", ["method"])
    return acc.join(auc, "method", "left").select("method", "n", "accuracy", "auc")


def model_fold_report(fold_scores: DataFrame) -> DataFrame:
    """model, kfold, n, accuracy, auc per (model, fold) and per model over all folds (kfold NULL)."""
    rows = unique_scores(fold_scores).filter(F.col("pred").isNotNull())
    hit = ((F.col("pred") > 0.5).cast("int") == F.col("sentiment")).cast("double")
    per_fold = rows.groupBy("model", "kfold").agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))
    per_fold = per_fold.join(roc_auc(rows, "sentiment", "pred", ["model", "kfold"]), ["model", "kfold"], "left")
    overall = rows.groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))
    overall = overall.join(roc_auc(rows, "sentiment", "pred", ["model"]), "model", "left")
    overall = overall.select("model", F.lit(None).cast("int").alias("kfold"), "n", "accuracy", "auc")
    return per_fold.select("model", "kfold", "n", "accuracy", "auc").unionByName(overall)


def complete_rows(matrix: DataFrame, models: Sequence[str] = BASE_MODELS) -> DataFrame:
    """Rows of the matrix with every model's score present."""
    cond = F.lit(True)
    for m in models:
        cond = cond & F.col(m).isNotNull()
    return matrix.filter(cond & F.col("label").isNotNull() & F.col("kfold").isNotNull())


def fold_moments(matrix: DataFrame, models: Sequence[str] = BASE_MODELS) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per fold X'X and X'y of an intercept and the model scores against the label, from one aggregate."""
    models = list(models)
    rows = complete_rows(matrix, models)
    xs = [F.lit(1.0)] + [F.col(m) for m in models]
    k = len(xs)
    aggs = []
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(xs[i] * F.col("label")).alias(f"xy_{i}"))
    stats = {r["kfold"]: r for r in rows.groupBy("kfold").agg(*aggs).collect()}

    def mats(r):
        xx = np.zeros((k, k))
        xy = np.zeros(k)
        for i in range(k):
            for j in range(i, k):
                xx[i, j] = xx[j, i] = r[f"xx_{i}_{j}"]
            xy[i] = r[f"xy_{i}"]
        return xx, xy

    return {int(f): mats(r) for f, r in stats.items()}


def least_squares_without(moments: dict[int, tuple[np.ndarray, np.ndarray]], left_out: set[int]) -> np.ndarray:
    """OLS coefficients [intercept, slopes...] over the rows of all folds but those in `left_out`."""
    size = len(next(iter(moments.values()))[1])
    used = [m for f, m in moments.items() if f not in left_out]
    xx = sum((m[0] for m in used), np.zeros((size, size)))
    xy = sum((m[1] for m in used), np.zeros(size))
    return np.linalg.lstsq(xx, xy, rcond=None)[0]


def least_squares_by_fold(matrix: DataFrame, models: Sequence[str] = BASE_MODELS) -> dict[int, np.ndarray]:
    """Per fold f: OLS coefficients [intercept, slopes...] of label on the model scores over rows with kfold != f."""
    moments = fold_moments(matrix, models)
    return {f: least_squares_without(moments, {f}) for f in moments}


def by_fold_expr(values: dict[int, Column]) -> Column:
    """A column choosing, per row, the expression of its fold."""
    expr = None
    for f, v in sorted(values.items()):
        expr = F.when(F.col("kfold") == f, v) if expr is None else expr.when(F.col("kfold") == f, v)
    return expr


def linear_blend_weights(matrix: DataFrame, models: Sequence[str] = BASE_MODELS) -> DataFrame:
    """kfold, w_<model>..., intercept, valid_auc: least squares fitted on the other folds, AUC on the fold."""
    models = list(models)
    coefs = least_squares_by_fold(matrix, models)
    rows = complete_rows(matrix, models)
    pred = by_fold_expr({f: F.lit(float(c[0])) + weighted_sum(models, c[1:]) for f, c in coefs.items()})
    auc = roc_auc(rows.withColumn("_lin", pred), "label", "_lin", ["kfold"]).withColumnRenamed("auc", "valid_auc")
    spark = matrix.sparkSession
    schema = "kfold int, " + ", ".join(f"w_{m} double" for m in models) + ", intercept double"
    weights = spark.createDataFrame(
        [tuple([f] + [float(x) for x in c[1:]] + [float(c[0])]) for f, c in sorted(coefs.items())], schema)
    return weights.join(auc, "kfold", "left").select("kfold", *[f"w_{m}" for m in models], "intercept", "valid_auc")


def averaged_slopes(matrix: DataFrame, models: Sequence[str] = BASE_MODELS) -> list[float]:
    """Fold-averaged least-squares slopes (intercepts dropped)."""
    coefs = least_squares_by_fold(matrix, models)
    return [float(x) for x in np.mean([c[1:] for c in coefs.values()], axis=0)]


def linear_blend_scores(matrix: DataFrame, models: Sequence[str] = BASE_MODELS,
                        slopes: Sequence[float] | None = None) -> DataFrame:
    """review_id, kfold, label, score, rank_score: averaged slopes applied, unnormalised, to scores and ranks.

    `matrix` must carry rank columns (`score_matrix(..., with_ranks=True)`).
    """
    models = list(models)
    slopes = list(slopes) if slopes is not None else averaged_slopes(matrix, models)
    return matrix.select(
        "review_id", "kfold", "label",
        weighted_sum(models, slopes).alias("score"),
        weighted_sum([f"{m}_rank" for m in models], slopes).alias("rank_score"))


def held_out_slopes(matrix: DataFrame, models: Sequence[str] = BASE_MODELS) -> dict[int, list[float]]:
    """Per fold f: averaged least-squares slopes from fits that saw no row of f (each leaves out one more fold)."""
    moments = fold_moments(matrix, models)
    out = {}
    for f in moments:
        left_out = [{f, g} for g in moments if g != f] if len(moments) > 2 else [{f}]
        out[f] = [float(x) for x in np.mean([least_squares_without(moments, folds)[1:] for folds in left_out], axis=0)]
    return out


def linear_blend_report(matrix: DataFrame, models: Sequence[str] = BASE_MODELS) -> DataFrame:
    """kind ('score', 'rank_score'), auc: held-out AUC of averaged weights, as the mean over the folds.

    Each fold is scored with weights averaged over fits that saw none of its rows. `matrix` must carry rank columns.
    """
    models = list(models)
    slopes = held_out_slopes(matrix, models)
    kinds = F.array(*[
        F.struct(F.lit(kind).alias("kind"), by_fold_expr({f: weighted_sum(cols, w) for f, w in slopes.items()}).alias("value"))
        for kind, cols in (("score", models), ("rank_score", [f"{m}_rank" for m in models]))])
    rows = complete_rows(matrix, models).select("kfold", "label", F.inline(kinds))
    return roc_auc(rows, "label", "value", ["kind", "kfold"]).groupBy("kind").agg(F.avg("auc").alias("auc"))


def score_histograms(rows: DataFrame, models: Sequence[str], folds: Sequence[int], candidates: np.ndarray,
                     bins: int = SEARCH_BINS) -> np.ndarray:
    """Counts by fold, candidate, bin and label (0 or 1) of the weighted score sums of many candidate weights.

    One pass over `rows` judges all candidates. Each sum is put in one of `bins` equal parts of the range it can have
    with scores from 0 to 1. Histograms of folds add up to that of any training set.
    """
    low, high = np.minimum(candidates, 0).sum(axis=1), np.maximum(candidates, 0).sum(axis=1)
    scale = bins / np.where(high > low, high - low, 1)
    shape = (len(folds), len(candidates), bins, 2)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64).ravel()
        for batch in batches:
            fold, label, *scores = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            sums = np.stack(scores, axis=1) @ candidates.T
            bin_of = np.clip((sums - low) * scale, 0, bins - 1).astype(np.int64)
            place = (np.searchsorted(folds, fold)[:, None] * len(candidates) + np.arange(len(candidates))) * bins + bin_of
            total += np.bincount((place * 2 + label[:, None]).ravel(), minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.record_batch({"place": found, "n": total[found]})

    counts = rows.select("kfold", "label", *models).mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(shape, np.int64)
    out.ravel()[counts["place"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)
    return out


def histogram_auc(histograms: np.ndarray) -> np.ndarray:
    """AUC of histograms (..., bin, label); pairs within a bin count half, and one class alone gives 0.5."""
    negative, positive = histograms[..., 0].astype(float), histograms[..., 1].astype(float)
    wins = (positive * (np.cumsum(negative, axis=-1) - negative / 2)).sum(axis=-1)
    pairs = positive.sum(axis=-1) * negative.sum(axis=-1)
    return np.where(pairs > 0, wins / np.maximum(pairs, 1), 0.5)


def search_fold_weights(rows: DataFrame, models: Sequence[str], step: float = 0.5, tolerance: float = 0.05) -> dict[int, np.ndarray]:
    """Per fold, weights with a high AUC of the weighted score sum on the other folds, by coordinate search.

    Each round tries every single-weight move of +/- step for all folds in one pass over `rows` (stored, complete
    score rows). The step halves when no move helps a fold, which is done when its step is below `tolerance`.
    """
    folds = sorted(r["kfold"] for r in rows.select("kfold").distinct().collect())
    moves = np.concatenate([np.zeros((1, len(models))), np.eye(len(models)), -np.eye(len(models))])
    current, steps = {f: np.ones(len(models)) for f in folds}, {f: step for f in folds}
    while searching := [f for f in folds if steps[f] >= tolerance]:
        tried = {f: current[f] + steps[f] * moves for f in searching}
        candidates = np.unique(np.concatenate(list(tried.values())), axis=0)
        histograms = score_histograms(rows, models, folds, candidates)
        for f in searching:
            auc = histogram_auc(histograms.sum(axis=0) - histograms[folds.index(f)])
            own = [int(np.flatnonzero((candidates == w).all(axis=1))[0]) for w in tried[f]]
            best = int(np.argmax(auc[own]))  # the first is the present choice
            if best == 0:
                steps[f] /= 2
            else:
                current[f] = tried[f][best]
    return current


def auc_search_weights(matrix: DataFrame, models: Sequence[str] = BASE_MODELS) -> DataFrame:
    """Per fold, weights that maximise the training AUC of the weighted score sum, with exact AUCs.

    Returns kfold, w_<model>..., train_auc, valid_auc, and a row with kfold NULL for the fold-averaged weights; every
    row helped to fit these, so they have no AUC.
    """
    models = list(models)
    rows = materialize(complete_rows(matrix, models).select("kfold", "label", *models))
    weights = search_fold_weights(rows, models)
    fits = F.array(*(F.struct(F.lit(f).alias("fold"), weighted_sum(models, w).alias("sum")) for f, w in weights.items()))
    aucs = roc_auc(rows.select("label", F.inline(fits), (F.col("kfold") == F.col("fold")).alias("held_out")), "label", "sum", ["fold", "held_out"])
    schema = "kfold int, " + ", ".join(f"w_{m} double" for m in models)
    table = matrix.sparkSession.createDataFrame([(f, *map(float, w)) for f, w in weights.items()], schema)
    for held_out, name in ((False, "train_auc"), (True, "valid_auc")):
        own = aucs.filter(F.col("held_out") == held_out).select(F.col("fold").alias("kfold"), F.col("auc").alias(name))
        table = table.join(own, "kfold", "left")
    average = (None, *map(float, np.mean(list(weights.values()), axis=0)), None, None) if weights else None
    return table.unionByName(matrix.sparkSession.createDataFrame([average] if average else [], table.schema))


def learned_blend_report(matrix: DataFrame, models: Sequence[str] = BASE_MODELS) -> DataFrame:
    """method, n, pooled_auc, fold_auc of the learned blends; each review is scored by a fit on the other folds.

    linear: least squares with intercept; auc_optimized: the weights of `search_fold_weights` over the sum of their
    sizes; boosted: `boosted_stacking`. fold_auc is the mean over the folds that hold both labels.
    """
    models = list(models)
    rows = materialize(complete_rows(matrix, models).select("review_id", "kfold", "label", *models))
    lines = {f: F.lit(float(c[0])) + weighted_sum(models, c[1:]) for f, c in least_squares_by_fold(rows, models).items()}
    sums = {f: weighted_sum(models, w / max(np.abs(w).sum(), 1e-9)) for f, w in search_fold_weights(rows, models).items()}
    if not lines:
        return matrix.sparkSession.createDataFrame([], "method string, n bigint, pooled_auc double, fold_auc double")
    methods = F.array(*(F.struct(F.lit(name).alias("method"), by_fold_expr(scores).alias("score"))
                        for name, scores in (("linear", lines), ("auc_optimized", sums))))
    boosted = boosted_stacking(rows, models).select("kfold", "label", F.lit("boosted").alias("method"), F.col("pred").alias("score"))
    scores = materialize(rows.select("kfold", "label", F.inline(methods)).unionByName(boosted))
    by_fold = roc_auc(scores, "label", "score", ["method", "kfold"]).groupBy("method").agg(F.avg("auc").alias("fold_auc"))
    pooled = roc_auc(scores, "label", "score", ["method"]).withColumnRenamed("auc", "pooled_auc")
    return scores.groupBy("method").agg(F.count(F.lit(1)).alias("n")).join(pooled, "method").join(by_fold, "method")


def score_agreement(matrix: DataFrame, models: Sequence[str] = BASE_MODELS) -> DataFrame:
    """model_a, model_b, n, pearson, spearman, disagree for each pair of models, over the reviews that both scored.

    A correlation is NULL if a model's scores are all equal; disagree is the share of reviews that only one of the two
    judges positive.
    """
    pairs = list(combinations(models, 2))
    both = F.array(*(F.struct(F.lit(n).alias("pair"), F.nanvl(a, F.lit(None)).alias("a"), F.nanvl(b, F.lit(None)).alias("b"))
                     for n, (a, b) in enumerate(pairs)))
    rows = materialize(matrix.select(F.inline(both)).dropna())
    ranked = average_ranks(average_ranks(rows, ["pair"], "a", "rank_a"), ["pair"], "b", "rank_b")

    def correlation(a: str, b: str) -> Column:
        varied = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        return F.when(varied, F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)))

    found = ranked.groupBy("pair").agg(
        F.count(F.lit(1)).alias("n"), correlation("a", "b").alias("pearson"), correlation("rank_a", "rank_b").alias("spearman"),
        F.avg(((F.col("a") > 0.5) != (F.col("b") > 0.5)).cast("double")).alias("disagree"))
    names = matrix.sparkSession.createDataFrame([(n, *pair) for n, pair in enumerate(pairs)], "pair int, model_a string, model_b string")
    return names.join(F.broadcast(found), "pair", "left").select(
        "model_a", "model_b", F.coalesce("n", F.lit(0)).alias("n"), "pearson", "spearman", "disagree")


def misjudged_by_all(matrix: DataFrame, models: Sequence[str] = BASE_MODELS) -> DataFrame:
    """review_id, label, n_models, mean_pred of the reviews that every model which scored them puts on the wrong side."""
    preds = F.filter(F.array(*models), lambda p: p.isNotNull() & ~F.isnan(p))
    rows = matrix.select("review_id", "label", preds.alias("preds")).filter((F.size("preds") > 0) & F.col("label").isNotNull())
    wrong = rows.filter(F.forall("preds", lambda p: (p > 0.5) != (F.col("label") == 1)))
    return wrong.select("review_id", "label", F.size("preds").alias("n_models"),
                        (F.aggregate("preds", F.lit(0.0), lambda total, p: total + p) / F.size("preds")).alias("mean_pred"))


def leaked_copy_effect(matrix: DataFrame, texts: DataFrame, models: Sequence[str] = BASE_MODELS) -> DataFrame:
    """model, n, n_leaked, auc, auc_without: each model's AUC with and without reviews that have a copy in another fold.

    `texts` has review_id and tokens. Reviews with the same tokens are copies; those without tokens have none.
    """
    digest = F.sha2(F.array_join("tokens", " "), 256)
    rows = materialize(matrix.join(texts.filter(F.size("tokens") > 0).select("review_id", digest.alias("digest")), "review_id", "left"))
    leaked = rows.filter(F.col("digest").isNotNull()).groupBy("digest").agg((F.min("kfold") < F.max("kfold")).alias("leaked")).filter("leaked")
    preds = F.array(*(F.struct(F.lit(m).alias("model"), F.nanvl(m, F.lit(None)).alias("pred")) for m in models))
    scores = materialize(rows.join(leaked, "digest", "left").select("label", F.coalesce("leaked", F.lit(False)).alias("leaked"), F.inline(preds))
                         .filter(F.col("pred").isNotNull()))
    sizes = scores.groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("leaked").cast("long")).alias("n_leaked"))
    without = roc_auc(scores.filter(~F.col("leaked")), "label", "pred", ["model"]).withColumnRenamed("auc", "auc_without")
    names = matrix.sparkSession.createDataFrame([(m,) for m in models], "model string")
    return names.join(sizes, "model", "left").na.fill(0).join(roc_auc(scores, "label", "pred", ["model"]), "model", "left").join(without, "model", "left")


def blend_gains(matrix: DataFrame, models: Sequence[str] = BASE_MODELS) -> DataFrame:
    """blend, model, n, auc_blend, auc_model, gain, std_error, z: whether each fixed blend beats each model.

    A review's place is the share of reviews of the other label that a method puts on the right side of it (ties count
    half); its mean is the AUC. Places under two methods are compared review by review, which gives the standard error
    of the gain (DeLong et al., 1988). Only reviews with all scores count. `matrix` must carry rank columns.
    """
    missing = F.lit(False)
    for m in models:
        missing = missing | F.isnan(m)
    rows = complete_rows(matrix, models).filter(~missing)
    scores = materialize(method_scores(rows, models).withColumn("score", F.round("score", 9)))
    per_score = materialize(scores.groupBy("method", "score").agg(F.sum((F.col("label") == 1).cast("long")).alias("pos"),
                                                                  F.sum((F.col("label") == 0).cast("long")).alias("neg")))
    ranked = prefix_offsets(per_score, ["method"], [F.col("score")], ["score"], "neg", "neg_before")
    ranked = prefix_offsets(ranked, ["method"], [F.col("score")], ["score"], "pos", "pos_before")
    totals = per_score.groupBy("method").agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    place = F.when(F.col("label") == 1, F.try_divide(F.col("neg_before") + F.col("neg") / 2, "n")).otherwise(
        F.try_divide(F.col("p") - F.col("pos_before") - F.col("pos") / 2, "p"))
    placed = scores.join(ranked, ["method", "score"]).join(F.broadcast(totals), "method").select("review_id", "label", "method", place.alias("place"))
    blends = ("mean", "weighted", "rank", "weighted_rank")
    wide = placed.groupBy("review_id", "label").agg(*(F.max(F.when(F.col("method") == m, F.col("place"))).alias(m) for m in (*models, *blends)))
    pairs = F.array(*(F.struct(F.lit(b).alias("blend"), F.lit(m).alias("model"), F.col(b).alias("one"), F.col(m).alias("other"))
                      for b in blends for m in models))
    by_label = wide.select("label", F.inline(pairs)).groupBy("blend", "model").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.when(F.col("label") == 1, F.col("one"))).alias("auc_blend"),
        F.avg(F.when(F.col("label") == 1, F.col("other"))).alias("auc_model"),
        *(F.count(F.when(F.col("label") == v, 1)).alias(f"_n{v}") for v in (0, 1)),
        *(F.var_samp(F.when(F.col("label") == v, F.col("one") - F.col("other"))).alias(f"_v{v}") for v in (0, 1)))
    error = F.when((F.col("_n0") > 1) & (F.col("_n1") > 1), F.sqrt(F.try_divide("_v1", "_n1") + F.try_divide("_v0", "_n0")))
    gain = F.col("auc_blend") - F.col("auc_model")
    return by_label.select("blend", "model", "n", "auc_blend", "auc_model", gain.alias("gain"), error.alias("std_error")).withColumn(
        "z", F.when(F.col("std_error") >= 1e-12, F.try_divide("gain", "std_error")))


def boosted_stacking(matrix: DataFrame, models: Sequence[str] = BASE_MODELS, seed: int = 42,
                     max_iter: int = 50, max_depth: int = 3) -> DataFrame:
    """review_id, kfold, label, pred: a gradient-boosted tree stack of the model scores, fitted per fold.

    Each fit is an MLlib job over the other folds. It keeps its rows in memory, so folds of many rows are fitted in turn.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    models = list(models)
    rows = VectorAssembler(inputCols=models, outputCol="features").transform(
        complete_rows(matrix, models)).select("review_id", "kfold", "label", "features").cache()
    sizes = {r["kfold"]: r["count"] for r in rows.groupBy("kfold").count().collect()}

    def fit_fold(f):
        gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=max_depth,
                            seed=seed)
        model = gbt.fit(rows.filter(F.col("kfold") != f))
        return model.transform(rows.filter(F.col("kfold") == f)).select(
            "review_id", "kfold", "label", vector_to_array("probability")[1].alias("pred"))

    return run_folds(sorted(sizes), fit_fold, threads=fits_at_once(sum(sizes.values())))
