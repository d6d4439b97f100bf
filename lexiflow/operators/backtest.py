"""Replays of the past: a model refitted at the start of every period on what came before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from lexiflow.operators.sizing import broadcast_if_small
from lexiflow.session import materialize, stored

TERM_ROW_BYTES = 128


def naive_bayes_backtest(docs: DataFrame, key: str, period: str, label: str, tokens: str) -> DataFrame:
    """key, period, label, n_train, score: every document scored by multinomial naive Bayes fitted on earlier periods.

    `score` is the log odds of label 1, to 6 decimals; NULL while the earlier periods lack a label. No model is fitted
    by itself: a term's counts before a period are running sums over the periods that have the term, and these are
    the very periods whose documents ask for it. So one count of the terms and one join serve all periods.
    """
    docs = stored(docs.select(key, period, label, F.coalesce(tokens, F.array().cast("array<string>")).alias("_tokens")), "tokens")
    used = docs.select(key, period, label, F.explode("_tokens").alias("_term"))
    per_label = [F.sum((F.col(label) == c).cast("long")).alias(f"_n{c}") for c in (0, 1)]
    counts = materialize(used.groupBy("_term", period).agg(*per_label))

    def earlier(column: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    of_term = Window.partitionBy("_term").orderBy(period)
    before = counts.select("_term", period, *(earlier(f"_n{c}", of_term).alias(f"_n{c}") for c in (0, 1))).filter("_n0 + _n1 > 0")
    odds = before.select("_term", period, (F.log(F.col("_n1") + 1.0) - F.log(F.col("_n0") + 1.0)).alias("_odds"))

    # One row for each period from here on, so that running sums over all periods are cheap.
    new_terms = counts.groupBy("_term").agg(F.min(period).alias(period)).groupBy(period).agg(F.count(F.lit(1)).alias("_new"))
    totals = counts.groupBy(period).agg(*(F.sum(f"_n{c}").alias(f"_n{c}") for c in (0, 1)))
    sizes = docs.groupBy(period).agg(*(F.count(F.when(F.col(label) == c, 1)).alias(f"_d{c}") for c in (0, 1)))
    sums = sizes.join(totals, period, "left").join(new_terms, period, "left").na.fill(0)
    in_time = Window.orderBy(period)
    sums = sums.select(period, *(earlier(name, in_time).alias(name) for name in ("_d0", "_d1", "_n0", "_n1", "_new")))
    prior = F.when((F.col("_d0") > 0) & (F.col("_d1") > 0), F.log(F.col("_d1") / F.nullif("_d0", F.lit(0))))
    # What each known token adds because the labels have different numbers of tokens.
    each = F.log(F.col("_n0") + F.col("_new")) - F.log(F.col("_n1") + F.col("_new"))
    models = sums.select(period, (F.col("_d0") + F.col("_d1")).alias("n_train"), prior.alias("_prior"), each.alias("_each"))

    found = used.join(broadcast_if_small(odds, TERM_ROW_BYTES), ["_term", period]).groupBy(key).agg(
        F.sum("_odds").alias("_odds"), F.count(F.lit(1)).alias("_known"))
    score = F.col("_prior") + F.coalesce(F.col("_odds") + F.col("_known") * F.col("_each"), F.lit(0.0))
    return docs.join(broadcast_if_small(models, TERM_ROW_BYTES), period).join(found, key, "left").select(
        key, period, label, "n_train", F.round(score, 6).alias("score"))
