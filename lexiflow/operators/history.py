"""Training-log analytics: block means of step losses, best checkpoints and early stopping.

A log has one row per (run_id, epoch, step, metric). Runs are independent, so every window here is
partitioned by run (or run and epoch) and orders only that run's epochs or steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def valid_value():
    return F.col("value").isNotNull() & ~F.isnan("value")


def latest_per_key(log: DataFrame, keys: list[str], prefer_larger: bool) -> DataFrame:
    """One row per key: the latest `logged_at`, ties broken by the larger (or smaller) value."""
    tie = F.col("value") if prefer_larger else -F.col("value")
    return log.groupBy(*keys).agg(F.max_by("value", F.struct(F.col("logged_at"), tie)).alias("value"))


def epoch_values(log: DataFrame, metric: str, prefer_larger: bool) -> DataFrame:
    """Per (run_id, epoch): the kept value of an epoch-level metric; NULL and NaN rows are skipped."""
    rows = log.filter((F.col("metric") == metric) & valid_value())
    return latest_per_key(rows, ["run_id", "epoch"], prefer_larger)


def block_means(log: DataFrame, every: int = 50, metric: str = "train_loss") -> DataFrame:
    """Mean of `metric` over consecutive blocks of `every` steps within each run and epoch.

    Steps are numbered from 1 in step order within their epoch (every logged step counts, valid or not);
    a block is reported only when all its steps have a kept value.
    """
    rows = log.filter(F.col("metric") == metric)
    steps = rows.select("run_id", "epoch", "step").distinct()
    kept = latest_per_key(rows.filter(valid_value()), ["run_id", "epoch", "step"], prefer_larger=True)
    numbered = steps.withColumn(
        "n", F.row_number().over(Window.partitionBy("run_id", "epoch").orderBy("step")))
    blocks = (numbered.join(kept, ["run_id", "epoch", "step"], "left")
              .withColumn("block", ((F.col("n") - 1) / every).cast("int"))
              .groupBy("run_id", "epoch", "block")
              .agg(F.count("value").alias("_kept"), F.avg("value").alias("mean_loss")))
    return blocks.filter(F.col("_kept") == every).select("run_id", "epoch", "block", "mean_loss")


def flag_improvements(values: DataFrame, higher_is_better: bool) -> DataFrame:
    """Add `improved`: the epoch's value strictly beats every earlier epoch of its run (true for the first)."""
    earlier = Window.partitionBy("run_id").orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    best_before = F.max("value").over(earlier) if higher_is_better else F.min("value").over(earlier)
    beats = (F.col("value") > best_before) if higher_is_better else (F.col("value") < best_before)
    return values.withColumn("improved", best_before.isNull() | beats)


def best_checkpoints(log: DataFrame, metric: str = "valid_loss") -> DataFrame:
    """Epochs at which a run's validation loss strictly improves: run_id, epoch, value, improved."""
    values = epoch_values(log, metric, prefer_larger=False)
    return flag_improvements(values, higher_is_better=False).select("run_id", "epoch", "value", "improved")


def early_stop_epochs(log: DataFrame, patience: int = 8, metric: str = "valid_acc") -> DataFrame:
    """Per run, the first epoch at which non-improving epochs exceed `patience`.

    stop_no_reset counts non-improving epochs since the start; stop_reset counts them since the last
    improvement. NULL when a run never stops.
    """
    flagged = flag_improvements(epoch_values(log, metric, prefer_larger=True), higher_is_better=True)
    so_far = Window.partitionBy("run_id").orderBy("epoch").rowsBetween(Window.unboundedPreceding, 0)
    flagged = (flagged
               .withColumn("_bad", F.sum((~F.col("improved")).cast("int")).over(so_far))
               .withColumn("_streak_id", F.sum(F.col("improved").cast("int")).over(so_far)))
    streak = Window.partitionBy("run_id", "_streak_id").orderBy("epoch")
    flagged = flagged.withColumn("_streak", F.row_number().over(streak) - 1)
    return flagged.groupBy("run_id").agg(
        F.min(F.when(F.col("_bad") > patience, F.col("epoch"))).alias("stop_no_reset"),
        F.min(F.when(F.col("_streak") > patience, F.col("epoch"))).alias("stop_reset"),
    )


def training_summary(values: DataFrame, patience: int = 7) -> DataFrame:
    """Per run: first epoch reaching the best value, the best value, and the never-reset early-stop epoch."""
    flagged = flag_improvements(values, higher_is_better=True)
    so_far = Window.partitionBy("run_id").orderBy("epoch").rowsBetween(Window.unboundedPreceding, 0)
    flagged = flagged.withColumn("_bad", F.sum((~F.col("improved")).cast("int")).over(so_far))
    return flagged.groupBy("run_id").agg(
        F.min_by("epoch", F.struct(-F.col("value"), F.col("epoch"))).alias("best_epoch"),
        F.max("value").alias("best_value"),
        F.min(F.when(F.col("_bad") > patience, F.col("epoch"))).alias("stop_epoch"),
    )
