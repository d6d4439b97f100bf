"""Stratified k-fold assignment that depends only on the key and a seed.

Within each label, rows are ordered by a seeded 64-bit hash of the key (then the key), and the row at
position p gets fold p mod k, so fold sizes within a label differ by at most one. Positions come from the
distributed prefix-sum helper with hash-prefix buckets, never from a window over a whole label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.operators.ordering import positions


def seeded_hash(key: str, seed: int):
    return F.xxhash64(F.lit(seed), F.col(key))


def assign_folds(df: DataFrame, key: str = "review_id", label: str = "label", k: int = 5, seed: int = 42,
                 out: str = "kfold") -> DataFrame:
    """Add `out` in 0..k-1, stratified by `label`; keys must be unique."""
    hashed = df.withColumn("_h", seeded_hash(key, seed))
    placed = positions(hashed, [label], [F.col("_h")], [F.col("_h"), F.col(key)], out="_pos", hashed=True)
    return placed.withColumn(out, (F.col("_pos") % k).cast("int")).drop("_h", "_pos")


def random_holdout(df: DataFrame, keys: list[str], n: int, seed: int = 42, out: str = "split") -> DataFrame:
    """Mark exactly `n` rows (all if fewer) as 'valid' and the rest 'train'.

    Each row's place in a seeded hash order decides, so every row is equally likely and the same seed gives
    the same choice. The pick is a distributed top-n, then a broadcast of those n keys.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in keys])
    chosen = df.select(*keys, h.alias("_h")).orderBy("_h", *keys).limit(n).select(*keys, F.lit(True).alias("_v"))
    marked = df.join(F.broadcast(chosen), keys, "left")
    return marked.withColumn(out, F.when(F.col("_v"), F.lit("valid")).otherwise(F.lit("train"))).drop("_v")
