"""One seeded random order of a table: numbered rows, a table stored in that order, and batches for training runs.

Rows are ordered by a seeded hash of their key, so the order depends on the set of keys alone. The leading bits of the
hash cut the order into buckets of bounded size. A table with one row for each bucket holds what lies before it, and a
window orders one bucket at a time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiflow.operators.folds import seeded_hash
from lexiflow.operators.ordering import positions
from lexiflow.session import materialize

BUCKET_ROWS = 250_000
MOST_BITS = 16


def count_earlier(df: DataFrame, key: str, seed: int, kinds: Mapping[str, Column], bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add a column for each of `kinds`: how many rows for which it holds come earlier in the random order.

    Keys must be unique. `df` is read twice, so it should be a stored table.
    """
    bits = min(MOST_BITS, max(0, (df.count() // bucket_rows).bit_length()))
    hashed = df.withColumn("_hash", seeded_hash(key, seed))
    bucket = F.shiftright("_hash", 64 - bits) if bits else F.lit(0).cast("long")
    hashed = hashed.withColumn("_bucket", bucket).withColumns({f"_{name}": holds.cast("long") for name, holds in kinds.items()})
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)  # over 65,536 rows at most
    totals = hashed.groupBy("_bucket").agg(*(F.sum(f"_{name}").alias(name) for name in kinds))
    offsets = totals.select("_bucket", *(F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_before_{name}") for name in kinds))
    inside = Window.partitionBy("_bucket").orderBy("_hash", key).rowsBetween(Window.unboundedPreceding, -1)
    counted = hashed.join(F.broadcast(offsets), "_bucket").withColumns(
        {name: F.col(f"_before_{name}") + F.coalesce(F.sum(f"_{name}").over(inside), F.lit(0)) for name in kinds})
    return counted.select(*df.columns, *kinds)


def shuffle_rows(df: DataFrame, key: str, seed: int = 42, out: str = "id", bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Number the rows from 1 in a random order."""
    return count_earlier(df, key, seed, {out: F.lit(True)}, bucket_rows).withColumn(out, F.col(out) + 1)


def write_in_order(df: DataFrame, path: str, order: str = "id", files: int | None = None) -> None:
    """Store a table so that each file holds a range of `order`, sorted; readers of a range skip the other files."""
    parts = df.repartitionByRange(files, order) if files else df.repartitionByRange(order)
    parts.sortWithinPartitions(order).write.parquet(path)


def sample_rows(spark: SparkSession, path: str, n: int, order: str = "id") -> DataFrame:
    """A random sample of `n` rows of a shuffled table that `write_in_order` stored: its first ones."""
    return spark.read.parquet(path).filter(F.col(order) <= n)


def training_batches(df: DataFrame, key: str, fold: str, folds: Sequence[int], seed: int = 42, train_size: int = 32,
                     valid_size: int = 16, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """fold, part, batch, pos, key: the batches of each fold's training set (all other folds) and validation set.

    Training sets share one random order: a row's place in the set that leaves out fold f is the number of rows before
    it less those of f. Validation sets are in the order of the key. Batches and places count from 0, and only the last
    batch of a set may be smaller.
    """
    rows = positions(materialize(df.select(key, fold)), [fold], [F.col(key).cast("double")], [key], out="_valid")
    kinds = {"_all": F.lit(True)} | {f"_fold_{f}": F.col(fold) == f for f in folds}
    rows = count_earlier(materialize(rows), key, seed, kinds, bucket_rows)
    sets = F.array(*(F.struct(F.lit(f).alias("fold"), (F.col(fold) == f).alias("_held_out"), F.when(F.col(fold) == f, F.col("_valid")).otherwise(
        F.col("_all") - F.col(f"_fold_{f}")).alias("_place")) for f in folds))
    size = F.when(F.col("_held_out"), valid_size).otherwise(train_size)
    return rows.select(F.col(key), F.inline(sets)).select(
        "fold", F.when(F.col("_held_out"), "valid").otherwise("train").alias("part"), F.floor(F.col("_place") / size).alias("batch"),
        (F.col("_place") % size).cast("int").alias("pos"), key)
