"""Random order and training batches of the clean labelled reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiflow.operators import shuffle
from lexiflow.plans.feature_jobs import folded_reviews
from lexiflow.session import materialize, scratch_path
from lexiflow.sources.tables import clean_labelled_reviews, read_table

FOLDS = 5


def shuffled_review_ids(spark: SparkSession, root: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """review_id, label, id: reviews numbered from 1 in a random order, stored in that order.

    Any first n rows are a random sample; the first five are shown.
    """
    path = out_dir or scratch_path(spark, "shuffled-reviews")
    reviews = materialize(clean_labelled_reviews(read_table(spark, root, "reviews")).select("review_id", "label"))
    shuffle.write_in_order(shuffle.shuffle_rows(reviews, "review_id", seed), path)
    shuffle.sample_rows(spark, path, 5).show()
    return spark.read.parquet(path)


def training_batches(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """fold, part, batch, pos, review_id: batches of 32 for training and of 16 for validation, for each of five folds."""
    return shuffle.training_batches(folded_reviews(spark, root), "review_id", "kfold", range(FOLDS), seed)
