"""Reading the input tables and reducing raw reviews to one clean row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.functions.text import sentiment_label


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table `name` stored under the folder `root`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def unique_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id; rows sharing an id are re-delivered copies, so any one of them stands for all."""
    return reviews.dropDuplicates(["review_id"])


def labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Unique reviews with `label` (1 positive, 0 negative, NULL for anything else)."""
    return unique_reviews(reviews).withColumn("label", sentiment_label("sentiment"))


def clean_labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Unique reviews whose sentiment is a valid label: review_id, review, label (plus the other raw columns)."""
    return labelled_reviews(reviews).filter(F.col("label").isNotNull())


def invalid_label_reviews(reviews: DataFrame) -> DataFrame:
    """Unique reviews whose sentiment is not a valid label; the quarantine side of `clean_labelled_reviews`."""
    return labelled_reviews(reviews).filter(F.col("label").isNull())


def unique_scores(fold_scores: DataFrame) -> DataFrame:
    """Out-of-fold score rows with repeats counted once; rows equal in (review_id, model) are copies."""
    return fold_scores.dropDuplicates(["review_id", "model"])
