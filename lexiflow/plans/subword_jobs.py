"""Subword-encoder jobs on reviews and emotion posts: encoder inputs, decoding, encoder features, the emotion
split summary and classifier, and an out-of-fold linear head on encoder features."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.functions.text import sentiment_label, tokenize_punct, tokens_or_empty, trim_white_space
from lexiflow.operators import classifiers as C
from lexiflow.operators import subword as SW
from lexiflow.plans.feature_jobs import folded_reviews
from lexiflow.plans.model_jobs import write_scores
from lexiflow.plans.vector_jobs import DIM, crawl_vectors
from lexiflow.sources.tables import read_table, unique_reviews

MAX_LEN = 512
EMOTION_LABELS = 6


def subword_encoder_inputs(spark: SparkSession, root: str) -> DataFrame:
    """review_id, label, input_ids, attention_mask, token_type_ids of length 512."""
    reviews = unique_reviews(read_table(spark, root, "reviews")).withColumn("label", sentiment_label("sentiment"))
    return SW.encoder_inputs(reviews, "review_id", "review", read_table(spark, root, "wordpieces"), MAX_LEN, ["label"])


def subword_decode(spark: SparkSession, root: str) -> DataFrame:
    """review_id, text: encoder inputs turned back into text."""
    inputs = subword_encoder_inputs(spark, root)
    return SW.decode(inputs, "review_id", "input_ids", read_table(spark, root, "wordpieces"))


def _pretrained_features(spark: SparkSession, root: str, docs: DataFrame, key: str, text: str) -> DataFrame:
    """key, hidden: pretrained vectors of the word-vector file pooled over the subwords of whole texts."""
    return SW.pooled_piece_vectors(docs, key, text, read_table(spark, root, "wordpieces"), crawl_vectors(spark, root), DIM)


def oof_encoder_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold logistic regression on pretrained vectors of the subword-encoded reviews."""
    folded = folded_reviews(spark, root)
    docs = folded.join(_pretrained_features(spark, root, folded, "review_id", "review"), "review_id")
    return write_scores(spark, C.dense_logistic_oof(docs, "hidden", standardize=True), "encoder")


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "emotion_posts")


def valid_posts(posts: DataFrame) -> DataFrame:
    return posts.filter(F.col("label").between(0, EMOTION_LABELS - 1) & F.col("text").isNotNull())


def emotion_splits_load(spark: SparkSession, root: str) -> DataFrame:
    """split, label, n, n_distinct_text, n_empty over the valid posts of each named split."""
    posts = valid_posts(_posts(spark, root))
    return posts.groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("text").alias("n_distinct_text"),
        F.sum((trim_white_space("text") == "").cast("long")).alias("n_empty"))


def emotion_shared_texts(spark: SparkSession, root: str) -> DataFrame:
    """Texts that occur in more than one split, with the splits they occur in."""
    posts = valid_posts(_posts(spark, root))
    shared = posts.groupBy("text").agg(F.array_sort(F.collect_set("split")).alias("splits"))
    return shared.filter(F.size("splits") > 1)


def emotion_encoder_features(spark: SparkSession, root: str) -> DataFrame:
    """post_id, split, label, hidden: pretrained vectors pooled over the subwords of each whole post."""
    posts = _posts(spark, root)
    return posts.select("post_id", "split", "label").join(_pretrained_features(spark, root, posts, "post_id", "text"), "post_id")


def emotion_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Six-class emotion model fitted on the train split (TF-IDF of tokens, multinomial logistic regression),
    scoring validation and test posts: post_id, split, label, predicted, score."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import IDF, CountVectorizer
    from pyspark.ml.functions import vector_to_array

    posts = _posts(spark, root).withColumn("tokens", tokens_or_empty(tokenize_punct("text")))
    train = valid_posts(posts).filter(F.col("split") == "train").withColumn("_y", F.col("label").cast("double"))
    stages = [CountVectorizer(inputCol="tokens", outputCol="tf", vocabSize=2**31 - 1),  # every term
              IDF(inputCol="tf", outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="_y", family="multinomial", maxIter=100,
                                 regParam=0.01)]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(posts.filter(F.col("split").isin("validation", "test")))
    probs = vector_to_array("probability")
    return scored.select("post_id", "split", "label",
                         (F.array_position(probs, F.array_max(probs)) - 1).cast("long").alias("predicted"),
                         F.array_max(probs).alias("score"))


def emotion_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """split, n, accuracy, majority_share of the emotion classifier on the validation and test splits."""
    from lexiflow.operators.metrics import held_out_accuracy

    return held_out_accuracy(emotion_classifier(spark, root), "label", "predicted", ["split"])
