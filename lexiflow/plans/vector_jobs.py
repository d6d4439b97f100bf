"""Word-vector jobs: parsing vector files, the embedding matrix, padded id sequences, sentence vectors,
pooled vectors, and the two out-of-fold classifiers built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.functions.text import (english_stop_words, keep_alphabetic, remove_stop_words, tokenize_filtered,
                                     tokenize_punct, tokens_or_empty)
from lexiflow.operators import classifiers as C
from lexiflow.operators import embeddings as E
from lexiflow.operators import word_vectors
from lexiflow.operators.sizing import broadcast_if_small
from lexiflow.plans.feature_jobs import folded_reviews
from lexiflow.plans.model_jobs import write_scores
from lexiflow.session import materialize, scratch_path, stored
from lexiflow.sources.tables import clean_labelled_reviews, read_table, unique_reviews
from lexiflow.sources.vectors import parse_vector_lines, skipped_line_counts

CRAWL_FILE = "crawl-32d.vec"
DIM = 32
SEQUENCE_LENGTH = 128
TOKEN_BYTES, LONE_TOKEN_BYTES = 96, 64 * 1024 * 1024


def read_word_vectors(spark: SparkSession, root: str) -> DataFrame:
    """file, token, vector for every valid line of each vector file (the last line of a token wins)."""
    return parse_vector_lines(read_table(spark, root, "vector_lines")).select("file", "token", "vector")


def word_vector_report(spark: SparkSession, root: str) -> DataFrame:
    """Per vector file: whether it had a header and how many lines were skipped."""
    return skipped_line_counts(read_table(spark, root, "vector_lines"))


def embedding_coverage(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """file, words, words_covered, occurrences, occurrences_covered: how much of the reviews each vector file knows.

    The words that a file lacks are stored with their counts (file, token, n).
    """
    lines = read_table(spark, root, "vector_lines")
    files = [row.file for row in lines.select("file").distinct().orderBy("file").collect()]  # a few files
    occurrences = filtered_reviews(spark, root).select(F.explode("tokens").alias("token"))
    words = occurrences.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    known_by = parse_vector_lines(lines).groupBy("token").agg(F.collect_set("file").alias("files"))
    per_file = F.array(*(F.struct(F.lit(f).alias("file"), F.coalesce(F.array_contains("files", f), F.lit(False)).alias("covered")) for f in files))
    rows = materialize(words.join(known_by, "token", "left").select("token", "n", F.inline(per_file)))
    rows.filter(~F.col("covered")).select("file", "token", "n").write.parquet(out_dir or scratch_path(spark, "uncovered-words"))
    found = rows.groupBy("file").agg(
        F.count(F.lit(1)).alias("words"), F.sum(F.col("covered").cast("long")).alias("words_covered"), F.sum("n").alias("occurrences"),
        F.sum(F.when(F.col("covered"), F.col("n")).otherwise(0)).alias("occurrences_covered"))
    return spark.createDataFrame([(f,) for f in files], "file string").join(found, "file", "left").na.fill(0)


def train_word_vectors(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """token, n, vector: 32-dimensional vectors of all review words that occur five times, learned from the reviews.

    They are also stored as text, a word and its numbers a line, as ready-made vector files are.
    """
    out_dir = out_dir or scratch_path(spark, "review-vectors")
    learned = word_vectors.train_word_vectors(filtered_reviews(spark, root), "tokens", DIM)
    learned.write.parquet(f"{out_dir}/table")
    learned = spark.read.parquet(f"{out_dir}/table")
    numbers = F.transform("vector", lambda x: x.cast("string"))
    learned.select(F.concat_ws(" ", "token", numbers).alias("line")).write.text(f"{out_dir}/text")
    return learned


def crawl_vectors(spark: SparkSession, root: str) -> DataFrame:
    """token, vector of the crawl file, parsed once and checkpointed: jobs size-check it, then join it."""
    return materialize(read_word_vectors(spark, root).filter(F.col("file") == CRAWL_FILE).select("token", "vector"))


def filtered_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Unique reviews with their filtered tokens (split at white space and punctuation except the apostrophe)."""
    reviews = unique_reviews(read_table(spark, root, "reviews"))
    return reviews.select("review_id", tokens_or_empty(tokenize_filtered("review")).alias("tokens"))


def review_word_index(spark: SparkSession, root: str) -> DataFrame:
    return E.word_index(filtered_reviews(spark, root), "review_id", "tokens")


def embedding_matrix_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """token_id, token, vector: the review word index aligned with the parsed vectors; row 0 and unmatched
    words are zeros. The word index and the matrix are written as tables."""
    out_dir = out_dir or scratch_path(spark, "embedding")
    index = review_word_index(spark, root)
    index.write.mode("overwrite").parquet(f"{out_dir}/word_index")
    index = spark.read.parquet(f"{out_dir}/word_index")
    E.embedding_matrix(index, crawl_vectors(spark, root), DIM).write.mode("overwrite").parquet(f"{out_dir}/matrix")
    return spark.read.parquet(f"{out_dir}/matrix").select("token_id", "token", "vector")


def padded_sequences(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    docs = filtered_reviews(spark, root).cache()
    index = materialize(E.word_index(docs, "review_id", "tokens"))
    # Every token has an id, so only the tokens that stay need one.
    last = docs.select("review_id", F.size("tokens").cast("int").alias("n_tokens"),
                       E.last_items(F.col("tokens"), SEQUENCE_LENGTH).alias("tokens"))
    out = E.encode_with_index(last, "review_id", "tokens", index).select(
        "review_id", "n_tokens", E.left_pad_last(F.col("all_ids"), SEQUENCE_LENGTH).alias("ids"))
    return out, index


def padded_review_sequences(spark: SparkSession, root: str) -> DataFrame:
    """review_id, n_tokens, ids: the last 128 word ids, left-padded with zeros."""
    return padded_sequences(spark, root)[0]


def pooled_review_vectors(spark: SparkSession, root: str) -> DataFrame:
    """review_id, pooled: masked mean and max of the word vectors over the padded sequence."""
    seqs, index = padded_sequences(spark, root)
    matrix = E.embedding_matrix(index, crawl_vectors(spark, root), DIM)
    return E.pooled_mean_max(seqs, "review_id", "ids", matrix, DIM).select("review_id", "pooled")


def sentence_tokens(df: DataFrame, text: str = "review") -> DataFrame:
    """Punctuation-aware tokens that are alphabetic and not English stop words."""
    toks = tokens_or_empty(tokenize_punct(text))
    return df.withColumn("kept", remove_stop_words(keep_alphabetic(toks), english_stop_words()))


def sentence_vectors(spark: SparkSession, root: str) -> DataFrame:
    """review_id, vec: the L2-normalised sum of the word vectors of each labelled review's kept tokens."""
    reviews = sentence_tokens(clean_labelled_reviews(read_table(spark, root, "reviews")).select("review_id", "review"))
    return E.sentence_vectors(reviews, "review_id", "kept", crawl_vectors(spark, root), DIM).select("review_id", "vec")


def oof_sentence_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold logistic regression on the summed sentence vectors."""
    docs = sentence_tokens(folded_reviews(spark, root))
    feats = E.sentence_vectors(docs, "review_id", "kept", crawl_vectors(spark, root), DIM)
    return write_scores(spark, C.dense_logistic_oof(feats, "vec"), "sentence_vectors")


def oof_pooled_embedding_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold logistic regression on masked mean and max pooling of frozen vectors over the last 128
    tokens known to the word index of the training folds."""
    folded = folded_reviews(spark, root).withColumn("tokens", tokens_or_empty(tokenize_filtered("review")))
    feats = fold_pooled_vectors(folded.select("review_id", "kfold", "label", "tokens"), crawl_vectors(spark, root))
    scores = C.dense_logistic_oof(feats, "pooled", standardize=True, held_out_vector="held_out_pooled")
    return write_scores(spark, scores, "pooled_embedding")


def fold_pooled_vectors(docs: DataFrame, vectors: DataFrame, dim: int = DIM, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add `pooled` and `held_out_pooled` to docs (review_id, kfold, tokens): a row's features while its fold is
    trained on, and while it is held out.

    A word index holds the tokens of its training folds. It knows every token of a training row, so one set of
    features serves all fits; a held-out row keeps only the tokens that other folds have too.
    """
    docs = stored(docs, "tokens")
    words = docs.select("review_id", "kfold", F.explode("tokens").alias("token"))
    # Few words are in one fold only, so they are looked for, and not the words that stay.
    lone = materialize(words.groupBy("token").agg(F.min("kfold").alias("_low"), F.max("kfold").alias("_high")).filter("_low = _high").select("token"))
    gone = words.join(broadcast_if_small(lone, TOKEN_BYTES, LONE_TOKEN_BYTES), "token", "left_semi").groupBy("review_id").agg(F.collect_set("token").alias("_gone"))
    known = F.when(F.col("_gone").isNull(), F.col("tokens")).otherwise(F.filter("tokens", lambda t: ~F.array_contains("_gone", t)))
    out = docs.join(gone, "review_id", "left").withColumns({
        "_trained": E.last_items(F.col("tokens"), length), "_held_out": E.last_items(known, length)})
    for items, name in (("_trained", "pooled"), ("_held_out", "held_out_pooled")):
        out = E.pool_items(out, "review_id", items, vectors.select("token", "vector"), dim, name, others=True)
    return out.drop("_gone", "_trained", "_held_out")
