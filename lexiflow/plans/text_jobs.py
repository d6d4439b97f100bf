"""Per-review text jobs: cleaning, tokenizing, filtering, n-grams, stemming, lemmatising and label encoding.

All of them first reduce the raw review dump to one row per review_id and keep NULL text as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.functions import text as T
from lexiflow.operators.normalize import collect_rules, lemmatize, stem_text
from lexiflow.sources.tables import read_table, unique_reviews

MAX_STOP_WORDS = 100_000


def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return unique_reviews(read_table(spark, root, "reviews")).select("review_id", "review", "sentiment")


def normalize_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Each white-space run collapsed to one space, ends trimmed."""
    return _reviews(spark, root).select("review_id", T.normalize_whitespace("review").alias("out"))


def strip_punctuation(spark: SparkSession, root: str) -> DataFrame:
    """ASCII punctuation replaced by spaces, white space normalised, case kept."""
    return _reviews(spark, root).select("review_id", T.strip_punctuation("review").alias("out"))


def tokenize_words(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased words of two or more letters, digits or underscores."""
    return _reviews(spark, root).select("review_id", T.tokenize_words("review").alias("tokens"))


def tokenize_punct(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased word runs with each other non-space character as its own token."""
    return _reviews(spark, root).select("review_id", T.tokenize_punct("review").alias("tokens"))


def tokenize_filtered(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased pieces split at white space and ASCII punctuation other than the apostrophe."""
    return _reviews(spark, root).select("review_id", T.tokenize_filtered("review").alias("tokens"))


def stop_word_table(spark: SparkSession) -> DataFrame:
    """The built-in English stop-word list as a one-column table `word`."""
    return spark.createDataFrame([(w,) for w in T.english_stop_words()], "word string")


def remove_stop_words_with(df: DataFrame, tokens: str, stop_words: DataFrame, out: str = "tokens") -> DataFrame:
    """Drop stop words given as a table (`word` column; a small list, collected once) from a token column."""
    rows = stop_words.select("word").limit(MAX_STOP_WORDS + 1).collect()
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError("stop-word table is too large to inline")
    words = [r[0].lower() for r in rows if r[0] is not None]
    return df.withColumn(out, T.remove_stop_words(tokens, words))


def remove_stop_words(spark: SparkSession, root: str) -> DataFrame:
    """Punctuation-aware tokens without English stop words, order and repeats kept."""
    toks = _reviews(spark, root).select("review_id", T.tokenize_punct("review").alias("_t"))
    return remove_stop_words_with(toks, "_t", stop_word_table(spark)).select("review_id", "tokens")


def keep_alphabetic(spark: SparkSession, root: str) -> DataFrame:
    """Punctuation-aware tokens made only of letters."""
    return _reviews(spark, root).select("review_id", T.keep_alphabetic(T.tokenize_punct("review")).alias("tokens"))


def word_ngrams(spark: SparkSession, root: str) -> DataFrame:
    """Word tokens followed by their adjacent pairs joined by a space."""
    words = _reviews(spark, root).select("review_id", T.tokenize_words("review").alias("_w"))
    return words.select("review_id", T.with_bigrams("_w").alias("ngrams"))


def stem_reviews(spark: SparkSession, root: str) -> DataFrame:
    """White-space tokens lower-cased and stemmed by the ordered suffix rules, rejoined by spaces."""
    rules = collect_rules(read_table(spark, root, "suffix_rules"))
    return _reviews(spark, root).select("review_id", stem_text(F.col("review"), rules).alias("out"))


def lemmatize_reviews(spark: SparkSession, root: str) -> DataFrame:
    """White-space tokens replaced by their noun lemma where the lexicon has one, rejoined by spaces."""
    return lemmatize(_reviews(spark, root), "review_id", "review", read_table(spark, root, "lemma_lexicon"))


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Raw sentiment and its label: 1 positive, 0 negative, NULL otherwise."""
    return _reviews(spark, root).select("review_id", "sentiment", T.sentiment_label("sentiment").alias("label"))
