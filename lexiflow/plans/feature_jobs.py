"""Review vocabulary and feature jobs: term vocabulary, count and TF-IDF rows, LSA components, per-movie top
terms, approximate vocabulary sizes and length quantiles, fold assignment and the CSV hand-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.functions.text import sentiment_label, tokenize_punct, tokens_or_empty, trim_white_space
from lexiflow.operators import features as FT
from lexiflow.operators.folds import assign_folds
from lexiflow.operators.lsa import fit_lsa, project
from lexiflow.operators.sizing import broadcast_if_small
from lexiflow.session import materialize, scratch_path
from lexiflow.sources import files
from lexiflow.sources.tables import clean_labelled_reviews, invalid_label_reviews, read_table, unique_reviews

VOCABULARY_SIZE = 750
TOGETHER = 10_000
MOVIE_ROW_BYTES = 64


def labelled_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Clean labelled reviews with their punctuation-aware tokens (NULL text has none)."""
    reviews = clean_labelled_reviews(read_table(spark, root, "reviews"))
    return reviews.select("review_id", "movie_id", "review", "label",
                          tokens_or_empty(tokenize_punct("review")).alias("tokens"))


def review_vocabulary(tokens: DataFrame, max_features: int | None = VOCABULARY_SIZE) -> DataFrame:
    """term, n, term_id: the most frequent tokens, numbered alphabetically."""
    occ = FT.explode_tokens(tokens, ["review_id"], "tokens")
    return FT.top_terms(FT.term_totals(occ), max_features)


def term_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The 750 most frequent terms of clean labelled reviews, numbered alphabetically from 0."""
    return review_vocabulary(labelled_tokens(spark, root)).select("term", "n", "term_id")


def _counts(spark: SparkSession, root: str) -> tuple[DataFrame, list[str], DataFrame]:
    tokens = labelled_tokens(spark, root).select("review_id", "tokens").cache()
    vocabulary = FT.collect_vocabulary(review_vocabulary(tokens)) or [""]  # MLlib takes no empty vocabulary
    return tokens, vocabulary, FT.count_rows(tokens, "review_id", vocabulary)


def count_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary term counts per clean labelled review, as (review_id, term_id, n) rows."""
    counts = FT.vector_rows(_counts(spark, root)[2], "review_id", "features_counts", "n")
    return counts.withColumn("n", F.col("n").cast("long"))


def tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed-IDF weighted, L2-normalised term weights per clean labelled review."""
    tokens, vocabulary, counts = _counts(spark, root)
    return FT.tfidf_rows(counts, "review_id", vocabulary, tokens.count())


def tfidf_vectors(tokens: DataFrame, vocab: DataFrame, n_docs: int, tokens_col: str = "tokens") -> DataFrame:
    """review_id and MLlib TF-IDF vectors (`features`) of token rows over a fitted vocabulary, with document
    frequencies measured on `tokens` itself.

    Terms are counted once and the counts kept; they serve the document frequencies and every pass over the vectors.
    """
    vocabulary = FT.collect_vocabulary(vocab)
    counts = FT.count_rows(tokens, "review_id", vocabulary, tokens_col).cache()
    return FT.weigh_counts(counts, vocabulary, n_docs).select("review_id", "features")


def lsa_components(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """Each clean labelled review projected on the top-k uncentred singular directions of its TF-IDF."""
    tokens = labelled_tokens(spark, root).select("review_id", "tokens").cache()
    vectors = tfidf_vectors(tokens, review_vocabulary(tokens), tokens.count())
    basis = fit_lsa(vectors, k)
    return project(vectors, basis).select("review_id", "lsa")


def hot_movie_term_report(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Per movie, its k most frequent vocabulary terms with counts and rank.

    Counting is keyed by (movie, term) with map-side partial aggregation, so a movie holding a large share of
    the reviews is spread over its terms; each movie's ranking window sees at most the vocabulary size.
    """
    vocab = review_vocabulary(labelled_tokens(spark, root)).select("term")
    reviews = unique_reviews(read_table(spark, root, "reviews"))
    occ = FT.explode_tokens(reviews, ["movie_id"], tokens_or_empty(tokenize_punct("review")))
    counts = occ.join(F.broadcast(vocab), "term").groupBy("movie_id", "term").agg(F.count(F.lit(1)).alias("n"))
    return FT.top_terms_per_group(counts, "movie_id", k).select("movie_id", "term", "n", "rank")


def reviews_by_movie(reviews: DataFrame, n_reviews: DataFrame, most: int = TOGETHER) -> DataFrame:
    """movie_id, review with a movie's reviews in one place, or in several of about `most` where it has more.

    A sketch is far larger than a review, so a movie should have few of them to merge.
    """
    part = F.pmod(F.xxhash64("review_id"), F.ceil(F.col("n_reviews") / most)).alias("part")
    return reviews.join(broadcast_if_small(n_reviews, MOVIE_ROW_BYTES), "movie_id").select("movie_id", "review", part).repartition("movie_id", "part")


def approx_vocabulary_size(spark: SparkSession, root: str, exact_below: int = 200) -> DataFrame:
    """Per movie: exact review count and an estimate of its distinct tokens.

    A HyperLogLog++ sketch (1% standard error) per movie gives the estimate; movies whose estimate is
    below `exact_below` are recounted exactly, so small vocabularies are exact.
    """
    reviews = unique_reviews(read_table(spark, root, "reviews")).select("review_id", "movie_id", "review").cache()
    n_reviews = materialize(reviews.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_reviews")))
    occ = FT.explode_tokens(reviews_by_movie(reviews, n_reviews), ["movie_id"], tokens_or_empty(tokenize_punct("review")))
    approx = materialize(occ.groupBy("movie_id").agg(F.approx_count_distinct("term", 0.01).alias("_est")))
    small = approx.filter(F.col("_est") < exact_below).select("movie_id")
    exact = (occ.join(small, "movie_id", "left_semi").distinct().groupBy("movie_id")
             .agg(F.count(F.lit(1)).alias("_exact")))
    out = n_reviews.join(approx, "movie_id", "left").join(exact, "movie_id", "left")
    est = F.coalesce(F.col("_exact"), F.col("_est"), F.lit(0)).cast("long")
    return out.select("movie_id", "n_reviews", est.alias("approx_distinct_tokens"))


def approx_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """The 0.5, 0.9 and 0.99 quantiles of review token counts per label text (NULL kept as a group)."""
    qs = [0.5, 0.9, 0.99]
    reviews = unique_reviews(read_table(spark, root, "reviews"))
    rows = reviews.select(F.lower(trim_white_space("sentiment")).alias("label"),
                          F.size(tokens_or_empty(tokenize_punct("review"))).cast("long").alias("len"))
    agg = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"),
                                    F.percentile_approx("len", qs, 10_000).alias("_v"))
    zipped = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return agg.select("label", "n", F.inline(zipped)).select(
        "label", F.col("q").cast("double"), "n", F.col("value").cast("long"))


def folded_reviews(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Clean labelled reviews with a stratified fold id: review_id, review, label, kfold."""
    clean = clean_labelled_reviews(read_table(spark, root, "reviews")).select("review_id", "review", "label")
    return assign_folds(clean, "review_id", "label", k, seed)


def review_fold_assignment(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate labels, drop repeats, assign stratified folds, write the folded table and the quarantine of
    invalid labels, and return the folded table as written."""
    out_dir = out_dir or scratch_path(spark, "folded-reviews")
    reviews = read_table(spark, root, "reviews")
    invalid_label_reviews(reviews).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    folded_reviews(spark, root).write.mode("overwrite").parquet(f"{out_dir}/folded")
    return spark.read.parquet(f"{out_dir}/folded").select("review_id", "review", "label", "kfold")


def csv_review_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write unique reviews (review_id, review, label) as quoted CSV with a header and read them back."""
    out_dir = out_dir or scratch_path(spark, "reviews-csv")
    reviews = unique_reviews(read_table(spark, root, "reviews")).select(
        "review_id", "review", sentiment_label("sentiment").alias("label"))
    files.write_csv(reviews, out_dir)
    return files.read_csv(spark, out_dir, "review_id bigint, review string, label int")
