"""Out-of-fold scoring jobs of the review sentiment models, and saving and reloading a fitted model.

Every job starts from the clean labelled reviews with their stratified folds, fits everything inside each
fold, writes its out-of-fold score table, and returns it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.functions.text import tokenize_punct, tokens_or_empty
from lexiflow.operators import classifiers as C
from lexiflow.operators.backtest import naive_bayes_backtest
from lexiflow.operators.metrics import roc_auc
from lexiflow.operators.normalize import collect_rules, lemmatize, stem_text
from lexiflow.plans.feature_jobs import folded_reviews
from lexiflow.session import materialize, scratch_path
from lexiflow.sources.tables import clean_labelled_reviews, read_table, unique_reviews

SCORE_COLUMNS = ["review_id", "kfold", "label", "pred"]


def folded_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Clean labelled reviews with folds and punctuation-aware tokens (NULL text scores as empty)."""
    return folded_reviews(spark, root).withColumn("tokens", tokens_or_empty(tokenize_punct("review")))


def write_scores(spark: SparkSession, scores: DataFrame, model: str, out_dir: str | None = None) -> DataFrame:
    """Write one model's out-of-fold score table and return it as read back."""
    path = out_dir or scratch_path(spark, f"oof-{model}")
    scores.select(*SCORE_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def oof_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    """Multinomial naive Bayes on uncapped term counts, per fold."""
    return write_scores(spark, C.naive_bayes_oof(folded_tokens(spark, root), "tokens"), "naive_bayes")


def oof_logistic_counts(spark: SparkSession, root: str) -> DataFrame:
    """Logistic regression on counts of each fold's 750 most frequent terms."""
    return write_scores(spark, C.logistic_oof(folded_tokens(spark, root), "tokens", 750, tfidf=False), "lr_cnt")


def oof_logistic_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """Logistic regression on TF-IDF of each fold's 750 most frequent terms."""
    return write_scores(spark, C.logistic_oof(folded_tokens(spark, root), "tokens", 750, tfidf=True), "lr_tfidf")


def oof_logistic_lemma_ngrams(spark: SparkSession, root: str) -> DataFrame:
    """Logistic regression on unigram and bigram TF-IDF (750 terms) of noun-lemmatised reviews."""
    lemmas = lemmatize(folded_reviews(spark, root), "review_id", "review", read_table(spark, root, "lemma_lexicon"), "lemmatized", ["kfold", "label"])
    return _ngram_scores(spark, lemmas, "lemmatized", "lr_lemma")


def oof_logistic_stem_ngrams(spark: SparkSession, root: str) -> DataFrame:
    """Logistic regression on unigram and bigram TF-IDF (750 terms) of suffix-stemmed reviews."""
    rules = collect_rules(read_table(spark, root, "suffix_rules"))
    stemmed = folded_reviews(spark, root).withColumn("stemmed", stem_text(F.col("review"), rules))
    return _ngram_scores(spark, stemmed, "stemmed", "lr_stem")


def oof_logistic_ngrams(spark: SparkSession, root: str) -> DataFrame:
    """Logistic regression on unigram and bigram TF-IDF (750 terms) of reviews as written."""
    return _ngram_scores(spark, folded_reviews(spark, root), "review", "lr_ngrams")


def _ngram_scores(spark: SparkSession, docs: DataFrame, text: str, model: str) -> DataFrame:
    docs = docs.withColumn("tokens", tokens_or_empty(tokenize_punct(text)))
    return write_scores(spark, C.logistic_oof(docs, "tokens", 750, tfidf=True, pairs=True), model)


def cleaned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Folded reviews with ASCII punctuation stripped, tokenized, English stop words removed."""
    from lexiflow.functions.text import english_stop_words, remove_stop_words, strip_punctuation

    folded = folded_reviews(spark, root)
    toks = tokens_or_empty(tokenize_punct(strip_punctuation("review")))
    return folded.withColumn("tokens", remove_stop_words(toks, english_stop_words()))


def oof_forest_lsa(spark: SparkSession, root: str, k: int = 150, trees: int = 200, max_depth: int = 12,
                   seed: int = 42) -> DataFrame:
    """Random forest (200 trees, square-root feature subsets) on 150 LSA components of 5,000-term TF-IDF of
    cleaned reviews, per fold."""
    from pyspark.ml.classification import RandomForestClassifier

    def make():
        return RandomForestClassifier(numTrees=trees, featureSubsetStrategy="sqrt", maxDepth=max_depth, seed=seed)

    rows = materialize(C.fold_components(cleaned_tokens(spark, root), "tokens", 5000, k))
    return write_scores(spark, C.classify_components(rows, make), "rf_lsa")


def oof_mlp_lsa(spark: SparkSession, root: str, k: int = 200, seed: int = 42) -> DataFrame:
    """Multilayer perceptron (hidden layers 128 and 64) on 200 standardised LSA components of 5,000-term
    TF-IDF of cleaned reviews, per fold."""
    rows = materialize(C.fold_components(cleaned_tokens(spark, root), "tokens", 5000, k))
    return write_scores(spark, C.perceptron_on_components(rows, (128, 64), seed), "mlp_lsa")


def model_save_reload(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fit naive Bayes on all clean labelled reviews, save it with its vocabulary and label tables, reload it
    in a new session and score every unique review with both: review_id, pred_saved, pred_loaded."""
    path = out_dir or scratch_path(spark, "naive-bayes-model")
    docs = clean_labelled_reviews(read_table(spark, root, "reviews")).select("label", tokens_or_empty(tokenize_punct("review")).alias("tokens"))
    model = C.NaiveBayesTables.fit(docs, "tokens")
    reviews = unique_reviews(read_table(spark, root, "reviews")).select(
        "review_id", tokens_or_empty(tokenize_punct("review")).alias("tokens"))
    saved = model.score(reviews, "review_id", "tokens", "pred_saved")
    saved.write.mode("overwrite").parquet(f"{path}/scores_before_save")
    model.save(path)
    other = spark.newSession()
    loaded = C.NaiveBayesTables.load(other, path)
    reviews2 = unique_reviews(read_table(other, root, "reviews")).select(
        "review_id", tokens_or_empty(tokenize_punct("review")).alias("tokens"))
    loaded.score(reviews2, "review_id", "tokens", "pred_loaded").write.mode("overwrite").parquet(f"{path}/scores_after_load")
    before = spark.read.parquet(f"{path}/scores_before_save")
    after = spark.read.parquet(f"{path}/scores_after_load")
    return before.join(after, "review_id", "full").select("review_id", "pred_saved", "pred_loaded")


def pooled_auc(scores: DataFrame) -> float | None:
    """AUC of the pooled out-of-fold scores."""
    from lexiflow.operators.metrics import roc_auc

    return roc_auc(scores, "label", "pred").first()["auc"]


def retraining_backtest(spark: SparkSession, root: str) -> DataFrame:
    """quarter, n_train, n, accuracy, auc of a naive Bayes model refitted every quarter on the reviews received before.

    Quarters follow the time of ingestion. Measures are NULL while the earlier reviews lack a label; reviews without a
    time of ingestion belong to no quarter and are left out.
    """
    received = F.trunc(F.col("ingested_at").cast("date"), "quarter")
    reviews = clean_labelled_reviews(read_table(spark, root, "reviews")).select(
        "review_id", "label", received.alias("quarter"), tokenize_punct("review").alias("tokens")).filter("quarter is not null")
    scores = materialize(naive_bayes_backtest(reviews, "review_id", "quarter", "label", "tokens"))
    hit = ((F.col("score") > 0).cast("int") == F.col("label")).cast("double")
    return scores.groupBy("quarter").agg(F.first("n_train").alias("n_train"), F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy")).join(
        roc_auc(scores, "label", "score", ["quarter"]), "quarter", "left")
