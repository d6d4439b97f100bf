"""Name-category jobs over per-category name files (`name_lines`): reading and folding names, next-character
examples, the context-count character model, greedy generation, a random hold-out, a first-letter
baseline log loss and a character n-gram classifier."""

from __future__ import annotations

import string

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiflow.functions.alphabet import CLASSIFIER_ALPHABET, GENERATOR_ALPHABET, decode_chars, fold_to_alphabet
from lexiflow.functions.text import trim_white_space
from lexiflow.operators import charmodel
from lexiflow.operators.folds import random_holdout
from lexiflow.operators.metrics import log_sum_exp
from lexiflow.session import materialize, scratch_path
from lexiflow.sources.tables import read_table

HOLDOUT_SIZE = 500


def category_lines(spark: SparkSession, root: str) -> DataFrame:
    """category (file name without .txt), line_no, raw line; lines blank after trimming are dropped."""
    lines = read_table(spark, root, "name_lines")
    kept = lines.filter(trim_white_space("line") != "")
    return kept.select(F.regexp_replace("file_name", r"\.txt$", "").alias("category"), "line_no",
                       F.col("line").alias("raw"))


def category_table(lines: DataFrame) -> DataFrame:
    """category, category_id: 0-based position in code-point order (one row per category file)."""
    cats = lines.select("category").distinct()
    return cats.withColumn("category_id", (F.row_number().over(Window.orderBy("category")) - 1).cast("int"))


def read_category_names(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """category, line_no, raw, name (folded to the classifier alphabet), category_id.

    The category list is written beside the data so that ids can be read back with any model.
    """
    lines = category_lines(spark, root)
    cats = category_table(lines)
    cats.write.mode("overwrite").parquet(f"{out_dir or scratch_path(spark, 'category-names')}/categories")
    named = lines.withColumn("name", fold_to_alphabet(F.col("raw"), CLASSIFIER_ALPHABET))
    return named.join(F.broadcast(cats), "category").select("category", "line_no", "raw", "name", "category_id")


def generator_names(spark: SparkSession, root: str) -> DataFrame:
    """category, line_no, name folded to the generator alphabet; empty results dropped."""
    lines = category_lines(spark, root)
    named = lines.withColumn("name", fold_to_alphabet(F.col("raw"), GENERATOR_ALPHABET))
    return named.filter(F.col("name") != "").select("category", "line_no", "name")


def next_char_examples(spark: SparkSession, root: str) -> DataFrame:
    """category, line_no, input ids, target ids (shifted, then the end id)."""
    return charmodel.next_char_examples(generator_names(spark, root)).select("category", "line_no", "input", "target")


def decode_character_ids(spark: SparkSession, root: str) -> DataFrame:
    """category, line_no, name, rest: what a character model read and was to answer, as text."""
    examples = next_char_examples(spark, root)
    return examples.select("category", "line_no", decode_chars(F.col("input")).alias("name"), decode_chars(F.col("target")).alias("rest"))


def char_model_counts(spark: SparkSession, root: str) -> DataFrame:
    """category, context (up to two characters), next (character or <EOS>), n."""
    return charmodel.context_counts(generator_names(spark, root))


def name_context_search(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """category, context_length, names, symbols, loss, perplexity, chosen: how far back the name generator should look.

    Each category's model is stored with contexts of up to its chosen length (category, context, next, n); start marks
    before a name are left out of the stored contexts, so that `charmodel.generate` can use it.
    """
    losses, counts = charmodel.context_losses(generator_names(spark, root).select("category", "name").distinct())
    losses = materialize(losses)
    chosen = losses.filter("chosen").select("category", "context_length")  # a row for each category
    model = counts.join(F.broadcast(chosen), "category").filter(F.col("length") <= F.greatest("context_length", F.lit(1)))
    at_start = F.col("context").contains(charmodel.START_MARK)
    kept = model.filter(~at_start & (F.length("context") > 0) | (F.col("context") == charmodel.START_MARK))
    kept.select("category", F.replace("context", F.lit(charmodel.START_MARK), F.lit("")).alias("context"), "next", "n").write.parquet(
        out_dir or scratch_path(spark, "character-models"))
    return losses


def generate_names(spark: SparkSession, root: str, max_len: int = 10) -> DataFrame:
    """Each category's capital-letter seeds completed greedily: category, seed, name."""
    names = generator_names(spark, root)
    counts = charmodel.context_counts(names).cache()
    letters = F.array(*[F.lit(c) for c in string.ascii_uppercase])
    seeds = names.select("category").distinct().select("category", F.explode(letters).alias("seed"))
    return charmodel.generate(seeds, counts, max_len)


def holdout_split(spark: SparkSession, root: str, n: int = HOLDOUT_SIZE, seed: int = 42) -> DataFrame:
    """category, line_no, split: exactly n random lines 'valid', the rest 'train'."""
    lines = read_category_names(spark, root).select("category", "line_no")
    return random_holdout(lines, ["category", "line_no"], n, seed).select("category", "line_no", "split")


def class_log_loss(spark: SparkSession, root: str) -> DataFrame:
    """Per category: n and mean softmax negative log-likelihood of a first-letter baseline, whose logit for
    category c is ln(1 + number of names of c starting with the same character)."""
    names = read_category_names(spark, root).withColumn("first", F.substring("name", 1, 1)).cache()
    cats = [r[0] for r in names.select("category").distinct().orderBy("category").collect()]
    counts = names.groupBy("first").agg(
        *[F.sum((F.col("category") == c).cast("long")).alias(f"_c{i}") for i, c in enumerate(cats)])
    logits = F.array(*[F.log1p(F.col(f"_c{i}").cast("double")) for i in range(len(cats))])
    scored = names.join(counts, "first").withColumn("_logits", logits)
    nll = log_sum_exp(F.col("_logits")) - F.element_at("_logits", F.col("category_id") + 1)
    return scored.groupBy("category").agg(F.count(F.lit(1)).alias("n"), F.avg(nll).alias("mean_nll"))


def name_classifier_stages():
    """Character 1- to 3-grams of the boundary-marked name, counts, multinomial naive Bayes."""
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import CountVectorizer, NGram, SQLTransformer

    return [
        SQLTransformer(statement="SELECT *, filter(split(concat('^', name, '$'), ''), c -> c != '') AS chars "
                                 "FROM __THIS__"),
        NGram(n=2, inputCol="chars", outputCol="bigrams"),
        NGram(n=3, inputCol="chars", outputCol="trigrams"),
        SQLTransformer(statement="SELECT *, concat(chars, bigrams, trigrams) AS grams FROM __THIS__"),
        CountVectorizer(inputCol="grams", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial"),
    ]


def fit_name_classifier(spark: SparkSession, root: str, seed: int = 42, out_dir: str | None = None):
    """Fit on all but a seeded hold-out of 500 lines; save the model and its category list.

    Returns (held-out lines, the reloaded model, classes, saved path). The model numbers only the categories it
    was fitted on; `classes` has the category of each position. When the hold-out takes every line there is
    nothing to fit: the model is None and none is saved.
    """
    out_dir = out_dir or scratch_path(spark, "name-classifier")
    names = read_category_names(spark, root, out_dir).filter(F.col("name") != "")
    split = random_holdout(names, ["category", "line_no"], HOLDOUT_SIZE, seed)
    data = split.withColumn("label", F.col("category_id").cast("double")).cache()
    held = data.filter(F.col("split") == "valid")
    train = data.filter(F.col("split") == "train")
    if train.limit(1).count() == 0:
        return held, None, None, out_dir
    fitted = train.select("category", "category_id").distinct()
    fitted.select("category", (F.row_number().over(Window.orderBy("category_id")) - 1).cast("int").alias("position")).write.mode(
        "overwrite").parquet(f"{out_dir}/classes")
    Pipeline(stages=name_classifier_stages()).fit(train).write().overwrite().save(f"{out_dir}/model")
    return held, PipelineModel.load(f"{out_dir}/model"), spark.read.parquet(f"{out_dir}/classes"), out_dir


def classify_names(held: DataFrame, model: PipelineModel | None, classes: DataFrame | None) -> DataFrame:
    """category, line_no, name, predicted, score (its probability), true_score (that of the line's own category, 0
    if the model never saw it); NULL when there is no model."""
    from pyspark.ml.functions import vector_to_array

    columns = ["category", "line_no", "name"]
    if model is None:
        return held.select(*columns, F.lit(None).cast("string").alias("predicted"), F.lit(None).cast("double").alias("score"),
                           F.lit(None).cast("double").alias("true_score"))
    probs = vector_to_array("probability")
    scored = model.transform(held).select(*columns, probs.alias("_probs"))
    named = scored.join(F.broadcast(classes.select("category", F.col("position").alias("_own"))), "category", "left")
    best = F.array_max("_probs")
    ranked = named.select(*columns, best.alias("score"), (F.array_position("_probs", best) - 1).cast("int").alias("position"),
                          F.coalesce(F.get("_probs", F.col("_own")), F.lit(0.0)).alias("true_score"))
    return ranked.join(F.broadcast(classes.withColumnRenamed("category", "predicted")), "position").select(
        *columns, "predicted", "score", "true_score")


def name_classifier_fit_eval(spark: SparkSession, root: str) -> DataFrame:
    """Held-out lines with the predicted category and its probability (NULL when no line was left to fit)."""
    held, model, classes, _ = fit_name_classifier(spark, root)
    return classify_names(held, model, classes).drop("true_score")


def name_classifier_report(spark: SparkSession, root: str) -> DataFrame:
    """n, accuracy, majority_share and mean_log_loss of the name classifier on its 500 held-out names: one row."""
    from lexiflow.operators.metrics import held_out_accuracy

    held, model, classes, _ = fit_name_classifier(spark, root)
    scored = classify_names(held, model, classes).persist()
    loss = scored.agg(F.avg(-F.log(F.greatest("true_score", F.lit(1e-15)))).alias("mean_log_loss"))
    return held_out_accuracy(scored, "category", "predicted").join(F.broadcast(loss))  # one row each
