"""Cross-validated text classifiers producing out-of-fold (OOF) scores.

Every recipe fits on the rows of the other folds and scores the held-out fold. Shared work is done once for
all folds: tokens are materialised once, and term statistics are counted per fold in one aggregate, so the
training statistics of fold f are the totals minus fold f's. Folds are then fitted concurrently from a small
driver thread pool (each fit is its own set of Spark jobs).

* Multinomial naive Bayes is relational: class-conditional term log-probabilities are a table joined to the
  scored rows, with an unsmoothed class prior and add-one term smoothing.
* Logistic regression uses MLlib on sparse count or TF-IDF vectors over the fold's most frequent terms,
  with L2 strength 1 / n_train and no standardisation (an inverse regularisation strength of 1).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.functions.lookup import sum_values
from lexiflow.functions.text import with_bigrams
from lexiflow.operators import features as FT
from lexiflow.operators.perceptron import fit_perceptron
from lexiflow.operators.sizing import MAX_BROADCAST_BYTES, even_parts, fits_broadcast
from lexiflow.session import materialize, stored

FOLD_THREADS = 5
SMALL_ROWS = 500_000
# Per-row size estimate of a naive Bayes term table: the term and two log probabilities.
TERM_ROW_BYTES = 96


def fits_at_once(rows: int) -> int:
    """How many folds to fit side by side: each fit keeps its own rows in memory, and many rows keep all cores busy."""
    return FOLD_THREADS if rows <= SMALL_ROWS else 1


def run_folds(folds: Sequence[int], fit_and_score: Callable[[int], DataFrame], threads: int = FOLD_THREADS) -> DataFrame:
    """Union of each fold's held-out scores, folds fitted concurrently."""
    with ThreadPoolExecutor(max_workers=max(1, min(len(folds), threads))) as pool:
        parts = list(pool.map(fit_and_score, folds))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fold_ids(df: DataFrame) -> list[int]:
    return sorted(r[0] for r in df.select("kfold").distinct().collect())


def term_fold_counts(docs: DataFrame, tokens: str, folds: Sequence[int]) -> DataFrame:
    """term, tf_<f>, df_<f> per fold and tf_all, df_all: occurrences and document frequencies."""
    def terms(found: Column, n: int, d: int) -> DataFrame:
        return docs.select("kfold", F.explode(found).alias("term"), F.lit(n).alias("n"), F.lit(d).alias("d"))

    found = terms(F.col(tokens), 1, 0).unionByName(terms(F.array_distinct(tokens), 0, 1))
    aggs = []
    for f in folds:
        here = F.col("kfold") == f
        aggs += [F.sum(F.when(here, F.col("n")).otherwise(0)).alias(f"tf_{f}"),
                 F.sum(F.when(here, F.col("d")).otherwise(0)).alias(f"df_{f}")]
    return found.groupBy("term").agg(*aggs, F.sum("n").alias("tf_all"), F.sum("d").alias("df_all"))


def fold_vocabulary(stats: DataFrame, fold: int, max_features: int) -> list[tuple[str, int]]:
    """(term, training document frequency) of the fold's `max_features` most frequent training terms,
    ordered alphabetically (the term ids)."""
    train_tf = F.col("tf_all") - F.col(f"tf_{fold}")
    train_df = F.col("df_all") - F.col(f"df_{fold}")
    top = (stats.select("term", train_tf.alias("n"), train_df.alias("d")).filter(F.col("n") > 0)
           .orderBy(F.col("n").desc(), F.col("term").asc()).limit(max_features).collect())
    return sorted(((r["term"], r["d"]) for r in top), key=lambda t: t[0])


def frequent_words(stats: DataFrame, folds: Sequence[int], max_features: int) -> list[str]:
    """Words that can be part of a pair among some fold's `max_features` most frequent training terms.

    A pair is no more frequent than either of its words, and the words themselves are terms too. So where a fold has
    `max_features` words, both words of such a pair are at least as frequent as the last of them.
    """
    found = set()
    for f in folds:
        n = F.col("tf_all") - F.col(f"tf_{f}")
        counts = stats.select("term", n.alias("n")).filter("n > 0")
        top = counts.orderBy(F.col("n").desc()).limit(max_features).agg(F.count("n").alias("size"), F.min("n").alias("least")).first()
        least = top["least"] if top["size"] == max_features else 1
        found.update(r["term"] for r in counts.filter(F.col("n") >= F.lit(least)).select("term").collect())
    return sorted(found)


def frequent_grams(docs: DataFrame, tokens: str, words: list[str]) -> DataFrame:
    """`docs` with only those tokens, and pairs of neighbouring tokens, that are made of `words`."""
    known = docs.withColumn(tokens, F.transform(tokens, lambda t: F.when(t.isin(words), t)))
    return known.withColumn(tokens, F.filter(with_bigrams(tokens), lambda gram: gram.isNotNull()))


def logistic_oof(docs: DataFrame, tokens: str, max_features: int = 750, tfidf: bool = True, max_iter: int = 200,
                 inverse_strength: float = 1.0, pairs: bool = False) -> DataFrame:
    """review_id, kfold, label, pred from per-fold logistic regression on count or TF-IDF vectors.

    With `pairs`, pairs of neighbouring tokens are terms too. Terms are counted once, over the vocabularies of all
    folds together; each fold takes its own out of these counts.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import ElementwiseProduct, Normalizer, VectorSlicer
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.linalg import Vectors

    docs = stored(docs.select("review_id", "kfold", "label", tokens), "tokens")
    sizes = {r["kfold"]: r["count"] for r in docs.groupBy("kfold").count().collect()}
    folds, total = sorted(sizes), sum(sizes.values())
    stats = stored(term_fold_counts(docs, tokens, folds), "terms")
    if pairs:
        docs = frequent_grams(docs, tokens, frequent_words(stats, folds, max_features))
        stats = stored(term_fold_counts(docs, tokens, folds), "terms")
    vocabularies = {f: fold_vocabulary(stats, f, max_features) for f in folds}
    terms = sorted({t for vocabulary in vocabularies.values() for t, _ in vocabulary})
    place = {t: n for n, t in enumerate(terms)}
    counts = PipelineModel(FT.vector_stages(terms, tokens, None, "counts")).transform(docs)
    counts = stored(counts.select("review_id", "kfold", "label", F.col("label").cast("double").alias("_y"), "counts"), "counts")

    def fit_and_score(f: int) -> DataFrame:
        vocabulary = vocabularies[f]
        n_train = total - sizes[f]
        own = VectorSlicer(inputCol="counts", outputCol="own" if tfidf else "features", indices=[place[t] for t, _ in vocabulary])
        stages = [own]
        if tfidf:
            idf = FT.idf_values([d for _, d in vocabulary], n_train)
            stages += [ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="own", outputCol="weighted"),
                       Normalizer(p=2.0, inputCol="weighted", outputCol="features")]
        lr = LogisticRegression(featuresCol="features", labelCol="_y", maxIter=max_iter,
                                regParam=1.0 / (inverse_strength * n_train), elasticNetParam=0.0,
                                standardization=False, family="binomial")
        model = Pipeline(stages=stages + [lr]).fit(counts.filter(F.col("kfold") != f))
        scored = model.transform(counts.filter(F.col("kfold") == f))
        return scored.select("review_id", "kfold", "label", vector_to_array("probability")[1].alias("pred"))

    return run_folds(folds, fit_and_score, threads=fits_at_once(total))


def dense_logistic_oof(docs: DataFrame, vector: str, max_iter: int = 200, inverse_strength: float = 1.0,
                       standardize: bool = False, held_out_vector: str | None = None) -> DataFrame:
    """review_id, kfold, label, pred from per-fold logistic regression on a dense array<double> column.

    With `held_out_vector`, rows are scored on that column instead: what a row looks like to a model that has not
    seen its fold can differ from what it looks like in training.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector, vector_to_array

    data = materialize(docs.select("review_id", "kfold", F.col("label").cast("double").alias("_y"), "label",
                                   array_to_vector(vector).alias("features"),
                                   array_to_vector(held_out_vector or vector).alias("_held_out")))
    folds = fold_ids(data)
    sizes = {r["kfold"]: r["count"] for r in data.groupBy("kfold").count().collect()}
    total = sum(sizes.values())

    def fit_and_score(f: int) -> DataFrame:
        n_train = total - sizes[f]
        lr = LogisticRegression(featuresCol="features", labelCol="_y", maxIter=max_iter,
                                regParam=1.0 / (inverse_strength * n_train), elasticNetParam=0.0,
                                standardization=standardize, family="binomial")
        model = lr.fit(data.filter(F.col("kfold") != f))
        held = data.filter(F.col("kfold") == f).withColumn("features", F.col("_held_out"))
        return model.transform(held).select(
            "review_id", "kfold", "label", vector_to_array("probability")[1].alias("pred"))

    return run_folds(folds, fit_and_score, threads=fits_at_once(total))


def fold_components(docs: DataFrame, tokens: str, max_features: int, k: int) -> DataFrame:
    """fit, review_id, kfold, label, components: every row on the k uncentred SVD components of each fold's TF-IDF.

    `fit` is the fold left out: vocabulary, IDF and SVD basis come from the other folds only. Components stand in
    order of their singular values.
    """
    from lexiflow.operators.lsa import fit_lsa, project

    docs = stored(docs.select("review_id", "kfold", "label", tokens), "tokens")
    folds = fold_ids(docs)
    stats = stored(term_fold_counts(docs, tokens, folds), "terms")
    sizes = {r["kfold"]: r["count"] for r in docs.groupBy("kfold").count().collect()}
    total = sum(sizes.values())

    def fit_basis(f: int) -> DataFrame:
        vocab = fold_vocabulary(stats, f, max_features)
        idf = FT.idf_values([d for _, d in vocab], total - sizes[f])
        vectors = PipelineModel(FT.vector_stages([t for t, _ in vocab], tokens, idf)).transform(docs)
        vectors = materialize(even_parts(vectors.select("review_id", "kfold", "label", "features"), total, "review_id"))
        basis = fit_lsa(vectors.filter(F.col("kfold") != f), k)
        return project(vectors, basis, out="components").select(F.lit(f).alias("fit"), "review_id", "kfold", "label", "components")

    return run_folds(folds, fit_basis, threads=2)


def _classify_folds(rows: DataFrame, fit_and_score: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """The held-out scores of each fold: `fit_and_score` gets the rows to fit on, kept in memory, and those to score."""
    sizes = {r["fit"]: r["count"] for r in rows.groupBy("fit").count().collect()}

    def of_fold(f: int) -> DataFrame:
        own = rows.filter(F.col("fit") == f)
        # The rows of all fits lie side by side, so most parts have none of this one.
        train = even_parts(own.filter(F.col("kfold") != f), sizes[f], "review_id").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return fit_and_score(train, own.filter(F.col("kfold") == f))
        finally:
            train.unpersist()

    return run_folds(sorted(sizes), of_fold, threads=2)


def classify_components(rows: DataFrame, classifier: Callable[[], object]) -> DataFrame:
    """review_id, kfold, label, pred of an MLlib classifier on the stored rows of `fold_components`."""
    from pyspark.ml.functions import array_to_vector, vector_to_array

    def fit_and_score(train: DataFrame, held: DataFrame) -> DataFrame:
        train, held = (df.select("review_id", "kfold", "label", F.col("label").cast("double").alias("_y"),
                                 array_to_vector("components").alias("_x")) for df in (train, held))
        model = classifier().setFeaturesCol("_x").setLabelCol("_y").fit(train)
        return model.transform(held).select("review_id", "kfold", "label", vector_to_array("probability")[1].alias("pred"))

    return _classify_folds(rows, fit_and_score)


def perceptron_on_components(rows: DataFrame, hidden: Sequence[int], seed: int = 42) -> DataFrame:
    """review_id, kfold, label, pred of a perceptron on the standardised, stored rows of `fold_components`."""
    def fit_and_score(train: DataFrame, held: DataFrame) -> DataFrame:
        model = fit_perceptron(train, "components", "label", hidden, seed)
        return held.select("review_id", "kfold", "label", model.probability("components").alias("pred"))

    return _classify_folds(rows, fit_and_score)


class NaiveBayesTables:
    """A fitted multinomial naive Bayes model held as tables.

    terms: term, lp0, lp1 (log of (count + 1) / (class token total + vocabulary size));
    classes: label, log_prior (unsmoothed training share). Terms outside `terms` are ignored.
    """

    def __init__(self, terms: DataFrame, classes: DataFrame, n_terms: int | None = None):
        self.terms = terms
        self.classes = classes
        self.n_terms = n_terms

    @staticmethod
    def from_counts(counts: DataFrame, doc_counts: dict[int, int]) -> NaiveBayesTables:
        """counts: term, n0, n1 (training occurrences per class, at least one positive)."""
        spark = counts.sparkSession
        agg = counts.agg(F.count(F.lit(1)).alias("v"), F.sum("n0").alias("t0"), F.sum("n1").alias("t1")).first()
        v, t0, t1 = agg["v"], agg["t0"] or 0, agg["t1"] or 0
        terms = counts.select("term", F.log((F.col("n0") + 1.0) / (t0 + v)).alias("lp0"),
                              F.log((F.col("n1") + 1.0) / (t1 + v)).alias("lp1"))
        total = sum(doc_counts.values())
        priors = [(c, math.log(doc_counts[c] / total) if doc_counts.get(c) else None) for c in (0, 1)]
        classes = spark.createDataFrame(priors, "label int, log_prior double")
        return NaiveBayesTables(terms, classes, v)

    @staticmethod
    def fit(docs: DataFrame, tokens: str, label: str = "label") -> NaiveBayesTables:
        occ = docs.select(F.col(label).alias("_l"), F.explode(tokens).alias("term"))
        counts = occ.groupBy("term").agg(F.sum((F.col("_l") == 0).cast("long")).alias("n0"),
                                         F.sum((F.col("_l") == 1).cast("long")).alias("n1"))
        doc_counts = {r[0]: r[1] for r in docs.groupBy(label).count().collect()}
        return NaiveBayesTables.from_counts(materialize(counts), doc_counts)

    def score(self, docs: DataFrame, key: str, tokens: str, out: str = "pred") -> DataFrame:
        """key, out: the normalised posterior of class 1.

        Texts stay where they are. Only with more terms than every task can hold are tokens joined to them one by one.
        """
        priors = {r["label"]: r["log_prior"] for r in self.classes.collect()}
        if priors.get(0) is None or priors.get(1) is None:
            only = 1.0 if priors.get(1) is not None else 0.0
            return docs.select(key, F.lit(only).alias(out))
        small = fits_broadcast(self.terms, TERM_ROW_BYTES) if self.n_terms is None else self.n_terms * TERM_ROW_BYTES <= MAX_BROADCAST_BYTES
        # Contributions are summed in term order so a score does not depend on shuffle order.
        if small:
            terms = self.terms.select("term", "lp0", "lp1").toArrow().sort_by("term")
            s0, s1 = (F.col("_s")[c] + priors[c] for c in (0, 1))
            return docs.select(key, sum_values(F.col(tokens), terms).alias("_s")).select(key, (1.0 / (1.0 + F.exp(s0 - s1))).alias(out))
        occ = docs.select(key, F.explode(tokens).alias("term")).groupBy(key, "term").agg(F.count(F.lit(1)).alias("_n"))
        parts = occ.join(self.terms, "term").groupBy(key).agg(F.array_sort(F.collect_list(
            F.struct("term", (F.col("_n") * F.col("lp0")).alias("a"), (F.col("_n") * F.col("lp1")).alias("b")))).alias("_p"))
        per = parts.select(key, F.aggregate("_p.a", F.lit(0.0), lambda x, y: x + y).alias("_s0"),
                           F.aggregate("_p.b", F.lit(0.0), lambda x, y: x + y).alias("_s1"))
        s0 = F.coalesce(F.col("_s0"), F.lit(0.0)) + priors[0]
        s1 = F.coalesce(F.col("_s1"), F.lit(0.0)) + priors[1]
        scored = docs.select(key).join(per, key, "left")
        return scored.select(key, (1.0 / (1.0 + F.exp(s0 - s1))).alias(out))

    def save(self, path: str) -> None:
        self.terms.write.mode("overwrite").parquet(f"{path}/terms")
        self.classes.write.mode("overwrite").parquet(f"{path}/classes")

    @staticmethod
    def load(spark, path: str) -> NaiveBayesTables:
        return NaiveBayesTables(spark.read.parquet(f"{path}/terms"), spark.read.parquet(f"{path}/classes"))


def naive_bayes_oof(docs: DataFrame, tokens: str) -> DataFrame:
    """review_id, kfold, label, pred from multinomial naive Bayes fitted per fold on uncapped term counts."""
    docs = stored(docs.select("review_id", "kfold", "label", tokens), "tokens")
    folds = fold_ids(docs)
    occ = docs.select("kfold", "label", F.explode(tokens).alias("term"))
    aggs = [F.sum(((F.col("kfold") == f) & (F.col("label") == c)).cast("long")).alias(f"n{c}_{f}")
            for f in folds for c in (0, 1)]
    aggs += [F.sum((F.col("label") == c).cast("long")).alias(f"n{c}_all") for c in (0, 1)]
    stats = stored(occ.groupBy("term").agg(*aggs), "terms")
    doc_counts = {(r["kfold"], r["label"]): r["count"] for r in docs.groupBy("kfold", "label").count().collect()}

    def fit_and_score(f: int) -> DataFrame:
        counts = stats.select("term", (F.col("n0_all") - F.col(f"n0_{f}")).alias("n0"),
                              (F.col("n1_all") - F.col(f"n1_{f}")).alias("n1"))
        counts = counts.filter((F.col("n0") + F.col("n1")) > 0)
        train_docs = {c: sum(n for (g, cc), n in doc_counts.items() if cc == c and g != f) for c in (0, 1)}
        model = NaiveBayesTables.from_counts(counts, train_docs)
        # Moved by review as whole rows, so that neither its terms nor their parts of the score move one by one.
        held = docs.filter(F.col("kfold") == f).repartition("review_id")
        return held.select("review_id", "kfold", "label").join(model.score(held, "review_id", tokens), "review_id")

    return run_folds(folds, fit_and_score)
