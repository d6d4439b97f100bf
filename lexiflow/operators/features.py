"""Vocabularies and document-term features: term counts, capped vocabularies, count and TF-IDF rows,
MLlib vectors built from a fitted vocabulary, and per-group top terms.

The MLlib form is a sparse vector per row built by `CountVectorizerModel.from_vocabulary` followed by JVM-side
IDF scaling and L2 normalisation. The relational form, (key, term_id, value) rows, is unpacked from it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_VOCABULARY_COLLECT = 200_000


def explode_tokens(df: DataFrame, keys: Sequence[str], tokens: Column | str, out: str = "term") -> DataFrame:
    """One row per token occurrence: keys..., term. NULL or empty token arrays give no rows."""
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    return df.select(*keys, F.explode(t).alias(out))


def term_totals(occurrences: DataFrame, term: str = "term") -> DataFrame:
    """term, n: total occurrences of each term (partial aggregation before the shuffle)."""
    return occurrences.groupBy(term).agg(F.count(F.lit(1)).alias("n"))


def top_terms(totals: DataFrame, max_features: int | None, term: str = "term", n: str = "n") -> DataFrame:
    """The `max_features` terms of highest count (ties by term in code-point order), numbered
    alphabetically from 0 as `term_id`. All terms when `max_features` is None.

    The cut is a distributed top-k (TakeOrderedAndProject); numbering orders at most `max_features` rows.
    Without a cap, terms are numbered by a distributed position over the term strings.
    """
    if max_features is None:
        from lexiflow.operators.ordering import positions

        numbered = positions(totals, [], [string_order_key(F.col(term))], [F.col(term)], out="_pos")
        return numbered.select(term, n, F.col("_pos").cast("int").alias("term_id"))
    kept = totals.orderBy(F.col(n).desc(), F.col(term).asc()).limit(max_features)
    return kept.withColumn("term_id", (F.row_number().over(Window.orderBy(term)) - 1).cast("int"))


def string_order_key(s: Column) -> Column:
    """A double that never decreases along code-point (UTF-8 byte) order: the first six bytes as a number."""
    hexed = F.rpad(F.hex(F.encode(s, "UTF-8")).substr(1, 12), 12, "0")
    return F.conv(hexed, 16, 10).cast("double")


def collect_vocabulary(vocab: DataFrame, term: str = "term", term_id: str = "term_id") -> list[str]:
    """Terms ordered by id, for MLlib stages; only for capped, model-sized vocabularies."""
    rows = vocab.select(term, term_id).limit(MAX_VOCABULARY_COLLECT + 1).collect()
    if len(rows) > MAX_VOCABULARY_COLLECT:
        raise ValueError("vocabulary too large to collect; cap it with max_features")
    return [r[0] for r in sorted(rows, key=lambda r: r[1])]


def count_rows(docs: DataFrame, key: str, vocabulary: list[str], tokens: str = "tokens") -> DataFrame:
    """key, features_counts: how often each vocabulary term stands in a row's tokens, as an MLlib vector.

    Each row is counted on its own, so a task holds one text at a time and not all its (row, term) pairs.
    """
    counter, = vector_stages(vocabulary, tokens, None, "features_counts")
    return counter.transform(docs).select(key, "features_counts")


def vector_rows(df: DataFrame, key: str, vector: str, value: str) -> DataFrame:
    """key, term_id, value for every entry of a sparse MLlib vector column."""
    parts = F.unwrap_udt(F.col(vector))
    entries = F.arrays_zip(parts.getField("indices").alias("term_id"), parts.getField("values").alias(value))
    return df.select(key, F.inline(entries))


def smoothed_idf(n_docs: Column | int, doc_freq: Column) -> Column:
    """ln((1 + N) / (1 + df)) + 1."""
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    return F.log((n + 1.0) / (doc_freq + 1.0)) + 1.0


def weigh_counts(counts: DataFrame, vocabulary: list[str], n_docs: int) -> DataFrame:
    """Add `features`: the vector `features_counts` times each term's smoothed IDF, L2-normalised.

    Document frequency is the number of rows holding the term; `n_docs` counts every row, empty ones included.
    """
    present = counts.select(F.explode(F.unwrap_udt(F.col("features_counts")).getField("indices")).alias("term_id"))
    doc_freq = dict(present.groupBy("term_id").count().collect())
    idf = idf_values([doc_freq.get(t, 0) for t in range(len(vocabulary))], n_docs)
    _, *weighing = vector_stages(vocabulary, "tokens", idf)
    return PipelineModel(weighing).transform(counts)


def tfidf_rows(counts: DataFrame, key: str, vocabulary: list[str], n_docs: int) -> DataFrame:
    """key, term_id, weight: count x smoothed IDF, L2-normalised within each row over vocabulary terms."""
    return vector_rows(weigh_counts(counts, vocabulary, n_docs), key, "features", "weight")


def idf_values(doc_freq: Sequence[float], n_docs: int) -> list[float]:
    """Smoothed IDF for a list of document frequencies."""
    return [math.log((1.0 + n_docs) / (1.0 + d)) + 1.0 for d in doc_freq]


def vector_stages(vocabulary: list[str], tokens_col: str, idf: list[float] | None, out: str = "features"):
    """MLlib stages turning a token array into count (or TF-IDF, when `idf` is given) sparse vectors."""
    from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
    from pyspark.ml.linalg import Vectors

    counts_col = out if idf is None else f"{out}_counts"
    stages = [CountVectorizerModel.from_vocabulary(vocabulary, inputCol=tokens_col, outputCol=counts_col)]
    if idf is not None:
        stages.append(ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol=counts_col, outputCol=f"{out}_raw"))
        stages.append(Normalizer(p=2.0, inputCol=f"{out}_raw", outputCol=out))
    return stages


def top_terms_per_group(counts: DataFrame, group: str, k: int, term: str = "term", n: str = "n") -> DataFrame:
    """group, term, n, rank: each group's k terms of highest count, ties by term.

    The window orders one group's distinct terms, which the caller bounds by a capped vocabulary.
    """
    w = Window.partitionBy(group).orderBy(F.col(n).desc(), F.col(term).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k)
