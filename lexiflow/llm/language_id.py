"""Language identification: averaged embeddings of hashed subwords under a linear softmax.

Training is stochastic gradient descent in numpy over a bounded sample. A trained model folds embeddings and output
layer into one table, so a text costs one row lookup for each subword.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.text_arrays import LOWER, RangeHashes, text_slices

BUCKETS = 1 << 15
DIMENSIONS = 16
SUBWORDS = (2, 3, 4)
SAMPLE_TEXTS = 6000
UNKNOWN = "und"
LETTER = r"\p{L}"


def _subwords(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all byte runs of the `SUBWORDS` lengths within each text, length after length, with the
    index of the text each belongs to."""
    hashes = RangeHashes(LOWER[data])
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    buckets, texts = [], []
    for length in SUBWORDS:
        runs = hashes.windows(length) * np.uint64(0x9E3779B97F4A7C15 + 2 * length)
        inside = text[:len(runs)] == text[length - 1:]
        buckets.append((runs >> np.uint64(49)).astype(np.int32)[inside])
        texts.append(text[:len(runs)][inside])
    return np.concatenate(buckets), np.concatenate(texts)


@dataclass(frozen=True)
class LanguageModel:
    """Labels, one score for each label and subword bucket, the bias of each label, the temperature that
    calibrates the softmax, and the score under which a prediction counts as doubtful."""

    labels: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    doubtful_below: float

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest label and its calibrated probability for each text."""
        count = len(offsets) - 1
        buckets, texts = _subwords(data, offsets)
        sizes = np.maximum(1, np.bincount(texts, minlength=count))
        logits = np.stack([np.bincount(texts, self.table[label][buckets], minlength=count) / sizes
                           for label in range(len(self.labels))], axis=1) + self.bias
        shares = _softmax(logits / self.temperature)
        return shares.argmax(axis=1), shares.max(axis=1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def train_language_model(texts: list[str], labels: list[str], epochs: int = 12, rate: float = 0.5,
                         precision: float = 0.98, seed: int = 3) -> LanguageModel:
    """Fit embeddings and output layer by gradient steps of single texts; a tenth of the texts sets temperature and
    the least score at which predictions are right with `precision`."""
    names = tuple(sorted(set(labels)))
    target = np.searchsorted(names, labels)
    raw = [text.encode() for text in texts]
    counts = []
    for text in raw:
        buckets, _ = _subwords(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        ids, times = np.unique(buckets, return_counts=True)
        counts.append((ids, times / max(1, times.sum())))
    random = np.random.default_rng(seed)
    embedding = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    output, bias = np.zeros((DIMENSIONS, len(names))), np.zeros(len(names))
    order = random.permutation(len(raw))
    held, fitted = order[:len(order) // 10], order[len(order) // 10:]
    steps, done = epochs * len(fitted), 0
    for _ in range(epochs):
        for n in random.permutation(fitted):
            ids, shares = counts[n]
            mean = shares @ embedding[ids]
            error = _softmax((mean @ output + bias)[None])[0]
            error[target[n]] -= 1
            step = rate * (1 - done / steps)
            # Shares of single subwords are tiny, so embeddings take longer steps than the output layer.
            embedding[ids] -= 20 * step * np.outer(shares, output @ error)
            output -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
            done += 1
    table = np.ascontiguousarray((embedding @ output).T)
    logits = np.array([table[:, counts[n][0]] @ counts[n][1] + bias for n in held]).reshape(-1, len(names))
    temperature, doubtful = 1.0, 0.0
    if len(held):
        at = np.arange(len(held))
        temperature = min((0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 2.8, 4.0), key=lambda t: -np.log(
            _softmax(logits / t)[at, target[held]] + 1e-12).sum())
        shares = _softmax(logits / temperature)
        best = np.argsort(-shares.max(axis=1))
        right = np.cumsum((shares.argmax(axis=1) == target[held])[best]) / (at + 1)
        good = np.flatnonzero(right >= precision)
        doubtful = float(shares.max(axis=1)[best[good[-1]]]) if len(good) and good[-1] < len(held) - 1 else 0.0
    return LanguageModel(names, table, bias, temperature, doubtful)


def training_sample(docs: DataFrame, usable: Column, texts: int = SAMPLE_TEXTS) -> tuple[list[str], list[str]]:
    """Different texts of usable labelled documents with their languages: `texts` at most, those of least hash."""
    labelled = docs.filter(usable & F.col("lang").isNotNull() & F.col("text").rlike(LETTER)).select(
        "text", "lang", F.xxhash64("text", "lang").alias("order"))
    last = labelled.select("order").distinct().orderBy("order").limit(texts).agg(F.max("order")).first()[0]
    if last is None:
        return [], []
    rows = labelled.filter(F.col("order") <= last).dropDuplicates(["order"]).orderBy("order").collect()
    return [row.text for row in rows], [row.lang for row in rows]


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Adds lang_pred, score and doubtful to (doc_id, text): doc_id, lang_pred, score, doubtful.

    NULL texts and texts without a letter get `und` with score 0, as does everything when there was nothing to
    learn from (no model). Whole texts count, whatever their length; equal texts get equal results.
    """
    schema = "doc_id long, has_letter boolean, lang_pred string, score double"
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for rows, data, offsets in text_slices(batches):
            if model is None:
                names, scores = np.full(rows.num_rows, UNKNOWN), np.zeros(rows.num_rows)
            else:
                best, scores = model.predict(data, offsets)
                names = np.array(model.labels)[best]
            yield pa.record_batch([rows.column(0), rows.column(2), pa.array(names.tolist(), pa.string()), pa.array(scores)],
                                  names=["doc_id", "has_letter", "lang_pred", "score"])

    has_letter = F.coalesce(F.col("text").rlike(LETTER), F.lit(False)).alias("has_letter")
    guesses = docs.select(F.col("doc_id").cast("long"), "text", has_letter).mapInArrow(predict, schema)
    known, floor = F.col("has_letter"), 0.0 if model is None else model.doubtful_below
    return guesses.select("doc_id", F.when(known, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                          F.when(known, F.col("score")).otherwise(0.0).alias("score"),
                          (~known | (F.col("score") < floor)).alias("doubtful"))
