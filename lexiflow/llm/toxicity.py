"""Toxicity scores that see through disguised words.

A noisy channel writes letters as look-alike digits and signs, puts separators between them and repeats them. For each
suspicious stretch of a text, Viterbi decoding finds the likeliest letters behind it under a character language model
of the whole corpus. The restored text is scored by beginnings of words that labelled toxic documents favour.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.text_arrays import LOWER, NOT_SPACE, RangeHashes, text_slices, word_bounds

SAMPLE_LABELS = 12_000
BEGINNINGS = (4, 6, 24)  # bytes of a word's beginning that are looked at
MAX_TERMS = 5_000
TOXIC_SCORE = 0.3
CHANCE = 1e-4
TOXIC_SHARE = 0.8  # of the documents with a term

# What a character may stand for in a disguised word.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
               "!": "il", "|": "il", "+": "t", "(": "c"}
SEPARATORS = " .-_*~"
LOG_REPLACED, LOG_KEPT, LOG_DROPPED, LOG_DOUBLED = math.log(0.1), math.log(0.9), math.log(0.3), math.log(0.1)
BEAM = 64

# Single letters set apart; a word of up to 48 letters and look-alikes; a letter three times in a row. At the end of a
# word, ! and ( are punctuation.
SUSPICIOUS = re.compile(
    r"(?<![^\W_])[a-z0-9@$!|+(](?:[ .\-_*~][a-z0-9@$!|+(]){3,19}(?![^\W_])"
    r"|(?<![\w@$!|+(.=\"-])(?=[a-z0-9@$!|+(]{3,48}(?![\w@$=-]|\.\w))(?=[0-9@$!|+(]*[a-z])"
    r"(?=[a-z0-9@$!|+(]*?(?:[01345789@$|+]|[!(][a-z0-9@$!|+(]*[a-z]))[a-z0-9@$!|+(]*[a-z0-9@$|+]"
    r"|(?<![a-z])(?=[a-z]{3,40}(?![a-z]))[a-z]*?([a-z])\1\1[a-z]*", re.IGNORECASE)

_SIGNS = np.zeros(256, bool)
_SIGNS[[ord(sign) for sign in LOOK_ALIKES]] = True
_BETWEEN = np.zeros(256, bool)
_BETWEEN[[ord(sign) for sign in SEPARATORS]] = True
_REACH = 48  # bytes on either side of a sign of disguise that are looked at
_SYMBOL = np.zeros(256, np.int64)  # 0: anything that isn't an ASCII letter
_SYMBOL[0x61:0x7B] = np.arange(1, 27)
_SYMBOL = _SYMBOL[LOWER]
_LETTERS = np.zeros(256, bool)
_LETTERS[0x41:0x5B] = _LETTERS[0x61:0x7B] = _LETTERS[0x80:] = True


def character_counts(docs: DataFrame) -> np.ndarray:
    """How often each three symbols (letters, or 0 for anything else) follow each other in all texts: 27 x 27 x 27."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27**3, np.int64)
        for _, data, offsets in text_slices(batches):
            symbols = _SYMBOL[data]
            triples = symbols[:-2] * 729 + symbols[1:-1] * 27 + symbols[2:]
            total += np.bincount(triples, minlength=27**3)
        found = np.flatnonzero(total)
        yield pa.record_batch({"triple": found, "times": total[found]})

    rows = docs.select("text").mapInArrow(count, "triple long, times long").groupBy("triple").agg(F.sum("times").alias("times"))
    counts = np.zeros(27**3)
    for row in rows.collect():  # 19,683 at most
        counts[row.triple] = row.times
    return counts.reshape(27, 27, 27)


class Restorer:
    """Viterbi decoding of suspicious stretches under a character model."""

    def __init__(self, counts: np.ndarray):
        smooth = counts + 0.5
        self.log = np.log(smooth / smooth.sum(axis=2, keepdims=True)).tolist()
        self.decode = lru_cache(200_000)(self._decode)

    def restore(self, text: str) -> str:
        return SUSPICIOUS.sub(lambda match: self.decode(match[0].lower()), text)

    def restore_all(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Restored bytes and offsets of many texts; only words near signs of disguise are read one by one."""
        raw, pieces, done, moved = data.tobytes(), [], 0, np.zeros(len(offsets), np.int64)
        for first, last in _disguised(data, offsets):
            shown = raw[first:last]
            restored = self.restore(shown.decode()).encode()
            if restored != shown:
                pieces += [raw[done:first], restored]
                done = last
                moved[np.searchsorted(offsets, first, "right"):] += len(restored) - len(shown)
        pieces.append(raw[done:])
        return np.frombuffer(b"".join(pieces), np.uint8), offsets + moved

    def _decode(self, shown: str) -> str:
        """Likeliest letters behind `shown`; beams are keyed by the last two letters written."""
        spaced = len(shown) > 2 and all(sign in SEPARATORS for sign in shown[1::2])
        beams: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
        for sign in shown:
            following: dict[tuple[int, int], tuple[float, str]] = {}
            options = [(letter, LOG_REPLACED) for letter in LOOK_ALIKES.get(sign, "")]
            if "a" <= sign <= "z":
                options.append((sign, LOG_KEPT))
            for (before, last), (score, written) in beams.items():
                if sign in SEPARATORS and spaced or not options:
                    _keep(following, (before, last), score + LOG_DROPPED, written)
                elif not written and sign in "!(|+":  # may be punctuation before the word
                    _keep(following, (before, last), score + LOG_DROPPED, written)
                elif written and (written[-1] == sign):
                    _keep(following, (before, last), score + LOG_DOUBLED, written)
                for letter, cost in options:
                    symbol = ord(letter) - 96
                    _keep(following, (last, symbol), score + cost + self.log[before][last][symbol], written + letter)
            beams = dict(sorted(following.items(), key=lambda item: -item[1][0])[:BEAM])
        return max(((score + self.log[before][last][0], written) for (before, last), (score, written) in beams.items()),
                   default=(0.0, shown))[1]


def _disguised(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges between white space, apart from each other, that hold every stretch worth decoding."""
    if len(data) < 5:
        return
    letter, sign = _SYMBOL[data] > 0, _SIGNS[data]
    either, between = letter | sign, _BETWEEN[data]
    marked = np.zeros(len(data), bool)
    marked[1:] = sign[1:] & either[:-1]
    marked[:-1] |= sign[:-1] & either[1:]
    marked[1:-1] |= letter[1:-1] & (LOWER[data[:-2]] == LOWER[data[1:-1]]) & (LOWER[data[2:]] == LOWER[data[1:-1]])
    marked[2:-2] |= either[2:-2] & between[1:-3] & between[3:-1] & either[:-4] & either[4:]
    marks = np.flatnonzero(marked)
    if not len(marks):
        return
    edge = np.append(~NOT_SPACE[data], True)
    edge[offsets] = True  # each text begins and ends with an edge
    edges = np.flatnonzero(edge)
    text = np.searchsorted(offsets, marks, "right")
    low = edges[np.searchsorted(edges, np.maximum(marks - _REACH, offsets[text - 1]), "right") - 1]
    high = edges[np.searchsorted(edges, np.minimum(marks + _REACH, offsets[text]), "left")]
    apart = np.flatnonzero(np.append(True, (low[1:] > np.maximum.accumulate(high)[:-1]) | (text[1:] != text[:-1])))
    yield from zip(low[apart].tolist(), np.maximum.reduceat(high, apart).tolist(), strict=True)


def _keep(beams: dict, state: tuple[int, int], score: float, written: str) -> None:
    if state not in beams or beams[state][0] < score:
        beams[state] = (score, written)


@dataclass(frozen=True)
class ToxicityModel:
    """The character counts, hashes of telling word beginnings with their weights, and the logistic curve from a
    text's summed weight (as log(1 + weight)) to its score."""

    counts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    slope: float
    bias: float


def _restored(batches: Iterator[pa.RecordBatch], restorer: Restorer
              ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with the hashes of the word beginnings in their restored texts, and the text each belongs to."""
    for rows, data, offsets in text_slices(batches):
        data, at = restorer.restore_all(data, offsets)
        data = LOWER[data]
        starts, ends, firsts = word_bounds(data, at, _LETTERS)
        hashes, text = RangeHashes(data), np.repeat(np.arange(rows.num_rows), np.diff(firsts))
        long = [ends - starts >= min(BEGINNINGS[0], size) for size in BEGINNINGS]
        # Beginnings of different lengths are different terms; the last stands for the whole word.
        terms = [hashes.ranges(starts[fit], np.minimum(starts[fit] + size, ends[fit])) + np.uint64(size)
                 for size, fit in zip(BEGINNINGS, long, strict=True)]
        yield rows, np.concatenate(terms), np.concatenate([text[fit] for fit in long])


def train_toxicity_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_LABELS) -> ToxicityModel:
    """Learn from `labels` (doc_id, toxic) and the texts of `docs` with these doc_ids.

    The character model reads every text. At most `sample` labels, drawn by a hash of doc_id, decide on the terms
    (four fifths) and on the curve (one fifth). A term counts if so many toxic documents have it that chance would
    hardly do it. Without labels of both kinds nothing counts as toxic.
    """
    spark, counts = docs.sparkSession, character_counts(docs)
    drawn = (labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
             .select("doc_id", F.col("toxic").cast("long").alias("toxic"), F.pmod(F.xxhash64("doc_id"), F.lit(5)).alias("part"))
             .orderBy(F.xxhash64("doc_id", F.lit(11)), "doc_id").limit(sample))
    known = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # at most `sample` rows
    sizes = {row.toxic: row.n for row in known.filter("part > 0").groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    nothing = ToxicityModel(counts, np.zeros(0, np.uint64), np.zeros(0), 3.0, -4.0)
    if not toxic or not clean:
        return nothing
    shared = spark.sparkContext.broadcast(counts)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, terms, text in _restored(batches, Restorer(shared.value)):
            order = np.lexsort((text, terms))
            terms, text = terms[order], text[order]
            first = np.append(True, (terms[1:] != terms[:-1]) | (text[1:] != text[:-1]))[:len(terms)]
            terms, bad = terms[first], rows.column(2).to_numpy()[text[first]]
            unique, of = np.unique(terms, return_inverse=True)
            yield pa.record_batch({"term": unique.view(np.int64), "bad": np.bincount(of, bad, len(unique)).astype(np.int64),
                                   "docs": np.bincount(of, minlength=len(unique)).astype(np.int64)})

    share = toxic / (toxic + clean)
    odds = F.log((F.col("bad") + 0.5) / toxic) - F.log((F.col("docs") - F.col("bad") + 0.5) / clean)
    # Log of the chance that so many of a term's documents are toxic by luck (Chernoff's bound).
    rate = F.col("bad") / F.col("docs")
    luck = -F.col("docs") * (rate * F.log(rate / share) + F.when(
        rate < 1, (1 - rate) * F.log((1 - rate) / (1 - share))).otherwise(0.0))
    terms = (known.filter("part > 0").select("doc_id", "text", "toxic")
             .mapInArrow(count_terms, "term long, bad long, docs long")
             .groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("docs").alias("docs"))
             .filter((F.col("bad") > 0) & (F.col("docs") > 0)).filter(rate >= TOXIC_SHARE)
             .filter(luck < math.log(CHANCE)).orderBy(luck, "term").limit(MAX_TERMS).select("term", odds.alias("weight")).collect())
    if not terms:
        return nothing
    terms.sort(key=lambda row: row.term % 2**64)
    model = ToxicityModel(counts, np.array([row.term for row in terms], np.int64).view(np.uint64),
                          np.array([row.weight for row in terms]), 3.0, -4.0)
    tried = _evidence(known.filter("part = 0").select("toxic", "text"), model).collect()
    slope, bias = _fit_curve(np.array([row.evidence for row in tried]), np.array([row.key for row in tried]))
    return ToxicityModel(counts, model.terms, model.weights, slope, bias)


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and bias of a logistic curve by Newton's method, held near a plain curve while there is little data."""
    value, target = np.stack([np.log1p(evidence), np.ones(len(evidence))], axis=1), np.array([3.0, -4.0])
    curve = target.copy()
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(value @ curve, -30, 30)))
        slope = value.T @ (chance - toxic) + 2 * (curve - target)
        step = np.linalg.solve((value * (chance * (1 - chance))[:, None]).T @ value + 2 * np.eye(2), slope)
        curve = curve - step / max(1.0, np.abs(step).max())
    return max(0.05, float(curve[0])), float(curve[1])


def _weighed(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows with the summed weight of the telling terms in each one's text."""
    maybe = np.zeros(1 << 16, bool)  # most words are ruled out by 16 bits of their hash
    maybe[model.terms >> np.uint64(48)] = True
    for rows, terms, text in _restored(batches, Restorer(model.counts)):
        sums = np.zeros(rows.num_rows)
        if len(model.terms):
            close = maybe[terms >> np.uint64(48)]
            terms, text = terms[close], text[close]
            at = np.minimum(np.searchsorted(model.terms, terms), len(model.terms) - 1)
            hit = np.flatnonzero(model.terms[at] == terms)
            sums = np.bincount(text[hit], model.weights[at[hit]], rows.num_rows).astype(float)
        yield rows, sums


def _evidence(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """The summed weight of each row's text: key (the first column, of any type), evidence."""
    key_type = rows.schema[0].dataType.simpleString()
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sums in _weighed(batches, shared.value):
            yield pa.record_batch([rows.column(0), pa.array(sums)], names=["key", "evidence"])

    return rows.mapInArrow(weigh, f"key {key_type}, evidence double")


def _score(model: ToxicityModel) -> Column:
    power = F.lit(model.slope) * F.log1p("evidence") + F.lit(model.bias)
    return 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), power))))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of every document from its whole text: doc_id, score (0 to 1).

    NULL and empty texts have no evidence and get the lowest score. Equal texts get equal scores, repeated rows a row
    each, an empty table no row; columns besides doc_id and text are not read.
    """
    return _evidence(docs.select(F.col("doc_id").cast("long"), "text"), model).select(
        F.col("key").alias("doc_id"), _score(model).alias("score"))


def acceptable_documents(docs: DataFrame, model: ToxicityModel, limit: float = TOXIC_SCORE) -> DataFrame:
    """The rows of `docs`, with all their columns, whose text scores under `limit`."""
    # A score is under the limit if its evidence is under this one, as the curve always rises.
    most = math.expm1(min(700.0, (math.log(limit / (1 - limit)) - model.bias) / model.slope))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sums in _weighed(batches, shared.value):
            yield rows.filter(pa.array(sums < most))

    return docs.mapInArrow(keep, docs.schema)
