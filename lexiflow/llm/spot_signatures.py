"""Fingerprint texts by spot signatures: after each very common word, the chain of content words that follow.

Common words anchor the places that are looked at, so changes of layout or of the text around an article leave
most signatures alone. Fingerprints are compared by the Jaccard similarity of their signature sets; sets whose sizes
alone rule a similarity out are never intersected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.text_arrays import ALPHANUMERIC, LOWER, RangeHashes, mix, text_slices, word_bounds

# Very common words of English, German, French and Spanish.
ANCHORS = ("the", "a", "an", "of", "and", "to", "in", "is", "was", "for", "on", "that", "with",
           "der", "die", "das", "und", "ist", "ein", "eine", "den", "von", "mit",
           "le", "la", "les", "de", "des", "et", "un", "une", "est", "que", "dans",
           "el", "los", "las", "y", "en", "es", "por", "con", "del")
CHAIN = 2  # content words of a signature
DIGITS = 8  # hexadecimal digits of a signature in a fingerprint


def _anchor_hashes() -> np.ndarray:
    raw = np.frombuffer("".join(ANCHORS).encode(), np.uint8)
    ends = np.cumsum([len(word) for word in ANCHORS])
    return np.sort(RangeHashes(raw).ranges(np.append(0, ends[:-1]), ends))


def signature_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The distinct signatures (sorted 32-bit numbers) of each text.

    A signature is an anchor and the next `CHAIN` words that aren't anchors, or as many as follow. A text without
    anchors has a signature for each word and its successors instead, one without words a signature of its bytes
    unless it is empty.
    """
    data = LOWER[data]
    starts, ends, firsts = word_bounds(data, offsets, ALPHANUMERIC)
    ranges = RangeHashes(data)
    words = ranges.ranges(starts, ends)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    anchors = _anchor_hashes()
    common = anchors[np.minimum(np.searchsorted(anchors, words), len(anchors) - 1)] == words
    bare = np.bincount(text[common], minlength=len(offsets) - 1) == 0  # texts without any anchor
    content = np.flatnonzero(~common)
    spots = np.flatnonzero(common | bare[text])
    following = np.searchsorted(content, spots, "right")
    signature = words[spots]
    for step in range(CHAIN):
        at = np.minimum(following + step, max(0, len(content) - 1))
        next_word = content[at] if len(content) else np.zeros(len(spots), np.int64)
        inside = (following + step < len(content)) & (text[next_word] == text[spots]) if len(spots) else np.zeros(0, bool)
        signature = mix(signature * np.uint64(31) + np.where(inside, words[next_word], np.uint64(7))) if len(spots) else signature
    signature = (signature >> np.uint64(32)).astype(np.uint32)
    spans = np.searchsorted(text[spots], np.arange(len(offsets)))
    sets = [np.unique(signature[first:last]) for first, last in zip(spans, spans[1:], strict=False)]
    for n in np.flatnonzero((np.diff(firsts) == 0) & (np.diff(offsets) > 0)):
        whole = ranges.ranges(offsets[n:n + 1], offsets[n + 1:n + 2])
        sets[n] = (whole >> np.uint64(32)).astype(np.uint32)
    return sets


def likeness(one: np.ndarray, other: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets; 0 if below `least`. Two empty sets are alike."""
    small, large = sorted((len(one), len(other)))
    if not large:
        return 1.0
    if small < least * large or not small:
        return 0.0
    shared = len(np.intersect1d(one, other, assume_unique=True))
    found = shared / (small + large - shared)
    return found if found >= least else 0.0


def fingerprint(signatures: np.ndarray) -> str:
    """The signatures in hexadecimal, one after the other in order: equal sets, equal fingerprints."""
    return signatures.astype(">u4").tobytes().hex()


def _ordered_with_neighbour(docs: DataFrame, parts: int) -> DataFrame:
    """Rows dealt to `parts` ranges of doc_id, sorted in each, with the first row of the next range as a guest at
    the end (in the last range, the first row of all): part, guest, doc_id, text."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))  # NULL ids come first
    rows = docs.select("doc_id", "text", key.alias("key"))
    cuts = sorted(set(rows.select(F.percentile_approx("key", [n / parts for n in range(1, parts)], 10_000)).first()[0] or []))
    part = F.size(F.filter(F.array(*[F.lit(cut) for cut in cuts]), lambda cut: cut < F.col("key"))) if cuts else F.lit(0)
    dealt = rows.withColumn("part", part)
    found = sorted((row.part, row.least) for row in dealt.groupBy("part").agg(F.min("key").alias("least")).collect())
    # The part before each part; `found` has a row for each of the `parts` ranges at most.
    before = {least: found[n - 1][0] for n, (_, least) in enumerate(found)}
    guest_of = F.create_map(*[F.lit(value) for pair in before.items() for value in pair]) if before else F.lit(None)
    copies = F.array(F.struct(F.col("part").alias("part"), F.lit(False).alias("guest")))
    if before:
        host = F.try_element_at(guest_of, F.col("key"))
        copies = F.when(host.isNotNull(), F.array_append(copies, F.struct(host.alias("part"), F.lit(True).alias("guest")))).otherwise(copies)
    return (dealt.withColumn("copy", F.explode(copies)).select("copy.part", "copy.guest", "key", "doc_id", "text")
            .repartition(parts, "part").sortWithinPartitions("part", "guest", "key", "text"))


def fingerprint_edits(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprints of every text of (doc_id, text) and of an edited text, and how alike they are.

    The edited text ends with the beginning of the next document instead of its own second half: the last
    floor(n_chars / 2) characters give way to the first as many (or all) of the next text by doc_id. After the last
    document comes the first. Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next. NULL texts are empty; NULL ids come first; rows of one doc_id stand in the order of their texts. One
    document is its own successor, an empty table gives no rows, other columns are not read.
    """
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None  # part, doc_id, text and signatures of the row that waits for its successor
        for rows, data, offsets in text_slices(batches, "text"):
            raw, sets = data.tobytes(), signature_sets(data, offsets)
            texts = [raw[first:last].decode() for first, last in zip(offsets, offsets[1:], strict=False)]
            pairs = []
            for part, guest, doc_id, text, signatures in zip(*[rows.column(n).to_pylist() for n in (0, 1, 3)], texts, sets, strict=True):
                if held is not None and held[0] == part:
                    pairs.append((held, text, signatures))
                held = None if guest else (part, doc_id, text, signatures)
            if pairs:
                yield _compared(pairs)

    return (_ordered_with_neighbour(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")), parts)
            .mapInArrow(compare, schema))


def _compared(pairs: list[tuple]) -> pa.RecordBatch:
    edited = []
    for (_, _, text, _), following, _ in pairs:
        half = len(text) // 2
        edited.append((text[:len(text) - half] + following[:half]).encode())
    sets = signature_sets(np.frombuffer(b"".join(edited), np.uint8), np.cumsum([0, *map(len, edited)]))
    return pa.record_batch({
        "doc_id": pa.array([held[1] for held, _, _ in pairs], pa.int64()),
        "n_chars": pa.array([len(held[2]) for held, _, _ in pairs], pa.int64()),
        "edited_sha256": [hashlib.sha256(text).hexdigest() for text in edited],
        "fingerprint": [fingerprint(held[3]) for held, _, _ in pairs],
        "edited_fingerprint": [fingerprint(signatures) for signatures in sets],
        "near_edited": [likeness(held[3], signatures) for (held, _, _), signatures in zip(pairs, sets, strict=True)],
        "near_next": [likeness(held[3], signatures) for held, _, signatures in pairs]})
