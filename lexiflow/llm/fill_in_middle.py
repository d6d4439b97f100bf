"""Turn documents into fill-in-the-middle examples: a prefix, a suffix, and the middle to be written between them.

Cuts fall between words, so a text's words have to be counted before its cuts are known. A rolling hash cuts texts into
chunks where their content says so, and a cache keeps a summary of each chunk: how many words end in it, and whether
words run over its borders. Passages that documents share are counted once; sums of summaries tell which chunk holds a
cut, and only that chunk is read again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.text_arrays import NOT_SPACE, RangeHashes, mix, text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = tuple(mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
WINDOW = 32  # bytes that decide whether a chunk ends after them
CHUNK_BITS = 10  # chunks of 1024 bytes on average
CLOSE = 64  # a chunk ends at none but the first of places nearer than this
CACHE_BYTES = 1 << 24

EXAMPLES = "doc_id {}, n_words long, form string, prefix_chars long, middle_chars long, text string"


@dataclass
class ChunkCache:
    """Summaries of chunks by their hash, each with the chunk's bytes, so that a hash shared by chance does no harm.

    A summary is: words that end before a white space within the chunk, whether the chunk begins with white space,
    whether it ends within a word, and its characters.
    """

    most_bytes: int = CACHE_BYTES
    known: dict[int, tuple[bytes, tuple[int, bool, bool, int]]] = field(default_factory=dict)
    size: int = 0
    shared: int = 0  # chunks that were not read, as their summary was known

    def summary(self, key: int, chunk: bytes) -> tuple[int, bool, bool, int]:
        entry = self.known.get(key)
        if entry and entry[0] == chunk:
            self.shared += 1
            return entry[1]
        data = np.frombuffer(chunk, np.uint8)
        word = NOT_SPACE[data]
        found = (int(np.count_nonzero(word[:-1] & ~word[1:])), not word[0], bool(word[-1]), int(np.count_nonzero((data & 0xC0) != 0x80)))
        if self.size + len(chunk) > self.most_bytes:
            self.known.clear()
            self.size = 0
        self.known[key] = chunk, found
        self.size += len(chunk)
        return found


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the chunks of all texts start; equal passages have equal chunks, but for their first and last ones."""
    ends = np.flatnonzero(mix(RangeHashes(data).windows(WINDOW)) >> np.uint64(64 - CHUNK_BITS) == 0) + WINDOW
    ends = ends[np.append(True, np.diff(ends) >= CLOSE)[:len(ends)]]
    return np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], ends[ends < len(data)]]))


class WordCuts:
    """The words of many texts, as summaries of their chunks.

    A word includes the white space before it; white space at the end of a text counts as one more.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, cache: ChunkCache):
        self.data, self.offsets = data, offsets
        self.starts = chunk_starts(data, offsets)
        self.ends = np.append(self.starts[1:], len(data))[:len(self.starts)]
        hashes = RangeHashes(data).ranges(self.starts, self.ends)
        _, sample, chunk = np.unique(hashes, return_index=True, return_inverse=True)
        raw = data.tobytes()
        distinct = [cache.summary(key, raw[first:last]) for key, first, last in zip(
            hashes[sample].tolist(), self.starts[sample].tolist(), self.ends[sample].tolist(), strict=True)]
        inner, space_first, word_last, chars = np.array(distinct, np.int64).reshape(-1, 4)[chunk].T
        self.first = np.searchsorted(self.starts, offsets)  # chunk that each text begins with
        # A word that ends where a chunk ends is counted in the next one, or at the end of its text.
        self.over = np.zeros(len(self.starts), np.int64)
        self.over[1:] = word_last[:-1] & space_first[1:]
        self.over[self.first[:-1][np.diff(offsets) > 0]] = 0
        self.words = np.append(0, np.cumsum(inner + self.over))
        self.chars = np.append(0, np.cumsum(chars))
        self.word_last = word_last

    def count(self, text: int) -> int:
        first, last = self.first[text], self.first[text + 1]
        return int(self.words[last] - self.words[first]) + int(last > first)  # the last word, or white space at the end

    def cut(self, text: int, words: int) -> tuple[int, int]:
        """Bytes and characters that the first `words` words of a text take."""
        first, last = int(self.first[text]), int(self.first[text + 1])
        if words == 0:
            return 0, 0
        if words == self.count(text):
            return int(self.offsets[text + 1] - self.offsets[text]), int(self.chars[last] - self.chars[first])
        wanted = self.words[first] + words
        chunk = int(np.searchsorted(self.words, wanted)) - 1
        nth = int(wanted - self.words[chunk] - self.over[chunk])
        data = self.data[self.starts[chunk]:self.ends[chunk]]
        word = NOT_SPACE[data]
        at = int(np.flatnonzero(word[:-1] & ~word[1:])[nth - 1]) + 1 if nth else 0
        chars = self.chars[chunk] - self.chars[first] + np.count_nonzero((data[:at] & 0xC0) != 0x80)
        return int(self.starts[chunk] - self.offsets[text]) + at, int(chars)


def fill_in_middle(docs: DataFrame, share: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """Every document as a training example: doc_id, n_words, form, prefix_chars, middle_chars, text.

    Of 100 documents about `share` are cut at two places drawn from a hash of `seed` and doc_id. Of these, about
    `suffix_first` in 100 become `<S>`suffix`<P>`prefix`<M>`middle (form spm), the others `<P>`prefix`<S>`suffix`<M>`middle
    (psm). The rest stays as it is (plain), as do empty texts (NULL is one) and texts that hold one of the marks.
    A NULL doc_id hashes as no digits, repeated rows give equal rows, an empty table none, and other columns are not read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = ChunkCache()
        for rows, data, offsets in text_slices(batches):
            cuts, raw, out = WordCuts(data, offsets, cache), data.tobytes(), []
            for n, doc_id in enumerate(rows.column(0).to_pylist()):
                text, words = raw[offsets[n]:offsets[n + 1]], cuts.count(n)
                digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
                one, other, chosen, order = (int.from_bytes(digest[at:at + 4], "big") for at in (0, 4, 8, 12))
                if not text or chosen % 100 >= share or any(mark in text for mark in MARKS):
                    out.append((words, "plain", None, None, text))
                    continue
                low, high = sorted((one % (words + 1), other % (words + 1)))
                (a, prefix_chars), (b, chars) = cuts.cut(n, low), cuts.cut(n, high)
                parts = {MARKS[0]: text[:a], MARKS[1]: text[b:], MARKS[2]: text[a:b]}
                form, marks = ("spm", (1, 0, 2)) if order % 100 < suffix_first else ("psm", (0, 1, 2))
                out.append((words, form, prefix_chars, chars - prefix_chars, b"".join(MARKS[m] + parts[MARKS[m]] for m in marks)))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(column, kind) for column, kind in zip(zip(*out, strict=True), kinds, strict=True)]
            yield pa.record_batch([rows.column(0), *columns[:4], columns[4].cast(pa.string())],
                                  names=["doc_id", "n_words", "form", "prefix_chars", "middle_chars", "text"])

    return docs.select("doc_id", "text").mapInArrow(transform, EXAMPLES.format(id_type))


def original_text(text: Column, form: Column) -> Column:
    """The document behind an example of `fill_in_middle`."""
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}")  # empty, then the parts in their order
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(text))
