"""Exact token counts, also of documents too long for one call of the tokenizer.

A huge document is cut into overlapping pieces that are encoded apart. The tokenizer first splits a text into words by
a pattern that looks ahead only a little, so once two neighbouring pieces start a word at the same byte, with enough
text after it, they agree from there on: that place is a joint, and each token counts in one piece only. Documents with
a joint missing are cut again with wider overlaps, up to the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.byte_pairs import chunk_encoder, load_tokenizer
from lexiflow.llm.text_arrays import text_slices
from lexiflow.session import materialize

PIECE_BYTES = 1 << 16
OVERLAP_BYTES = 512
WIDEN = 16
PLACES = 16  # that a piece offers for a joint

_JOINTS = pa.list_(pa.struct([("joint", pa.int64()), ("at", pa.int64()), ("surplus", pa.int64())]))
_tokenizers: dict[str, tuple] = {}


def count_tokens(docs: DataFrame, tokenizer_file: str, piece_bytes: int = PIECE_BYTES, overlap_bytes: int = OVERLAP_BYTES) -> DataFrame:
    """Tokens of every document's whole text: doc_id, n_bytes (of UTF-8), n_tokens.

    The counts are those of `tokenizers` at its default settings without special tokens around the text. NULL and
    empty texts have none. Repeated rows get a row each, an empty table none, and columns besides doc_id and text are
    not read. `tokenizer_file` must be readable where tasks run.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    huge = F.octet_length("text") > piece_bytes + overlap_bytes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer_file)
        for rows, data, offsets in text_slices(batches):
            yield pa.record_batch([rows.column(0), pa.array(np.diff(offsets)), pa.array(encoder.count(data, offsets))],
                                  names=["doc_id", "n_bytes", "n_tokens"])

    short = texts.filter(~huge).mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
    long = texts.filter(huge).withColumn("digest", F.unhex(F.sha2("text", 256)))
    counts = count_long_texts(long.select("digest", "text"), tokenizer_file, piece_bytes, overlap_bytes)
    return short.unionByName(long.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest")
                             .join(counts, "digest").drop("digest"))


def count_long_texts(texts: DataFrame, tokenizer_file: str, piece_bytes: int, overlap_bytes: int) -> DataFrame:
    """digest, n_tokens for each distinct text (digest, text), from pieces that all tasks share."""
    done = []
    while True:
        pieces = materialize(_encoded_pieces(texts, tokenizer_file, piece_bytes, overlap_bytes))
        # A place counts if the pieces on both sides have it; the first of each joint is taken.
        places = pieces.select("digest", F.inline("joints")).groupBy("digest", "joint", "at").agg(
            F.sum("surplus").alias("surplus"), F.count("*").alias("sides")).filter("sides = 2")
        joints = places.groupBy("digest", "joint").agg(F.min_by("surplus", "at").alias("surplus"))
        found = (pieces.select("digest", F.lit(1).alias("pieces"), F.lit(0).alias("joints"), "n_tokens")
                 .unionByName(joints.select("digest", F.lit(0).alias("pieces"), F.lit(1).alias("joints"), (-F.col("surplus")).alias("n_tokens")))
                 .groupBy("digest").agg(F.sum("pieces").alias("pieces"), F.sum("joints").alias("joints"), F.sum("n_tokens").alias("n_tokens")))
        found = materialize(found)
        done.append(found.filter("joints = pieces - 1").select("digest", "n_tokens"))
        open_texts = found.filter("joints < pieces - 1").select("digest")
        if open_texts.isEmpty():
            return reduce(DataFrame.unionByName, done)
        overlap_bytes *= WIDEN
        piece_bytes = max(piece_bytes, overlap_bytes)
        texts = texts.join(open_texts, "digest", "left_semi")


def _encoded_pieces(texts: DataFrame, tokenizer_file: str, piece_bytes: int, overlap_bytes: int) -> DataFrame:
    """digest, n_tokens and places for joints of every piece; equal texts share their pieces.

    Joint n lies in the bytes that pieces n - 1 and n share. Its `surplus` is the tokens of a piece that the other one
    counts: for the left piece those after the place, for the right one those before it.
    """
    raw = F.encode("text", "UTF-8")
    last = F.greatest(F.lit(0), F.ceil((F.octet_length("text") - overlap_bytes) / piece_bytes) - 1).cast("int")
    cut = F.transform(F.sequence(F.lit(0), last), lambda n: F.struct(
        n.alias("piece"), (n == last).alias("is_last"), F.substring(raw, n * piece_bytes + 1, F.lit(piece_bytes + overlap_bytes)).alias("raw")))
    pieces = texts.select("digest", F.inline(cut)).dropDuplicates(["digest", "piece"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _tokenizers:
            _tokenizers[tokenizer_file] = load_tokenizer(tokenizer_file)
        tokenizer, added = _tokenizers[tokenizer_file]
        ahead = max(map(len, added), default=0) + 1  # what follows may still change a word this close to the end
        for batch in batches:
            for digest, piece, is_last, raw in zip(*(batch.column(n) for n in range(4)), strict=True):
                total, joints = _places(tokenizer, raw.as_py(), piece.as_py(), is_last.as_py(), piece_bytes, overlap_bytes, ahead)
                yield pa.record_batch([pa.array([digest.as_py()], pa.binary()), pa.array([total], pa.int64()), pa.array([joints], _JOINTS)],
                                      names=["digest", "n_tokens", "joints"])

    return pieces.mapInArrow(encode, "digest binary, n_tokens long, joints array<struct<joint: long, at: long, surplus: long>>")


def _places(tokenizer, raw: bytes, piece: int, is_last: bool, piece_bytes: int, overlap_bytes: int, ahead: int) -> tuple[int, list[dict]]:
    """Number of tokens of a piece, and the first places from the middle of either overlap on where a word starts."""
    data = np.frombuffer(raw, np.uint8)
    whole = np.flatnonzero((data & 0xC0) != 0x80)  # first bytes of characters; a piece may begin or end within one
    begin = int(whole[0]) if len(whole) else 0
    text = raw[begin:].decode(errors="ignore")
    encoding = tokenizer.encode(text, add_special_tokens=False)
    words, offsets = np.array(encoding.word_ids, np.int64), encoding.offsets
    token = np.flatnonzero(np.append(True, words[1:] != words[:-1]))[:len(words)]  # first tokens of words
    starts = np.array([offsets[n][0] for n in token.tolist()], np.int64)
    sure = starts <= len(text) - ahead if not is_last else np.ones(len(starts), bool)
    token, at = token[sure], whole[starts[sure]] + piece * piece_bytes
    joints = []
    for joint, surplus in ((piece, token), (piece + 1, len(words) - token)):
        if joint == 0 or joint > piece and is_last:
            continue
        first = int(np.searchsorted(at, joint * piece_bytes + overlap_bytes // 2))
        inside = slice(first, first + int(np.sum(at[first:first + PLACES] < joint * piece_bytes + overlap_bytes)))
        joints += [{"joint": joint, "at": a, "surplus": s} for a, s in zip(at[inside].tolist(), surplus[inside].tolist(), strict=True)]
    return len(words), joints
