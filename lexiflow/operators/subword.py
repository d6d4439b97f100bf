"""Uncased WordPiece encoding and decoding.

Text is lower-cased, accents are stripped (canonical decomposition with combining marks dropped, compiled
once into a `translate` table plus a mark-removing expression) and split at white space and around every
punctuation or symbol character. Each distinct word of a batch is then encoded once, by the longest piece that matches
at each place from the first character on. A word that cannot be covered, or is longer than 100 characters, becomes one
[UNK].

The piece table is a tokenizer's, so it is sent to every task; texts are encoded and decoded where they are.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.functions.lookup import as_lists, list_items
from lexiflow.functions.text import WHITE_SPACE
from lexiflow.operators.embeddings import pool_items

MAX_WORD_CHARS = 100
CONTINUATION = "##"
WORD_PATTERN = f"[\\p{{P}}\\p{{S}}]|[^\\p{{P}}\\p{{S}}{WHITE_SPACE}]+"


@lru_cache(maxsize=None)
def accent_table() -> tuple[str, str]:
    """(from, to) for `translate`: code points whose canonical decomposition, without combining marks, is a
    single different character."""
    src, dst = [], []
    for cp in range(0x80, 0x30000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if unicodedata.category(c) != "Mn")
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def strip_accents(text: Column) -> Column:
    src, dst = accent_table()
    return F.regexp_replace(F.translate(text, src, dst), r"\p{Mn}", "")


def basic_words(text: Column) -> Column:
    """Lower-cased, accent-stripped words and single punctuation or symbol characters."""
    return F.regexp_extract_all(strip_accents(F.lower(text)), F.lit(WORD_PATTERN), 0)


def special_ids(pieces: DataFrame, names: list[str]) -> dict[str, int]:
    rows = pieces.filter(F.col("piece").isin(names)).collect()
    return {r["piece"]: int(r["piece_id"]) for r in rows}


def piece_ids(words: Column, pieces: DataFrame, unk_id: int) -> Column:
    """The WordPiece ids of an array of words, one word's after the other's."""
    known = dict(zip(*pieces.select("piece", F.col("piece_id").cast("int")).toArrow().to_pydict().values(), strict=True))
    longest = max((len(piece.removeprefix(CONTINUATION)) for piece in known), default=1)

    def of_word(word: str) -> list[int]:
        ids, start = [], 0
        while start < len(word) <= MAX_WORD_CHARS:
            for end in range(min(len(word), start + longest), start, -1):
                found = known.get(CONTINUATION + word[start:end] if start else word[:end])
                if found is not None:
                    break
            else:
                return [unk_id]
            ids.append(found)
            start = end
        return ids or [unk_id]

    @F.arrow_udf("array<int>")
    def encoded(lists: pa.Array) -> pa.Array:
        items, offsets = list_items(lists)
        items = items.dictionary_encode()
        codes = pa.array([of_word(word) for word in items.dictionary.to_pylist()], pa.list_(pa.int32())).take(items.indices)
        ids, ends = list_items(codes)
        return as_lists(ends[offsets], ids, lists)

    return encoded(words)


def encoder_inputs(docs: DataFrame, key: str, text: str, pieces: DataFrame, max_len: int = 512,
                   others: Sequence[str] = ()) -> DataFrame:
    """key, others, input_ids, attention_mask, token_type_ids: [CLS], the first max_len - 2 piece ids, [SEP], then
    zeros to max_len. `others` are columns of `docs` to keep."""
    sp = special_ids(pieces, ["[UNK]", "[CLS]", "[SEP]", "[PAD]"])
    # A word has at least one piece, so later words could not be among the pieces kept.
    found = piece_ids(F.slice(basic_words(F.col(text)), 1, max_len - 2), pieces, sp["[UNK]"])
    body = F.slice(F.coalesce(found, F.array().cast("array<int>")), 1, max_len - 2)
    ids = F.concat(F.array(F.lit(sp["[CLS]"])), body, F.array(F.lit(sp["[SEP]"])))
    pad = sp.get("[PAD]", 0)
    out = docs.select(key, *others, ids.alias("_ids"))
    return out.select(
        key, *others,
        F.concat("_ids", F.array_repeat(F.lit(pad), F.lit(max_len) - F.size("_ids"))).alias("input_ids"),
        F.concat(F.array_repeat(F.lit(1), F.size("_ids")),
                 F.array_repeat(F.lit(0), F.lit(max_len) - F.size("_ids"))).alias("attention_mask"),
        F.array_repeat(F.lit(0), max_len).alias("token_type_ids"))


def pooled_piece_vectors(docs: DataFrame, key: str, text: str, pieces: DataFrame, vectors: DataFrame, dim: int,
                         out: str = "hidden") -> DataFrame:
    """key, out: the mean, then the elementwise maximum, of pretrained vectors over all pieces of a whole text.

    A piece that begins a word has the vector of its token in `vectors` (token, vector); continuations and pieces
    without a vector are left out. Texts without any vector get zeros.
    """
    ids = piece_ids(basic_words(F.col(text)), pieces, special_ids(pieces, ["[UNK]"])["[UNK]"])
    known = pieces.join(vectors, F.col("piece") == F.col("token")).select(F.col("piece_id").cast("int"), "vector")
    return pool_items(docs.select(key, ids.alias("ids")), key, "ids", known, dim, out).select(key, out)


def decode(docs: DataFrame, key: str, ids: str, pieces: DataFrame, out: str = "text") -> DataFrame:
    """key, out: ids without [PAD], [CLS] and [SEP] mapped to pieces, space-joined, continuations merged."""
    table = pieces.filter(~F.col("piece").isin("[PAD]", "[CLS]", "[SEP]")).select(F.col("piece_id").cast("int"), "piece").toArrow()
    known, names = (column.combine_chunks() for column in table.columns)

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        items, offsets = list_items(lists)
        at = pc.index_in(items, value_set=known)
        kept = np.append(0, np.cumsum(at.is_valid().to_numpy(zero_copy_only=False)))
        return pc.binary_join(as_lists(kept[offsets], names.take(at.drop_null()), lists), " ")

    joined = F.coalesce(decoded(F.col(ids).cast("array<int>")), F.lit(""))
    return docs.select(key, F.replace(joined, F.lit(" " + CONTINUATION), F.lit("")).alias(out))
