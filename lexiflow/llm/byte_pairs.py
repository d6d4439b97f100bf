"""Token ids of many texts at once, by the byte-level BPE of a `tokenizers` file at its default settings."""

from __future__ import annotations

import json
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from lexiflow.llm.text_arrays import RangeHashes

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_CHUNKS = 200_000

# A byte that can follow a space which begins a token: printable ASCII, or the first byte of a character in a
# range without white space.
_AFTER_SPACE = np.zeros(256, bool)
_AFTER_SPACE[0x21:0x7F] = True
_AFTER_SPACE[0xC3:0xF8] = True
_AFTER_SPACE[[0xE1, 0xE2, 0xE3]] = False


def _specification(path: str) -> dict:
    """The contents of a tokenizer file, which must split texts as byte-level BPE does, without changing them first:
    only then is known where tokens end."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    split = spec.get("pre_tokenizer") or {}
    if spec.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
        raise ValueError(f"{path} holds no plain byte-level BPE")
    return spec


def load_tokenizer(path: str) -> tuple[Tokenizer, list[str]]:
    """The tokenizer of a file and its added tokens, which it looks for before anything else."""
    added = [token["content"] for token in _specification(path).get("added_tokens", [])]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    return Tokenizer.from_file(path), added


def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The same tokenizer for many short texts, several times faster.

    The file writes the bytes that are not printable as the characters from U+0100 on.
    """
    spec = _specification(path)
    added = {token["content"]: token["id"] for token in spec.get("added_tokens", [])}
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in set(printable)]
    byte_of = {chr(byte): byte for byte in printable} | {chr(0x100 + n): byte for n, byte in enumerate(hidden)}
    ranks = {bytes(byte_of[char] for char in token): rank
             for token, rank in spec["model"]["vocab"].items() if token not in added}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


class ChunkEncoder:
    """Encodes many texts at once; a chunk (a space and what follows up to the next) is encoded when first met.

    Tokens end where a chunk ends, so the ids are those of the whole text. A space before the first character of an
    added token begins no chunk, as white space before such a token stays together. At most `KNOWN_CHUNKS` chunks are
    remembered.
    """

    def __init__(self, path: str):
        self.encoding = byte_level_encoding(path)
        self.added = sorted(self.encoding.special_tokens_set)
        self.after_space = _AFTER_SPACE.copy()
        self.after_space[[token.encode()[0] for token in self.added]] = False
        self.known: dict[int, bytes] = {}

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts back to back (uint32), and the n + 1 offsets of the texts in them."""
        starts, chunk, coded = self._chunks(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        pool, origin = np.frombuffer(b"".join(coded), np.uint32), np.cumsum(sizes) - sizes
        length = sizes[chunk]
        ends_at = np.cumsum(length)
        ids = pool[np.repeat(origin[chunk] - (ends_at - length), length) + np.arange(ends_at[-1])]
        return ids, np.append(0, ends_at)[np.searchsorted(starts, offsets)]

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Number of ids of each text."""
        starts, chunk, coded = self._chunks(data, offsets)
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        return np.diff(np.append(0, np.cumsum(sizes[chunk]))[np.searchsorted(starts, offsets)])

    def _chunks(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Starts of all chunks, the number of the distinct chunk that each is, and the ids of the distinct chunks."""
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), []
        begins = np.zeros(len(data), bool)
        begins[:-1] = (data[:-1] == 0x20) & self.after_space[data[1:]]
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        hashes, sample, chunk = np.unique(RangeHashes(data).ranges(starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_CHUNKS:
            self.known.clear()
        raw, coded = data.tobytes(), []
        for key, first, last in zip(hashes.tolist(), starts[sample].tolist(), ends[sample].tolist(), strict=True):
            ids = self.known.get(key)
            if ids is None:
                ids = self.known[key] = np.array(self._ids(raw[first:last].decode()), np.uint32).tobytes()
            coded.append(ids)
        return starts, chunk, coded

    def _ids(self, text: str) -> list[int]:
        if any(token in text for token in self.added):
            return self.encoding.encode(text, allowed_special="all")
        return self.encoding.encode_ordinary(text)


_encoders: dict[str, ChunkEncoder] = {}


def chunk_encoder(path: str) -> ChunkEncoder:
    """One encoder for each file and Python worker."""
    if path not in _encoders:
        _encoders[path] = ChunkEncoder(path)
    return _encoders[path]
