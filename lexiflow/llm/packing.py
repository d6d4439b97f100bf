"""Pack tokenized documents into training sequences under several limits at once.

Vector bin packing: a sequence has room for tokens, segments and loss-bearing tokens. The next piece is the one
whose demands, each measured against its limit, have the largest dot product with the room that is left. When
nothing fits, a piece is cut to fill the gap. Each task packs the rows it reads and holds only a pool of pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lexiflow.llm.byte_pairs import chunk_encoder
from lexiflow.llm.text_arrays import text_slices

END_ID = 1
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "loss_tokens long")
POOL = 512


class Packer:
    """Packs pieces of documents into sequences; `rows` collects the pieces placed so far."""

    def __init__(self, tokens: int, segments: int, loss_tokens: int, first_sequence: int):
        self.limits = np.array([tokens, segments, loss_tokens], float)
        self.sequence = first_sequence
        self.pieces: list[tuple] = []  # doc_id, ids of the document, start, end, where its loss begins
        self.rows: list[tuple] = []

    @staticmethod
    def _demand(piece: tuple) -> tuple[int, int, int]:
        _, _, start, end, loss_from = piece
        return end - start, 1, max(0, end - max(start, loss_from))

    def add(self, doc_id: int | None, ids: np.ndarray, loss_from: int) -> None:
        self.pieces.append((doc_id, ids, 0, len(ids), loss_from))
        if len(self.pieces) >= 2 * POOL:
            self.pack(POOL)

    def pack(self, leave: int) -> None:
        """Fill sequences until at most `leave` pieces are in the pool; with 0, close the last one too."""
        demands = np.array([self._demand(p) for p in self.pieces], float).reshape(-1, 3)
        while len(self.pieces) > leave or leave and demands[:, 0].max(initial=0) > self.limits[0]:
            if not leave and demands[:, 0].sum() < self.limits[0]:
                self._pack_rest()
                return
            room, offset = self.limits.copy(), 0
            while room[0] > 0 and room[1] > 0 and len(self.pieces):
                fits = (demands <= room).all(axis=1)
                fit = np.where(fits, (demands / self.limits) @ (room / self.limits), -1)
                if room[1] == 1:  # the last segment has to fill the sequence
                    fit[demands[:, 0] < room[0]] = -1
                best = int(fit.argmax())
                if fit[best] < 0:
                    best = int(demands[:, 0].argmax())
                doc_id, ids, start, end, loss_from = self.pieces[best]
                cut = int(min(end, start + room[0], max(start, loss_from) + room[2]))
                if cut == start:
                    break
                self._place(doc_id, ids, start, cut, loss_from, offset)
                offset += cut - start
                room -= self._demand((doc_id, ids, start, cut, loss_from))
                if cut < end:
                    self.pieces[best] = (doc_id, ids, cut, end, loss_from)
                    demands[best] = self._demand(self.pieces[best])
                else:
                    self.pieces[best], demands[best] = self.pieces[-1], demands[-1]
                    self.pieces.pop()
                    demands = demands[:-1]
            self.sequence += 1

    def _pack_rest(self) -> None:
        """What is left is less than a sequence: cut it into sequences whose lengths are powers of two."""
        left, offset = sum(p[3] - p[2] for p in self.pieces), 0
        size = 1 << left.bit_length() >> 1
        for doc_id, ids, start, end, loss_from in self.pieces:
            while start < end:
                cut = min(end, start + size - offset)
                self._place(doc_id, ids, start, cut, loss_from, offset)
                offset, left, start = offset + cut - start, left - (cut - start), cut
                if offset == size:
                    self.sequence, offset, size = self.sequence + 1, 0, 1 << left.bit_length() >> 1
        self.pieces = []

    def _place(self, doc_id, ids, start, end, loss_from, offset) -> None:
        self.rows.append((doc_id, start, end - start, ids[start:end].astype("<u4").tobytes(), len(ids),
                          self.sequence, offset, max(0, end - max(start, loss_from))))

    def take(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [()] * len(schema)
        self.rows = []
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, prompt: str | None = None, max_tokens: int = 2048,
                   max_segments: int = 1024, max_loss_tokens: int | None = None) -> DataFrame:
    """Place every token of every document (doc_id, text) into exactly one sequence.

    A document is the ids of its `prompt` column (if named; these tokens bear no loss), the ids of its text, and
    the end id. Returns a row for each piece: doc_id, start (the document's tokens before it), length, ids
    (little-endian 32-bit), doc_tokens, sequence_id, offset (its place in the sequence), loss_tokens.
    Sequences hold `max_tokens` tokens; the last of a task are powers of two, so none needs padding unless the
    limits on segments or loss force it. NULL and empty texts give the end id alone; equal rows are packed
    separately, an empty table gives no rows, and other columns of `docs` are not read. `tokenizer_file` must be
    readable where tasks run.
    """
    loss_limit = max_tokens if max_loss_tokens is None else max_loss_tokens
    schema = pa.schema([(name, pa.binary() if kind == "binary" else pa.int64())
                        for name, kind in (field.split() for field in PIECES.split(", "))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer_file)
        packer = Packer(max_tokens, max_segments, loss_limit, TaskContext.get().partitionId() << 40)
        for rows, data, offsets in text_slices(batches):
            ids, at = encoder.encode(data, offsets)
            before = None
            if prompt is not None:
                _, prompt_data, prompt_offsets = next(text_slices([rows], "prompt", 1 << 62))  # at most 256 rows
                before = encoder.encode(prompt_data, prompt_offsets)
            for n, doc_id in enumerate(rows.column(0).to_pylist()):
                lead = before[0][before[1][n]:before[1][n + 1]] if before else ids[:0]
                packer.add(doc_id, np.concatenate([lead, ids[at[n]:at[n + 1]], [np.uint32(END_ID)]]), len(lead))
            if packer.rows:
                yield packer.take(schema)
        packer.pack(0)
        if packer.rows:
            yield packer.take(schema)

    columns = ["doc_id", "text"] + ([docs[prompt].alias("prompt")] if prompt else [])
    return docs.select(*columns).mapInArrow(pack, PIECES)
