"""Remove passages that stand in an earlier document too, whatever the words or lines around them.

A passage of `length` bytes has an anchor: the least hash of the short byte runs in it. Passages next to each other
with one anchor make a span. Equal passages have equal anchors, so spans of different text can only overlap where
their anchor is the same. This leaves three steps:

1. Spans meet by anchor as hashes. Of equal spans the earliest document keeps its own. Where an anchor has spans of
   different texts, the text of one of each kind is looked at.
2. These texts meet in blocks by anchor. A block's Burrows-Wheeler transform is searched breadth first: extending
   intervals backwards finds the common prefixes of neighbouring suffixes by increasing length, and stops at `length`.
   Suffixes that no shorter common prefix parts begin with the same passage.
3. Each document loses what was found in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.text_arrays import RangeHashes, free_name, mix, text_slices

LENGTH = 50
ANCHOR_BYTES = 20
EXCHANGE_BYTES = 15_000_000  # text whose hashes meet in one task
OFFER_BYTES = 8_000_000  # text that a task reads before it offers the spans
BLOCK_BYTES = 4_000_000  # text for each block; about a fifth of it is looked at
HOT_SPANS = 10_000  # different texts around one anchor (under 1 MB), from which on they meet passage by passage, in many times the room
_END = 0xFF  # in no UTF-8 text


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if done < width else values


def anchored_spans(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Start, end, anchor, hash and text index of every span."""
    if len(data) < length:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64, np.int64))
    hashes, short = RangeHashes(data), min(ANCHOR_BYTES, length)
    anchors = _sliding_least(mix(hashes.windows(short)), length - short + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = text[:len(anchors)] == text[length - 1:]  # passages within one text
    change = np.append(True, (anchors[1:] != anchors[:-1]) | (text[1:len(anchors)] != text[:len(anchors) - 1]) | (whole[1:] != whole[:-1]))
    first = np.flatnonzero(change)
    last = np.append(first[1:], len(anchors)) - 1
    first, last = first[whole[first]], last[whole[first]]
    return first, last + length, anchors[first], hashes.ranges(first, last + length) >> np.uint64(16), text[first]


def _packed(hashes: np.ndarray) -> bytes:
    """48-bit hashes in six bytes each; together with their anchors they tell spans apart."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpacked(parts: list[bytes]) -> np.ndarray:
    packed = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, 6)
    return np.pad(packed, ((0, 0), (0, 2))).reshape(-1).view("<u8")


def _grouped(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by the keys, and where in it the first key or any key before the last changes."""
    order = np.lexsort(keys[::-1])
    changes = np.zeros(len(order), bool)
    changes[:1] = True
    for key in keys[:-1]:
        ordered = key[order]
        changes[1:] |= ordered[1:] != ordered[:-1]
    return order, changes


def _list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), values)


def _planes(values: np.ndarray) -> bytes:
    """Numbers as all their first bytes, then all their second bytes and so on: where most are small, Spark's
    compression leaves little more than the first."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _from_planes(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(size, -1).T).reshape(-1).view(kind)


def _owners(text: np.ndarray, ids: np.ndarray, keys: np.ndarray) -> dict[str, bytes]:
    """The texts (sorted) that spans belong to, in little room: steps from id to id, keys where they are not the id,
    and the number of spans of each text."""
    first = np.flatnonzero(np.append(True, text[1:] != text[:-1])[:len(text)])
    own = text[first]
    return {"ids": _planes(np.diff(ids[own], prepend=0)), "keys": _planes(keys[own] - ids[own]),
            "counts": _planes(np.diff(np.append(first, len(text))).astype(np.uint32))}


def _owned(row: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The id and key of each span."""
    ids, counts = np.cumsum(_from_planes(row["ids"], np.int64)), _from_planes(row["counts"], np.uint32)
    return np.repeat(ids, counts), np.repeat(ids + _from_planes(row["keys"], np.int64), counts)


def _read_spans(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Key and id of texts by rising id, and anchor, hash and text of their spans, for `OFFER_BYTES` of text at a time."""
    read, size, texts = [], 0, 0
    for rows, data, offsets in text_slices(batches):
        if size and size + len(data) > OFFER_BYTES:
            yield _by_id(read)
            read, size, texts = [], 0, 0
        _, _, anchors, spans, text = anchored_spans(data, offsets, length)
        read.append((rows.column(0).to_numpy(), rows.column(1).to_numpy(), anchors, spans, text + texts))
        size, texts = size + len(data), texts + rows.num_rows
    if read:
        yield _by_id(read)


def _by_id(read: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    keys, ids, anchors, spans, text = (np.concatenate(column) for column in zip(*read, strict=True))
    order = np.lexsort((keys, ids))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return keys[order], ids[order], anchors, spans, place[text]


_OFFERS = "exchange long, sure boolean, anchors binary, spans binary, ids binary, keys binary, counts binary"


def _offer_spans(length: int, exchanges: int):
    """Step 1 in a task that reads texts: each kind of span once, for its earliest document among those read together.
    Spans of later documents are sure to go; they travel in one row, as they meet no others."""
    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids, anchors, spans, text in _read_spans(batches, length):
            order, new = _grouped(anchors, spans, text)
            anchors, spans, text = anchors[order], spans[order], text[order]
            later = ids[text] > ids[text[np.flatnonzero(new)]][np.cumsum(new) - 1] if len(text) else new
            sure = np.flatnonzero(later)
            sure = sure[np.argsort(text[sure], kind="stable")]
            to = ((anchors >> np.uint64(32)) % np.uint64(exchanges)).astype(np.int64)
            sent = np.flatnonzero(new)
            sent = sent[np.lexsort((text[sent], to[sent]))]
            out = [{"exchange": int(to[part[0]]), "sure": False, "anchors": anchors[part].astype(np.uint32).tobytes(),
                    "spans": _packed(spans[part]), **_owners(text[part], ids, keys)} for part in _parts(to[sent], sent)]
            if len(sure):
                out.append({"exchange": int(to[sure[0]]), "sure": True, "anchors": b"", "spans": _packed(spans[sure]),
                            **_owners(text[sure], ids, keys)})
            yield from pa.Table.from_pylist(out, _OFFER_TYPES).to_batches()
    return offer


_OFFER_TYPES = pa.schema([("exchange", pa.int64()), ("sure", pa.bool_()),
                          *((name, pa.binary()) for name in ("anchors", "spans", "ids", "keys", "counts"))])


def _parts(sorted_keys: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
    """The values of each key."""
    return np.split(values, np.flatnonzero(sorted_keys[1:] != sorted_keys[:-1]) + 1) if len(values) else []


def _settle(table: pa.Table, hot_spans: int) -> pa.Table:
    """Step 1 where hashes meet: for each text key the spans to remove, and those whose text has to be looked at
    (open, or hot if their anchor has very many). A span's verdict stands in the two bits above its hash."""
    rows = table.to_pylist()
    offered, sure = [row for row in rows if not row["sure"]], [row for row in rows if row["sure"]]
    out = [(_owned(row)[1], _unpacked([row["spans"]]).astype(np.int64)) for row in sure]
    if offered:
        anchors = np.frombuffer(b"".join(row["anchors"] for row in offered), np.uint32)
        spans = _unpacked([row["spans"] for row in offered])
        ids, keys = (np.concatenate(column) for column in zip(*map(_owned, offered), strict=True))
        order, new = _grouped(anchors, spans, ids)
        anchors, spans, ids, keys = anchors[order], spans[order], ids[order], keys[order]
        earliest = ids[np.flatnonzero(new)][np.cumsum(new) - 1]
        place = np.cumsum(np.append(True, anchors[1:] != anchors[:-1])) - 1
        kinds = np.bincount(place, new)[place]
        verdict = np.where(ids > earliest, 0, np.where(kinds > hot_spans, 2, np.where(kinds > 1, 1, 3)))
        known = verdict < 3
        out.append((keys[known], spans[known].astype(np.int64) | verdict[known] << 48))
    return pa.table({name: np.concatenate([part[n] for part in out]) for n, name in enumerate(("key", "span"))})


_PIECES = "block int, key long, doc_id long, version int, start int, finish int, piece binary"


def _cut_pieces(length: int, blocks: int):
    """Step 2 in a task that reads texts with their verdicts: ranges to remove, and pieces of text to look at."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            keys, ids, versions = (rows.column(name).to_numpy() for name in ("key", "doc_id", "version"))
            sizes, found = rows.column("found").value_lengths().to_numpy(), rows.column("found").flatten().to_numpy()
            asked, verdicts = found & (1 << 48) - 1, found >> 48
            first, end, anchors, spans, text = anchored_spans(data, offsets, length)
            salt = mix(np.arange(1, len(sizes) + 1, dtype=np.uint64))  # a span counts for its own text only
            asked = asked.view(np.uint64) + np.repeat(salt, sizes)
            order = np.argsort(asked, kind="stable")
            asked, verdicts = asked[order], verdicts[order]
            own = spans + salt[text]
            at = np.minimum(np.searchsorted(asked, own), max(0, len(asked) - 1))
            verdict = np.where(asked[at] == own, verdicts[at], 3) if len(asked) else np.full(len(own), 3)

            raw, begin = data.tobytes(), offsets[text]
            sure = np.flatnonzero(verdict == 0)
            sure_first, sure_end = _merged(first[sure], end[sure], text[sure])
            owner = np.searchsorted(offsets, sure_first, "right") - 1
            out = [(np.abs(keys[owner]) % blocks, owner, sure_first - offsets[owner], sure_end - offsets[owner], [None] * len(owner))]
            some = np.flatnonzero(verdict == 1)
            out.append(((anchors[some] % np.uint64(blocks)).astype(np.int64), text[some], first[some] - begin[some], end[some] - begin[some],
                        [raw[a:b] for a, b in zip(first[some].tolist(), end[some].tolist(), strict=True)]))
            hot = np.flatnonzero(verdict == 2)
            if len(hot):
                out += _cut_passages(data, raw, offsets, first[hot], end[hot], text[hot], keys, ids, length, blocks)
            block, of, start, finish = (np.concatenate([part[n] for part in out]) for n in range(4))
            yield pa.record_batch({
                "block": pa.array(block.astype(np.int32)), "key": keys[of], "doc_id": ids[of], "version": versions[of],
                "start": start.astype(np.int32), "finish": finish.astype(np.int32), "piece": pa.array(sum((part[4] for part in out), []), pa.binary())})
    return cut


def _cut_passages(data, raw, offsets, first, end, text, keys, ids, length, blocks) -> list[tuple]:
    """Each passage of hot spans on its own, to the block of its own hash: equal ones still meet, and the others
    spread. Of equal passages in the slice only the earliest document's goes; later ones are removed at once."""
    sizes = end - first - length + 1
    places = np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    text = np.repeat(text, sizes)
    hashes = mix(RangeHashes(data).windows(length)[places])
    order, new = _grouped(hashes, ids[text])
    places, text, hashes = places[order], text[order], hashes[order]
    later = ids[text] > ids[text[np.flatnonzero(new)]][np.cumsum(new) - 1]
    sure_first, sure_end = _merged(*(lambda a, t: (a, a + length, t))(*(x[np.argsort(places[later])] for x in (places[later], text[later]))))
    owner = np.searchsorted(offsets, sure_first, "right") - 1
    sent = ~later
    places, text, hashes = places[sent], text[sent], hashes[sent]
    return [(np.abs(keys[owner]) % blocks, owner, sure_first - offsets[owner], sure_end - offsets[owner], [None] * len(owner)),
            ((hashes % np.uint64(blocks)).astype(np.int64), text, places - offsets[text], places - offsets[text] + length,
             [raw[a:a + length] for a in places.tolist()])]


def _merged(first: np.ndarray, end: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges sorted by their start, joined where they touch within one owner."""
    if not len(first):
        return first, end
    reach = np.maximum.accumulate(end)  # owners follow each other, so ends of one never pass into the next
    begins = np.flatnonzero(np.append(True, (first[1:] > reach[:-1]) | (owner[1:] != owner[:-1])))
    return first[begins], np.maximum.reduceat(end, begins)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of `text` in the order of their first `depth` bytes at least, by prefix doubling."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    rank = np.zeros(len(text), np.uint64)
    for place in range(8):
        rank = rank << np.uint64(8) | padded[place:place + len(text)]
    known = 8
    while True:
        order = np.argsort(rank, kind="stable")
        ordered = rank[order]
        dense = np.cumsum(np.append(True, ordered[1:] != ordered[:-1])[:len(order)])
        if known >= depth or not len(order) or dense[-1] == len(order):
            return order
        place = np.zeros(len(text) + known, np.uint64)
        place[order] = dense
        rank = place[:len(text)] << np.uint64(32) | place[known:known + len(text)]
        known *= 2


def common_prefix_breaks(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Where suffixes next to each other in `order` share fewer than `length` bytes.

    A break between suffixes that share l bytes breaks, for each byte standing before the suffixes after it, the
    suffixes that are longer by this byte: these share l + 1 bytes. So breaks appear by increasing length, each once,
    and the search ends with those of length - 1.
    """
    before = text[order - 1]  # the transform: the byte before each suffix (the last byte before the first)
    by_byte = np.argsort(before, kind="stable")
    longer = np.empty(len(order), np.int64)  # where the suffix longer by one byte stands
    longer[by_byte] = np.arange(len(order))
    ordered = before[by_byte]
    previous = np.full(len(order), -1)  # the last place before with the same byte
    same = np.flatnonzero(ordered[1:] == ordered[:-1]) + 1
    previous[by_byte[same]] = by_byte[same - 1]
    breaks = np.zeros(len(order), bool)
    new = np.zeros(min(1, len(order)), np.int64)
    for shared in range(-1, length):
        if shared >= 0:
            if not len(new):
                break
            known = np.flatnonzero(breaks)
            ends = np.append(known, len(order))[np.searchsorted(known, new, "right")]
            sizes = ends - new
            inside = np.repeat(new - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            target = longer[inside[previous[inside] < np.repeat(new, sizes)]]
            new = np.sort(target[~breaks[target]])
        breaks[new] = True
    return breaks


def _search_block(length: int):
    """Step 2 where texts meet: the ranges of each text that an earlier document has too."""
    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        keys, ids, versions, starts, finishes = (table.column(n).to_numpy() for n in ("key", "doc_id", "version", "start", "finish"))
        pieces = table.column("piece")
        shown = np.flatnonzero(pieces.is_valid().to_numpy())
        sure = np.flatnonzero(~pieces.is_valid().to_numpy())
        texts = pieces.drop_null().to_pylist()
        out = [(sure, starts[sure], finishes[sure])]
        if texts:
            text = np.frombuffer(bytes([_END]).join(texts) + bytes([_END]), np.uint8)
            sizes = np.array([len(t) for t in texts]) + 1
            begin = np.cumsum(sizes) - sizes
            piece = np.repeat(np.arange(len(texts)), sizes)
            order = suffix_order(text, length)
            group = np.cumsum(common_prefix_breaks(text, order, length)) - 1
            whole = (begin + sizes - 1)[piece[order]] - order >= length  # the passage ends within its piece
            order, group = order[whole], group[whole]
            doc = ids[shown[piece[order]]]
            begins = np.flatnonzero(np.append(True, group[1:] != group[:-1])[:len(group)])
            earliest = np.repeat(np.minimum.reduceat(doc, begins), np.diff(np.append(begins, len(doc)))) if len(doc) else doc
            at = np.sort(order[doc > earliest])
            first, end = _merged(at, at + length, piece[at])
            of = piece[first]
            out.append((shown[of], first - begin[of] + starts[shown[of]], end - begin[of] + starts[shown[of]]))
        row, start, finish = (np.concatenate([part[n] for part in out]) for n in range(3))
        return pa.table({"key": keys[row], "version": versions[row], "start": start.astype(np.int32), "finish": finish.astype(np.int32)})
    return search


def _cut_texts(docs: DataFrame, length: int, hot_spans: int, as_text: bool) -> DataFrame:
    """document, n_removed, n_spans and what is left: bytes, or text without the characters that a cut went through."""
    others = F.struct(*[docs[name] for name in docs.columns if name != "text"], F.col("text").isNotNull().alias(free_name("has_text", docs.columns)))
    text, doc_id = F.coalesce("text", F.lit("")), F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))
    # Texts are found again by their doc_id; `version` tells those of one doc_id apart, and those without one spread by hash.
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text)).alias("key"), doc_id.alias("doc_id"),
                       F.hash(text).alias("version"), text.alias("text"), others.alias("document"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    exchanges, blocks = 1 + total // EXCHANGE_BYTES, 1 + total // BLOCK_BYTES
    offered = rows.select("key", "doc_id", "text").mapInArrow(_offer_spans(length, exchanges), _OFFERS)
    verdicts = (offered.groupBy("exchange").applyInArrow(lambda table: _settle(table, hot_spans), "key long, span long")
                .groupBy("key").agg(F.collect_list("span").alias("found")))
    # Both joins read the same columns of the same rows, so Spark moves the texts once for the two.
    pieces = rows.join(verdicts, "key").select("key", "doc_id", "version", "text", "found", "document").mapInArrow(
        _cut_pieces(length, blocks), _PIECES)
    ranges = (pieces.groupBy("block").applyInArrow(_search_block(length), "key long, version int, start int, finish int")
              .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "finish", "version"))).alias("ranges")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(first, 256) for batch in batches for first in range(0, batch.num_rows, 256)):
            kept, removed, spans = [], [], []
            for text, found, version in zip(batch.column(1).cast(pa.binary()).to_pylist(), *(batch.column(n).to_pylist() for n in (2, 3)), strict=True):
                parts, done, count, lost = [], 0, 0, 0
                for span in found or ():
                    if span["version"] != version:
                        continue
                    first, end = span["start"], span["finish"]
                    if first > done or not count:
                        parts.append(text[done:first])
                        count, lost, done = count + 1, lost + end - first, end
                    elif end > done:
                        lost, done = lost + end - done, end
                parts.append(text[done:])
                kept.append(b"".join(parts))
                removed.append(lost)
                spans.append(count)
            yield pa.record_batch([batch.column(0), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                                   pa.array([text.decode(errors="ignore") for text in kept], pa.string()) if as_text else pa.array(kept, pa.binary())],
                                  names=["document", "n_removed", "n_spans", "kept"])

    found = rows.join(ranges, "key", "left").select("document", "text", "ranges", "version", "doc_id")
    return found.mapInArrow(cut, f"document {rows.schema['document'].dataType.simpleString()}, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}")


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, hot_spans: int = HOT_SPANS) -> DataFrame:
    """Cut from each text of (doc_id, text) every byte of a `length`-byte passage that a document with a smaller
    doc_id holds too: document, n_bytes, n_removed, n_spans, kept.

    Texts are UTF-8 bytes, NULL is empty, and passages never cross documents. They are judged on the texts as
    given. `kept` is what is left, as bytes (a cut may fall inside a character); `n_spans` counts the maximal
    removed ranges. `document` holds the row's other columns, whatever their names, and has_text (with underscores after it if that is taken). Rows of one doc_id
    remove nothing from each other, and a NULL doc_id comes before all others. An empty table gives no rows. Anchors
    with more than `hot_spans` different texts are spread over the blocks passage by passage, with the same result.
    """
    return _cut_texts(docs, length, hot_spans, as_text=False).select(
        "document", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans", "kept")


def without_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The rows of `docs` with what is left of their texts; characters that a cut went through are dropped.
    n_chars, if there is such a column, follows the text, and NULL texts stay NULL."""
    text = F.when(F.col("document").getField(free_name("has_text", docs.columns)), F.col("kept"))
    fresh = {"text": text, "n_chars": F.length(text).cast("long")}
    return _cut_texts(docs, length, HOT_SPANS, as_text=True).select(
        *[fresh[name] if name in fresh else F.col("document").getField(name) for name in docs.columns]).toDF(*docs.columns)
