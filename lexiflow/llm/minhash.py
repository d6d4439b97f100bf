"""Near-duplicate documents by fast similarity sketches, banding, and exact checks on whole shingle sets.

A sketch has a fixed number of coordinates. In each round every shingle falls into one hashed bin with a value that
grows from round to round; later rounds aim at one bin each, so every coordinate is filled at last, and coordinates of
two sketches agree as often as their sets overlap. Long texts need about one round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.components import connected_components
from lexiflow.llm.text_arrays import LOWER, RangeHashes, mix, text_slices, word_bounds, word_runs
from lexiflow.operators.sizing import broadcast_if_small
from lexiflow.session import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS, BAND_ROWS = 28, 4  # a pair at 0.75 shares a band with a chance of 1 - 2e-5
FRUITFUL_SHARE = 0.1
COORDINATES = BANDS * BAND_ROWS


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct runs of `width` words, A-Z in lower case. A text with fewer words
    is one run; without words the set is empty."""
    data = LOWER[data]
    starts, ends, firsts = word_bounds(data, offsets)
    words = RangeHashes(data).ranges(starts, ends)
    runs, at = word_runs(words, firsts, width)
    spans = np.searchsorted(at, firsts)
    sets = [np.unique(runs[first:last]) for first, last in zip(spans, spans[1:], strict=False)]
    for n in np.flatnonzero((np.diff(firsts) > 0) & (np.diff(firsts) < width)):
        few = words[firsts[n]:firsts[n + 1]]
        sets[n] = word_runs(few, np.array([0, len(few)]), len(few))[0] ^ np.uint64(len(few))
    return sets


def sketches(sets: list[np.ndarray], size: int = COORDINATES) -> np.ndarray:
    """A row of `size` coordinates for each set; those of empty sets are all ones in binary."""
    sizes = np.array([len(s) for s in sets], np.int64)
    out = np.full((len(sets), size), np.uint64(2**64 - 1))
    shingles, owner = np.concatenate([*sets, np.zeros(0, np.uint64)]), np.repeat(np.arange(len(sets)), sizes)
    for turn in range(2 * size):
        if not len(shingles):
            break
        hashes = mix(shingles + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        bins = (hashes % np.uint64(size)).astype(np.int64) if turn < size else np.full(len(hashes), turn - size)
        values = (np.uint64(turn) << np.uint64(54)) | (hashes >> np.uint64(10))
        np.minimum.at(out.reshape(-1), owner * size + bins, values)
        open_sets = (out == np.uint64(2**64 - 1)).any(axis=1)
        if not open_sets.all():
            more = open_sets[owner]
            shingles, owner = shingles[more], owner[more]
    return out


def _band_keys(sketch: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)[None, :] * np.uint64(0xD6E8FEB86659FD93)
    for row in range(BAND_ROWS):
        keys = mix(keys + sketch[:, row::BAND_ROWS] * np.uint64(0x9E3779B97F4A7C15))
    return keys


def sketch_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_hash (equal for equal sets, NULL for empty ones) and the keys of the bands."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            sets = shingle_sets(data, offsets)
            sizes = np.array([len(s) for s in sets], np.int64)
            keys = _band_keys(sketches(sets)).view(np.int64)
            totals = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            yield pa.record_batch({
                "doc_id": rows.column(0), "n_shingles": sizes, "set_hash": pa.array(totals, mask=sizes == 0),
                "bands": pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.reshape(-1))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_hash long, bands array<long>")


def _full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """doc_id and shingles (all hashes) of the documents in `wanted` (doc_id)."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            sets = shingle_sets(data, offsets)
            at = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.record_batch({"doc_id": rows.column(0), "shingles": pa.ListArray.from_arrays(
                at, np.concatenate(sets).view(np.int64))})

    found = docs.select(F.col("doc_id").cast("long"), "text").join(broadcast_if_small(wanted, 16), "doc_id", "left_semi")
    return found.mapInArrow(collect, "doc_id long, shingles array<long>").dropDuplicates(["doc_id"])


def _verified(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (one, other) whose whole sets are similar enough."""
    first = sets.select(F.col("doc_id").alias("one"), F.col("shingles").alias("a"))
    second = sets.select(F.col("doc_id").alias("other"), F.col("shingles").alias("b"))
    shared = F.size(F.array_intersect("a", "b"))
    similar = 100 * shared >= SIMILARITY_PERCENT * (F.size("a") + F.size("b") - shared)
    return materialize(pairs.join(first, "one").join(second, "other").filter(similar).select("one", "other"))


def _still_apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members (band, doc_id, component) of the bands whose documents are not all in one component yet."""
    labels = connected_components(links, "one", "other").withColumnRenamed("node", "doc_id")
    known = members.select("band", "doc_id").join(labels, "doc_id", "left").select(
        "band", "doc_id", F.coalesce("component_id", "doc_id").alias("component"))
    split = known.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    return materialize(known.join(split.select("band"), "band", "left_semi"))


def _rare_shingles(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The shingles by which documents (doc_id, component) can find similar ones: shingle, doc_id, component, size, place.

    Sets are ordered by the number of documents that hold a shingle, rarest first, and `place` counts from 0. Two sets
    at 0.75 have their first common shingle within the first quarter of both. Shingles of one document find nothing.
    """
    held = sets.join(docs, "doc_id").select("doc_id", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    common = held.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1")
    ordered = held.join(common, "shingle").groupBy("doc_id", "component", "size").agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("common"))
    return ordered.select("doc_id", "component", "size", F.posexplode("common").alias("nth", "item"),
                          (F.col("size") - F.size("common")).alias("own")).select(
        F.col("item.shingle").alias("shingle"), "doc_id", "component", "size", (F.col("own") + F.col("nth")).alias("place")).filter("4 * place <= size")


def _candidates(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs (one, other) of documents (doc_id, component) in different components, with every pair at 0.75 among them.

    A common shingle at some place leaves room for only so many more; pairs that cannot reach 0.75 end in the join. Of
    the component that holds a shingle most often, documents meet only those of other components.
    """
    rare = materialize(_rare_shingles(sets, docs))
    main = rare.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("components")).filter("components > 1")
    outside = rare.join(main, "shingle").filter("component != main")
    return outside.alias("a").join(rare.alias("b"), "shingle").filter(
        "a.component != b.component and (b.component = a.main or a.doc_id < b.doc_id)"
        " and 7 * least(a.size - a.place, b.size - b.place) >= 3 * (a.size + b.size)").select(
        F.col("a.doc_id").alias("one"), F.col("b.doc_id").alias("other")).distinct()


def _linked(sets: DataFrame, members: DataFrame) -> DataFrame:
    """Links (one, other) that join all members of a band (band, doc_id) that chains of links can join.

    In each turn every band has one document as its centre, and each document is compared with one centre of
    its bands that it is not joined with yet: no more pairs than documents, however large a group of copies is. When
    hardly any pair of a turn is a link, the documents still apart in their bands look for each other by rare shingles.
    """
    links = sets.sparkSession.createDataFrame([], "one long, other long")
    apart, turn, fruitful = members.withColumn("component", F.col("doc_id")), 0, True
    while fruitful:
        order = F.xxhash64("doc_id", F.lit(turn)) if turn else F.col("doc_id")
        centres = apart.groupBy("band").agg(F.min(F.struct(order.alias("order"), "doc_id", "component")).alias("centre"))
        pairs = materialize(apart.join(centres, "band").filter("component != centre.component").groupBy("doc_id").agg(
            F.min("centre").alias("centre")).select(F.col("centre.doc_id").alias("one"), F.col("doc_id").alias("other")))
        found = _verified(sets, pairs)
        fruitful, turn = found.count() > FRUITFUL_SHARE * pairs.count(), turn + 1
        links = links.union(found)
        apart = _still_apart(apart, links)
        if apart.isEmpty():
            return links
    return links.union(_verified(sets, _candidates(sets, apart.select("doc_id", "component").distinct())))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group (doc_id, text) by chains of links: doc_id, n_shingles, component_id, kept.

    Two documents are linked if their sets of five-word shingles have a Jaccard similarity of 0.75 or more. Documents
    that share a band are candidates, and links are checked on the whole sets. Documents with equal sets stand behind
    their least doc_id, and pairs already joined by a chain need no further check.

    NULL, empty and blank texts have no shingles and are linked with nothing. Rows of one doc_id count as one
    document, with one of their texts deciding on links; each gets a row. A NULL doc_id is linked with nothing. An
    empty table gives no rows; columns besides doc_id and text are not read.
    """
    sketched = materialize(sketch_documents(docs))
    classes = sketched.filter("set_hash is not null and doc_id is not null").groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("stands_for"))
    leaders = sketched.join(classes.select(F.col("stands_for").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    bands = leaders.select("doc_id", F.explode("bands").alias("band"))
    crowded = bands.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    members = materialize(bands.join(crowded, "band").select("band", "doc_id"))
    sets = materialize(_full_sets(docs, members.select("doc_id").distinct()))

    labels = connected_components(_linked(sets, members), "one", "other")
    of_class = classes.join(labels.withColumnRenamed("node", "stands_for"), "stands_for", "left").select(
        "set_hash", "n_shingles", F.coalesce("component_id", "stands_for").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return sketched.join(of_class, ["set_hash", "n_shingles"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs`, with all their columns, but for documents that stand behind another of their group."""
    behind = materialize(near_duplicates(docs).filter("not kept").select("doc_id").distinct())
    return docs.join(broadcast_if_small(behind, 16), "doc_id", "left_anti").select(docs.columns)
