"""What each filter of a chain removes, in every order the filters can be applied in.

The documents that fail a filter are kept as a sorted list of ids for each part of the corpus and range of ids. How many
documents fail any of some filters is the size of the union of their lists, so all orders are settled by merging the
lists once for each set of filters. Ranges don't overlap, so sizes of unions and differences just add up over them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heapreplace
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE_IDS = 1 << 16
WHITE_SPACE = r"[\x20\x09-\x0D]+"
NULL_ID = -(2**63)


def quality_filters(text: Column, words: Column) -> dict[str, Column]:
    """Whether a text fails, by filter: A few words, B repeated words, C many capitals, D signs of markup or code."""
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals > 2 * F.length(text), "D": text.rlike("[#$%&*|]")}


def documents_with_failures(docs: DataFrame, part: str = "source") -> DataFrame:
    """doc_id, part and a boolean for each of the filters A to E; E is failed by a copy of a document with a smaller id."""
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc_id"), F.coalesce(part, F.lit("")).alias("part"),
                       F.coalesce("text", F.lit("")).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    firsts = rows.select("doc_id", digest).groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    words = F.array_remove(F.split("text", WHITE_SPACE), "")
    failures = [failed.alias(name) for name, failed in quality_filters(F.col("text"), words).items()]
    # Joined by both columns: a text with thousands of copies is spread by their ids.
    return (rows.select("doc_id", "part", digest, *failures).join(firsts, ["doc_id", "digest"], "left")
            .withColumn("E", F.col("is_first").isNull()).drop("digest", "is_first"))


def failing_ids(failures: DataFrame, filters: str = "ABCDE", marks: Sequence[str] = ()) -> DataFrame:
    """part, id_range, and sorted lists of ids: all documents, those that fail each filter, those with each mark.

    `failures` has doc_id, part, and a boolean column for each filter and mark. A range holds at most RANGE_IDS ids,
    however many documents a part has. An id with several rows in a part counts once, and fails what any of them fails.
    """
    chosen = {"documents": F.lit(True)} | {name: F.col(name) for name in (*filters, *marks)}
    lists = [F.sort_array(F.collect_set(F.when(rows, F.col("doc_id")))).alias(name) for name, rows in chosen.items()]
    return failures.groupBy("part", F.floor(F.col("doc_id") / RANGE_IDS).alias("id_range")).agg(*lists)


def gallop(ids: list[int], start: int, limit: int) -> int:
    """The first place from `start` on that holds no id below `limit`, looked for in steps that double."""
    step = 1
    while start + step < len(ids) and ids[start + step] < limit:
        step *= 2
    return bisect_left(ids, limit, start + step // 2, min(start + step + 1, len(ids)))


def union_size(lists: Sequence[list[int]]) -> int:
    """Number of distinct ids in sorted lists; runs of ids that only one list has are passed in one go."""
    heads = [(ids[0], n, 0) for n, ids in enumerate(lists) if ids]
    heapify(heads)
    size, last = 0, None
    while heads:
        head, n, at = heads[0]
        ids = lists[n]
        others = min((heads[place][0] for place in (1, 2) if place < len(heads)), default=None)
        end = len(ids) if others is None else gallop(ids, at, others)
        end = max(end, at + 1)
        size += end - at - (head == last)
        last = ids[end - 1]
        if end < len(ids):
            heapreplace(heads, (ids[end], n, end))
        else:
            heappop(heads)
    return size


def _common(ids: np.ndarray, others: np.ndarray) -> list[int]:
    return np.intersect1d(ids, others, assume_unique=True).tolist()


def sizes_by_filter_set(lists: DataFrame, filters: str = "ABCDE", marks: Sequence[str] = ()) -> DataFrame:
    """part, chosen (a bit for each filter), kept, failed, and for each mark the documents with it that failed.

    `kept` counts the documents that pass all chosen filters, `failed` those that fail at least one of them.
    """
    columns = ("kept", "failed", *marks)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = {name: batch.column(name)[row].values.to_numpy() for name in ("documents", *filters, *marks)}
                failing = {"failed": [ids[name].tolist() for name in filters]} | {
                    mark: [_common(ids[name], ids[mark]) for name in filters] for mark in marks}
                sizes = {of: [union_size([own for n, own in enumerate(group) if chosen >> n & 1]) for chosen in range(1 << len(filters))]
                         for of, group in failing.items()}
                sizes["kept"] = [len(ids["documents"]) - size for size in sizes["failed"]]
                part = pa.array([batch.column("part")[row].as_py()] * (1 << len(filters)), pa.string())
                yield pa.record_batch([part, pa.array(range(1 << len(filters)), pa.int32()), *(pa.array(sizes[name], pa.int64()) for name in columns)],
                                      names=["part", "chosen", *columns])

    found = lists.drop("id_range").mapInArrow(merge, "part string, chosen int, " + ", ".join(f"{name} long" for name in columns))
    return found.groupBy("part", "chosen").agg(*(F.sum(name).alias(name) for name in columns))


def effects_by_order(sizes: DataFrame, filters: str = "ABCDE", marks: Sequence[str] = ()) -> DataFrame:
    """What each filter does in each order: a row for each part, filter_order and step (from 1).

    kept: documents left after the step; removed: by the step; redundant: failing its filter but removed before;
    unique_fails: failing its filter only; `<mark>_lost`: removed documents with the mark; shapley: what the filter
    removes, summed over all orders.
    """
    orders = list(permutations(range(len(filters))))
    names = ("kept", "removed", "redundant", "unique_fails", *(f"{mark}_lost" for mark in marks), "shapley")
    every = (1 << len(filters)) - 1

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sets in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sets = {of["chosen"]: of for of in sets}
                rows, total = [], [0] * len(filters)
                for order in orders:
                    before = 0
                    for step, n in enumerate(order, 1):
                        after = before | 1 << n
                        removed = sets[after]["failed"] - sets[before]["failed"]
                        total[n] += removed
                        rows.append(("".join(filters[m] for m in order), step, n, sets[after]["kept"], removed, sets[1 << n]["failed"] - removed,
                                     sets[every]["failed"] - sets[every ^ 1 << n]["failed"], *(sets[after][mark] - sets[before][mark] for mark in marks)))
                        before = after
                order, step, n, *counts = zip(*rows, strict=True)
                counts.append([total[own] for own in n])
                yield pa.record_batch([pa.array([part] * len(rows), pa.string()), pa.array(order), pa.array(step, pa.int32()),
                                       *(pa.array(column, pa.int64()) for column in counts)], names=["part", "filter_order", "step", *names])

    by_part = sizes.groupBy("part").agg(F.collect_list(F.struct("chosen", "kept", "failed", *marks)).alias("sets"))
    return by_part.mapInArrow(expand, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in names))


def audit_filters(failures: DataFrame, filters: str = "ABCDE", marks: Sequence[str] = ()) -> DataFrame:
    """All orders of `filters` over documents whose failures and marks are known; see `effects_by_order`.

    `failures`: doc_id, part, and a boolean column for each filter and mark (NULL is false). An empty table gives no row.
    """
    return effects_by_order(sizes_by_filter_set(failing_ids(failures, filters, marks), filters, marks), filters, marks)
