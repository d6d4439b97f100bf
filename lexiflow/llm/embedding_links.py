"""Near-duplicate embeddings by sorted projection passes.

Equal vectors are taken together first. Each pass then gives every vector a key of random hashes, one bit for the side
of a random plane it lies on, and sorts by it. Similar vectors tend to share a long beginning of the key and to end up
close together, so a vector is compared with its neighbours in that order only. Pairs that pass the check are united
across passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from lexiflow.llm.components import connected_components
from lexiflow.session import materialize

COSINE = 0.9
RECALL = 0.999
WINDOW = 512
BLOCK = 4 * WINDOW
BITS = 62
TILE = 1024


def passes_needed(vectors: int, window: int = WINDOW, cosine: float = COSINE, recall: float = RECALL) -> int:
    """Passes after which a pair at `cosine` has met with a chance of `recall`.

    Two vectors are within the window if they agree on so many bits that about `window` vectors share them.
    """
    agree = 1 - math.acos(cosine) / math.pi
    meet = agree ** max(1.0, math.log2(max(2, vectors) / window))
    return max(4, math.ceil(math.log(1 - recall) / math.log(1 - meet)))


def _units(vectors: pa.ListArray, size: int) -> np.ndarray:
    """Vectors of `size` components as rows of length 1."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id, vector and dimensions of the usable rows of (vec_id, embedding): not NULL, not zero, and every component
    finite. Floats stay floats, other numbers become doubles."""
    kind = "float" if isinstance(embeddings.schema["embedding"].dataType.elementType, FloatType) else "double"
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{kind}>").alias("vector"))
            .filter(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
            .withColumn("dimensions", F.size("vector")))


def _spanning_links(near: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that join what the matrix `near` joins, one fewer than the vectors in each group."""
    alone = np.ones(len(near), bool)
    for first in np.flatnonzero(near.sum(axis=1) > 1):
        if not alone[first]:
            continue
        alone[first], reached = False, [first]
        while reached:
            one = reached.pop()
            others = np.flatnonzero(near[one] & alone)
            alone[others] = False
            reached.extend(others)
            yield from ((one, other) for other in others)


def _in_order(vectors: DataFrame, passes: int, seed: int) -> DataFrame:
    """The place of every vector in the order of all passes: vec_id, pass, place."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        weights = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
        for batch in batches:
            sizes = batch.column(2).to_numpy()
            for size in np.unique(sizes):
                same = batch.filter(pa.array(sizes == size))
                if size not in planes:
                    planes[size] = np.random.default_rng([seed, int(size)]).normal(size=(int(size), passes * BITS))
                sides = (_units(same.column(1), size) @ planes[size] > 0).reshape(len(same), passes, BITS)
                yield pa.record_batch([same.column(0), same.column(2),
                                       pa.ListArray.from_arrays(np.arange(0, len(same) * passes + 1, passes, dtype=np.int32), (sides @ weights).reshape(-1))],
                                      names=["vec_id", "dimensions", "keys"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = 0
        for batch in batches:
            yield pa.record_batch([batch.column(0), batch.column(1), batch.column(2), pa.array(np.arange(done, done + len(batch)))],
                                  names=["vec_id", "pass", "part", "row"])
            done += len(batch)

    order = ["pass", "dimensions", "key", "vec_id"]
    keyed = vectors.mapInArrow(keys, "vec_id long, dimensions int, keys array<long>")
    numbered = materialize(keyed.select("vec_id", "dimensions", F.posexplode("keys").alias("pass", "key"))
                           .repartitionByRange(*order).sortWithinPartitions(*order)
                           .select("vec_id", "pass", F.spark_partition_id().alias("part"))
                           .mapInArrow(number, "vec_id long, pass int, part int, row long"))
    before, firsts = 0, []
    for part, rows in sorted(numbered.groupBy("part").count().collect()):  # a row for each partition
        firsts.append((part, before))
        before += rows
    starts = vectors.sparkSession.createDataFrame(firsts, "part int, before long")
    return numbered.join(F.broadcast(starts), "part").select("vec_id", "pass", (F.col("before") + F.col("row")).alias("place"))


def sorted_pass_links(vectors: DataFrame, passes: int, cosine: float = COSINE, window: int = WINDOW, block: int = BLOCK,
                      seed: int = 5) -> DataFrame:
    """Verified links that join what the passes find similar: one, other.

    The order is cut into blocks, and each block also gets the last `window` vectors of the one before it.
    """
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, turns, sizes = (table.column(name).to_numpy() for name in ("vec_id", "pass", "dimensions"))
        values, found = table.column("vector").combine_chunks(), [np.zeros((0, 2), np.int64)]
        for turn, size in sorted(set(zip(turns.tolist(), sizes.tolist(), strict=True))):
            same = (turns == turn) & (sizes == size)
            rows = _units(values.filter(pa.array(same)), size)
            near = np.concatenate([rows[n:n + 256] @ rows.T >= cosine for n in range(0, len(rows), 256)])
            found.append(ids[same][np.array(list(_spanning_links(near)), np.int64).reshape(-1, 2)])
        links = np.concatenate(found)
        return pa.table({"one": links[:, 0], "other": links[:, 1]})

    own = F.floor(F.col("place") / block)
    blocks = F.when(F.pmod("place", F.lit(block)) >= block - window, F.array(own, own + 1)).otherwise(F.array(own))
    return (_in_order(vectors, passes, seed).select("vec_id", "pass", F.explode(blocks).alias("block"))
            .join(vectors, "vec_id").groupBy("block").applyInArrow(compare, "one long, other long").distinct())


def count_links(vectors: DataFrame, components: DataFrame, cosine: float = COSINE) -> DataFrame:
    """How many vectors of its component each vector is linked with, itself and all copies included: vec_id, n_near.

    Components are cut into tiles of about `TILE` vectors, and tiles compared two by two, so a large component is
    spread over many tasks; only counts leave them.
    """
    def count(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        own, copies = table.column("own").to_numpy(), table.column("copies").to_numpy()
        values, ids, size = table.column("vector").combine_chunks(), table.column("vec_id").to_numpy(), table.column("dimensions").to_numpy()
        near = np.zeros(len(ids), np.int64)
        for length in np.unique(size):
            same = size == length
            rows = _units(values.filter(pa.array(same)), length)
            mine = own[same]
            near[np.flatnonzero(same)[mine]] = (rows[mine] @ rows[~mine].T >= cosine) @ copies[same][~mine]
        return pa.table({"vec_id": ids[own], "n_near": near[own]})

    sizes = components.groupBy("component_id").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    placed = (vectors.join(components.withColumnRenamed("node", "vec_id"), "vec_id").join(sizes, "component_id")
              .withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.col("tiles"))))
    every = F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)
    sides = F.concat(F.transform(every, lambda t: F.struct(F.col("tile").alias("a"), t.alias("b"), F.lit(True).alias("own"))),
                     F.transform(every, lambda t: F.struct(t.alias("a"), F.col("tile").alias("b"), F.lit(False).alias("own"))))
    return (placed.select("component_id", "vec_id", "vector", "dimensions", "copies", F.explode(sides).alias("side"))
            .select("component_id", "vec_id", "vector", "dimensions", "copies", "side.a", "side.b", "side.own")
            .groupBy("component_id", "a", "b").applyInArrow(count, "vec_id long, n_near long")
            .groupBy("vec_id").agg(F.sum("n_near").alias("n_near")))


def similar_embeddings(embeddings: DataFrame, cosine: float = COSINE, window: int = WINDOW) -> DataFrame:
    """Link vectors of (vec_id, embedding) with a cosine of `cosine` or more: vec_id, n_links, component_id, kept.

    The passes find what belongs together (see `passes_needed` for the chance to miss a pair); all links inside a
    component are then counted. Vectors that are NULL, zero or hold NULL or non-finite components are linked with
    nothing. Rows are told apart by vec_id, of repeated ones any counts as the vector; an empty table gives no
    rows and other columns are not read.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    usable = materialize(usable_vectors(rows).dropDuplicates(["vec_id"]))
    vectors = materialize(usable.groupBy("vector", "dimensions").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                          .select("vec_id", "vector", "dimensions", "copies"))
    links = sorted_pass_links(vectors.drop("copies"), passes_needed(vectors.count(), window, cosine), cosine, window)
    components = materialize(connected_components(links, "one", "other"))
    counts = count_links(vectors, components, cosine)
    found = components.withColumnRenamed("node", "first").join(counts.withColumnRenamed("vec_id", "first"), "first")
    repeated = vectors.filter("copies > 1").select("vector", F.col("vec_id").alias("first"), "copies")
    copied = usable.join(repeated, "vector").select("vec_id", "first", "copies")
    component = F.coalesce("component_id", "first")
    return (rows.select("vec_id").join(copied, "vec_id", "left").withColumn("first", F.coalesce("first", "vec_id"))
            .join(found, "first", "left").select(
                "vec_id", (F.coalesce("n_near", "copies", F.lit(1)) - 1).alias("n_links"), component.alias("component_id"),
                F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))
