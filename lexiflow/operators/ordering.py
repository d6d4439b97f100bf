"""Exact positions and prefix sums over a whole table without a single-partition window.

A window ordered over all rows of a group (a model's scores, a label's reviews, a vocabulary) runs in one
task. Here the group is first cut into ordered buckets: either a bucket derived directly from the value
(for uniform hashes) or quantile cut points of the value, computed by an aggregate and collected once
(one small array per group). Bucket totals are summed into offsets on a table of at most
groups x buckets rows, and a window then only orders the rows inside one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64
MAX_CUT_GROUPS = 20_000
# Groups up to this many rows are ordered by one window task each; larger groups are bucketed first.
SINGLE_TASK_ROWS = 1_000_000


def _with_bucket(data: DataFrame, group_cols: list[str], key: str, buckets: int, name: str) -> DataFrame:
    """Add bucket column `name`: the number of per-group quantile cut points of `key` below the row's key.

    The cut points are one small array per group, collected once (the number of groups is checked) and
    joined back by broadcast.
    """
    qs = [i / buckets for i in range(1, buckets)]
    agg = data.groupBy(*group_cols).agg(F.percentile_approx(key, qs, 10_000).alias("_cuts"))
    rows = agg.limit(MAX_CUT_GROUPS + 1).collect()
    if len(rows) > MAX_CUT_GROUPS:
        raise ValueError(f"too many groups ({len(rows)}+) to bucket by collected cut points")
    below = F.size(F.filter(F.coalesce(F.col("_cuts"), F.array().cast("array<double>")),
                            lambda c: c < F.col(key)))
    if not group_cols:
        cuts = [float(c) for c in (rows[0]["_cuts"] or [])] if rows else []
        arr = F.array(*[F.lit(c) for c in cuts]).cast("array<double>") if cuts else F.array().cast("array<double>")
        return data.withColumn("_cuts", arr).withColumn(name, below).drop("_cuts")
    schema = agg.schema
    table = data.sparkSession.createDataFrame([tuple(r) for r in rows], schema)
    return data.join(F.broadcast(table), group_cols, "left").withColumn(name, below).drop("_cuts")


def prefix_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket_keys: Sequence[Column],
    order_cols: Sequence[Column | str],
    weight: Column | str | None = None,
    out: str = "before",
    buckets: int = DEFAULT_BUCKETS,
    hashed: bool = False,
    single_task_rows: int | None = None,
) -> DataFrame:
    """Add `out`: the sum of `weight` (1 per row by default) over the rows of the same group that come
    strictly before the row in `order_cols` order.

    `order_cols` must be unique within a group. `bucket_keys` are one or two numeric Columns whose
    lexicographic order never contradicts `order_cols` (for example the leading sort key, or a numeric
    prefix of it). With `hashed=True` the single key is a uniform signed 64-bit hash and buckets are its top bits,
    so no cut points are needed.

    One count per group decides the plan: when every group has at most `single_task_rows` rows (default
    SINGLE_TASK_ROWS), each group is ordered by a single window task; otherwise groups are cut into buckets.
    """
    group_cols = list(group_cols)
    limit = SINGLE_TASK_ROWS if single_task_rows is None else single_task_rows
    w = F.lit(1).cast("long") if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    # The input is read once per bucketing level and again for the final pass, so it is persisted.
    data = df.withColumn("_w", w).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = data.groupBy(*group_cols).count().limit(MAX_CUT_GROUPS + 1).collect()
    if len(sizes) > MAX_CUT_GROUPS:
        raise ValueError(f"too many groups ({len(sizes)}+) for distributed ordering")
    if max((r["count"] for r in sizes), default=0) <= limit:
        whole = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()).orderBy(*order_cols)
        running = F.sum("_w").over(whole.rowsBetween(Window.unboundedPreceding, -1))
        return data.withColumn(out, F.coalesce(running, F.lit(0))).drop("_w")
    bcols: list[str] = []
    if hashed:
        # The top 12 bits of a signed hash, kept signed so bucket order agrees with the hash order.
        data = data.withColumn("_b0", F.shiftright(bucket_keys[0], 52))
        bcols.append("_b0")
    else:
        for i, key in enumerate(bucket_keys):
            kname = f"_k{i}"
            data = data.withColumn(kname, key.cast("double"))
            data = _with_bucket(data, group_cols + bcols, kname, buckets, f"_b{i}")
            bcols.append(f"_b{i}")
    totals = data.groupBy(*group_cols, *bcols).agg(F.sum("_w").alias("_bt"))
    ordered = Window.partitionBy(*group_cols).orderBy(*bcols) if group_cols else Window.orderBy(*bcols)
    offsets = totals.withColumn(
        "_off", F.coalesce(F.sum("_bt").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_bt")
    # Offsets hold at most groups x buckets rows (groups bounded by MAX_CUT_GROUPS), so a broadcast is safe.
    data = data.join(F.broadcast(offsets), group_cols + bcols, "inner")
    inner = Window.partitionBy(*group_cols, *bcols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    data = data.withColumn(out, F.col("_off") + F.coalesce(F.sum("_w").over(inner), F.lit(0)))
    return data.drop("_w", "_off", *bcols, *[f"_k{i}" for i in range(len(bucket_keys))])


def positions(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket_keys: Sequence[Column],
    order_cols: Sequence[Column | str],
    out: str = "pos",
    hashed: bool = False,
    buckets: int = DEFAULT_BUCKETS,
    single_task_rows: int | None = None,
) -> DataFrame:
    """Add `out`, the 0-based position of each row within its group in `order_cols` order."""
    return prefix_offsets(df, group_cols, bucket_keys, order_cols, None, out, buckets, hashed, single_task_rows)


def average_ranks(df: DataFrame, group_cols: Sequence[str], value: str, out: str = "rank") -> DataFrame:
    """Add `out`: the ascending rank of `value` within its group, from 1, ties sharing their average rank.

    NULL values get a NULL rank and are not counted. Ranks are computed on the distinct values of each group,
    so a value shared by many rows costs one row, then joined back.
    """
    group_cols = list(group_cols)
    distinct = (df.filter(F.col(value).isNotNull()).groupBy(*group_cols, value)
                .agg(F.count(F.lit(1)).alias("_cnt")))
    ranked = prefix_offsets(distinct, group_cols, [F.col(value)], [F.col(value)], "_cnt", "_before")
    ranked = ranked.select(*group_cols, value,
                           (F.col("_before") + (F.col("_cnt") + 1) / 2.0).cast("double").alias(out))
    return df.join(ranked, group_cols + [value], "left")
