"""Size-checked broadcasts: a side is broadcast only after counting that it fits a byte budget. Even parts for long fits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 256 * 1024 * 1024
LEAST_PART_ROWS = 1_000
MOST_PART_ROWS = 250_000


def fits_broadcast(df: DataFrame, row_bytes: int, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether the rows of `df` times `row_bytes` (a generous per-row estimate) fit `max_bytes`; the count
    stops after one row more than the budget allows."""
    max_rows = max(1, max_bytes // max(1, row_bytes))
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, row_bytes: int, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """`df` marked for broadcast when its rows times `row_bytes` (a generous per-row estimate) fit
    `max_bytes`; otherwise `df` unchanged, so the join shuffles both sides (and adaptive execution may still
    split skewed partitions)."""
    return F.broadcast(df) if fits_broadcast(df, row_bytes, max_bytes) else df


def even_parts(df: DataFrame, rows: int, key: str) -> DataFrame:
    """The `rows` rows of `df` spread evenly, one part for each core where there are enough rows.

    Compact tables are read in very few parts, which leaves most cores idle in work that takes long for each row.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(1, min(cores, rows // LEAST_PART_ROWS), rows // MOST_PART_ROWS), key)
