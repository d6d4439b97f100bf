"""Streaming plumbing: an exactly-once versioned table sink and a run-to-completion helper.

Each micro-batch is written to its own folder `batch_id=N` under the table path, overwriting it: a batch
replayed after a failure rewrites the same folder with the same rows, so the table never loses or repeats a
batch. Queries whose output rows update earlier ones (aggregations in update mode) are read back as the
latest row per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(table_path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    return write


def run_available(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
                  output_mode: str = "append", restarts: int = 1) -> None:
    """Process everything available, then restart from the same checkpoint `restarts` times.

    A restart finds its progress in the checkpoint and processes only data that arrived since.
    """
    for _ in range(1 + restarts):
        query = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
                 .foreachBatch(sink).trigger(availableNow=True).start())
        query.awaitTermination()


def read_versioned(spark: SparkSession, table_path: str, schema: str | None = None) -> DataFrame:
    """All rows written by `batch_writer`, with their batch_id."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema + ", batch_id long")
    return reader.parquet(table_path)


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest batch_id for each key (the current state of an update-mode table)."""
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def table_stream(spark: SparkSession, folder: str, schema, table: str) -> DataFrame:
    """The Parquet table `table` under `folder` as a stream of its files, be it one file or a folder of part files;
    files added to it later are picked up by the next micro-batch."""
    # A pattern that only the table itself matches makes Spark list both kinds alike.
    return spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/{table}.parque[t]")
