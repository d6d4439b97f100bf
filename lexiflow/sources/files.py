"""File sources and sinks: quoted CSV text tables and line-numbered text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiflow.operators.sizing import broadcast_if_small
from lexiflow.session import materialize

BLOCK_ROW_BYTES = 512  # a path and three numbers

# A control character stands for NULL on read, so that an unquoted empty field is NULL while a quoted empty
# field ("") stays an empty string.
_NULL_MARK = "\u0001"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header; fields holding quotes, commas or line breaks are quoted and quotes doubled.

    NULL is written as an empty field and the empty string as "".
    """
    df.write.mode(mode).options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV written by `write_csv` (or any RFC 4180 file with a header) with an explicit schema."""
    return (spark.read.schema(schema).options(**_CSV_OPTIONS)
            .option("multiLine", "true").option("nullValue", _NULL_MARK).option("mode", "FAILFAST").csv(path))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """file, line_no, line: every line of the text files under `path`, numbered from 1 within its file.

    A line ends at a line feed, a carriage return, or both in this order; empty lines count, and the end of the last
    line starts no other. `file` is the file's own name. Spark reads a large file in several blocks at once, so a line
    first gets its place within its block, and the lines of the earlier blocks are added from a table with a row for
    each block. Blocks are laid out anew for each scan; hence the files are read once and their lines kept.
    """
    # Spark gives names as in addresses, where a plus sign stands for itself.
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    raw = materialize(spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"), name.alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id"), F.col("value").alias("line")))
    blocks = raw.groupBy("path", "block").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("path", "block", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    numbered = raw.join(broadcast_if_small(starts, BLOCK_ROW_BYTES), ["path", "block"])
    return numbered.select("file", (F.col("before") + F.col("id") - F.col("first") + 1).alias("line_no"), "line")
