"""The original text files of the workloads (name lists, parallel sentences, word vectors) as tables of lines.

Files of a kind share a folder. `import_files` gives one table of numbered lines; the functions below it bring each kind
into the form that the jobs of that kind read.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.sources.files import read_numbered_lines


def import_files(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """kind, file, line_no, line of all files in `folders` (kind to folder)."""
    parts = [read_numbered_lines(spark, folder).select(F.lit(kind).alias("kind"), "file", "line_no", "line")
             for kind, folder in folders.items()]
    return reduce(DataFrame.unionByName, parts)


def name_lines(lines: DataFrame) -> DataFrame:
    """file_name, line_no, line of name lists, one file for each category."""
    return lines.filter("kind = 'names'").select(F.col("file").alias("file_name"), "line_no", "line")


def parallel_lines(lines: DataFrame) -> DataFrame:
    """split, lang, line_no, line of sentence files named split.lang; line n of one language translates line n of the other."""
    name = F.split("file", r"\.")
    return lines.filter("kind = 'parallel'").select(name[0].alias("split"), name[1].alias("lang"), "line_no", "line")


def vector_lines(lines: DataFrame) -> DataFrame:
    """file, line_no, line of word-vector files."""
    return lines.filter("kind = 'vectors'").select("file", "line_no", "line")
