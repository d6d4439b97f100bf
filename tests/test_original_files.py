"""Numbered lines of text files against Python's own reading of the same bytes."""

from __future__ import annotations

import re

import numpy as np
import pytest
from lexiflow.sources.files import read_numbered_lines


def plain_lines(data: bytes) -> list[str]:
    lines = re.split("\r\n|\r|\n", data.decode())
    return lines[:-1] if lines[-1] == "" else lines


@pytest.fixture
def small_blocks(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")  # made so small that lines and line ends cross blocks
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
    spark.conf.set("spark.sql.files.openCostInBytes", before[1])


def test_lines_of_files_read_in_several_blocks(spark, small_blocks, tmp_path):
    random, files = np.random.default_rng(3), {}
    pieces = ["a", "é\\", ' "q" ', "\n", "\r", "\r\n", "\n\n", "\t", "long " * 30]
    for name in ("Plain.txt", "with space+plus.txt", "100%25 off.txt", "Łódź.txt", "train.de"):
        files[name] = "".join(random.choice(pieces, 150)).encode()
        (tmp_path / name).write_bytes(files[name])
    (tmp_path / "empty.txt").write_bytes(b"")
    lines = read_numbered_lines(spark, str(tmp_path))
    got = {}
    for row in lines.orderBy("line_no").collect():
        got.setdefault(row.file, []).append((row.line_no, row.line))
    assert got == {name: list(enumerate(plain_lines(data), 1)) for name, data in files.items()}
