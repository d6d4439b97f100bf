"""Find license phrases and texts: words vote for the place of a template, and votes that line up make a match.

Every run of two words of every document is joined to the places of such runs in the templates. Hits of one
template whose document place minus template place is equal lie on a diagonal; diagonals a few words apart (a word
put in or left out) are merged, and a match holds if enough different places of the template are found on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiflow.llm.text_arrays import ALPHANUMERIC, LOWER, RangeHashes, text_slices, word_bounds, word_runs

# Phrases that name a license, word for word.
PHRASES = (("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"), ("mit license", "mit"))
# Opening or central sentences of common licenses and notices, matched even with small changes.
TEXTS = (
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files to deal in the software without restriction", "mit"),
    ("licensed under the apache license version 2 0 the license you may not use this file except in compliance with "
     "the license", "apache"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
     "license as published by the free software foundation", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the "
     "following conditions are met", "bsd"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
     "granted", "isc"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("this work is licensed under a creative commons attribution", "cc-by"),
)
NEIGHBOURS = 4  # words put in or left out before a match breaks
COVERAGE = 0.6
_HEADER = 0  # stands for the row that every document has, whatever it holds


def _word_pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each pair of neighbouring words, the first word's index, and the words before each text."""
    data = LOWER[data]
    starts, ends, firsts = word_bounds(data, offsets, ALPHANUMERIC)
    pairs, at = word_runs(RangeHashes(data).ranges(starts, ends), firsts, 2)
    return pairs.view(np.int64), at, firsts


def template_places(spark: SparkSession, phrases=PHRASES, texts=TEXTS) -> DataFrame:
    """Where each pair of words stands in the templates: pair, template, place. One row for each word, about.

    A template has 65 words at most, as the places found are kept as bits.
    """
    if longest := [words for words, _ in (*phrases, *texts) if len(words.split()) > 65]:
        raise ValueError(f"a template is too long: {longest[0][:60]}")
    rows = [(_HEADER, -1, 0)]
    for template, (words, _) in enumerate((*phrases, *texts)):
        raw = np.frombuffer(words.encode(), np.uint8)
        pairs, places, _ = _word_pairs(raw, np.array([0, len(raw)]))
        rows += [(pair, template, place) for pair, place in zip(pairs.tolist(), places.tolist(), strict=True)]
    return spark.createDataFrame(rows, "pair long, template int, place int")


def scan_licenses(docs: DataFrame, phrases=PHRASES, texts=TEXTS) -> DataFrame:
    """License phrases and texts in (doc_id, text): doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score, matches.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case. n_base, first_word and
    last_word count and locate whole phrases; `matches` lists every span found (label, first_word, words, coverage)
    and score is its largest coverage. NULL and empty texts have no words and no match. Equal rows get a row each,
    an empty table gives none, and columns besides doc_id and text are not read.
    """
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for rows, data, offsets in text_slices(batches):
            hashes, at, firsts = _word_pairs(data, offsets)
            text = np.searchsorted(firsts, at, "right") - 1
            n_rows, n_words = rows.num_rows, np.diff(firsts)
            yield pa.record_batch({
                "row": np.concatenate([np.arange(row, row + n_rows), row + text]),
                "pair": np.concatenate([np.full(n_rows, _HEADER), hashes]),
                "word": np.concatenate([n_words, at - firsts[text]]),
                "doc_id": pa.concat_arrays([rows.column(0), pa.nulls(len(at), pa.int64())])})
            row += n_rows

    spark = docs.sparkSession
    hits = (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(pairs, "row long, pair long, word long, doc_id long")
            .join(F.broadcast(template_places(spark, phrases, texts)), "pair"))  # the templates are constants
    names = spark.createDataFrame([(n, label, len(words.split()) - 1, n < len(phrases))
                                   for n, (words, label) in enumerate((*phrases, *texts))],
                                  "template int, label string, pairs int, whole boolean")
    header = F.col("template") < 0
    diagonals = hits.groupBy("row", "template", F.when(header, 0).otherwise(F.col("word") - F.col("place")).alias("diagonal")).agg(
        F.bit_or(F.when(~header, F.expr("shiftleft(1L, place)"))).alias("places"), F.max("doc_id").alias("doc_id"), F.max(F.when(header, F.col("word"))).alias("n_words"))
    named = diagonals.join(F.broadcast(names), "template", "left").filter(
        header | ~F.col("whole") | (F.bit_count("places") == F.col("pairs")))
    # A phrase has to stand whole on its diagonal; texts may go on along a diagonal near by.
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    breaks = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(along) > NEIGHBOURS) | F.col("whole"), F.lit(True))
    spans = named.withColumn("breaks", breaks.cast("int")).withColumn("span", F.sum("breaks").over(along)).groupBy(
        "row", "template", "span", "label", "pairs", "whole").agg(
        F.bit_or("places").alias("places"), F.min("diagonal").alias("first_word"), F.max("doc_id").alias("doc_id"),
        F.max("n_words").alias("n_words"))
    coverage = F.least(F.lit(1.0), F.bit_count("places") / F.greatest("pairs", F.lit(1)))
    verified = spans.withColumn("coverage", coverage).filter(header | (F.col("coverage") >= COVERAGE))
    base, found = F.when(F.col("whole"), F.col("first_word")), ~header
    return verified.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.count(base).alias("n_base"),
        F.min(base).alias("first_word"), F.max(base).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("whole"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("coverage"))), F.lit(0.0)).alias("score"),
        F.collect_list(F.when(found, F.struct("label", "first_word", (F.col("pairs") + 1).alias("words"), "coverage"))).alias("matches"),
    ).drop("row")
