"""Queries over the tables of a folder: each applies one operator of this package to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.llm import (embedding_links, fill_in_middle, filter_audit, language_id, license_scan, minhash, mixing, packing,
                          spot_signatures, suffix_dedup, token_counts, toxicity, url_templates)
from lexiflow.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def tokenizer_file() -> str:
    """The byte-level BPE in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page address judged by rule or path template."""
    return url_templates.judge_pages(read_table(spark, root, "pages"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix to the target weights takes of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.mix_documents(docs).select("document.doc_id", "size", "source_size", "target", "taken")


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens; the ids of each piece as a checksum."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of them; the others are marked as held out."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(_hash_of_id(F.col("doc_id"), 5) == 0, F.lit(False))
    texts, langs = language_id.training_sample(docs, ~held_out)
    model = language_id.train_language_model(texts, langs) if texts else None
    return language_id.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "doubtful")


def license_matches(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and texts in every document."""
    return license_scan.scan_licenses(read_table(spark, root, "documents")).drop("matches")


def _hash_of_id(doc_id: Column, parts: int) -> Column:
    """Part of a document in a split by the CRC-32 of its id as text; a NULL id is in no part."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(parts))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model that has seen the labels of three quarters of the documents; the others can test it."""
    return toxicity.train_toxicity_model(docs, labels.filter(_hash_of_id(F.col("doc_id"), 4) != 2))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters; the others are marked as held out."""
    docs = read_table(spark, root, "documents")
    model = toxicity_model(docs, read_table(spark, root, "labels"))
    held_out = F.coalesce(_hash_of_id(F.col("doc_id"), 4) == 2, F.lit(False))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted"))


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness."""
    return spot_signatures.fingerprint_edits(read_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents and the one of each that stays."""
    return minhash.near_duplicates(read_table(spark, root, "documents"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return embedding_links.similar_embeddings(read_table(spark, root, "embeddings"))


def passage_removals(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses to passages of 50 bytes that earlier documents hold, and a digest of the rest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeated_passages(docs).select(
        "document.doc_id", F.col("n_bytes").cast("long"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether they are more than a short context holds."""
    counts = token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_file())
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove from each source in each order, with the good and toxic documents among it."""
    labels = read_table(spark, root, "labels").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1)).alias("good"), F.max((F.col("toxic") == 1)).alias("toxic"))
    failures = filter_audit.documents_with_failures(read_table(spark, root, "documents"))
    return filter_audit.audit_filters(failures.join(labels, "doc_id", "left"), marks=["good", "toxic"])


def middle_examples(spark: SparkSession, root: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of the text rebuilt from it."""
    examples = fill_in_middle.fill_in_middle(read_table(spark, root, "documents"))
    return examples.select(
        "doc_id", F.col("n_words").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.original_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
