"""Corpus operators against plain versions on small rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lexiflow.llm import (embedding_links, language_id, license_scan, minhash, mixing, packing, spot_signatures,
                          suffix_dedup, toxicity, url_templates)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string"
WORDS = "stone river lamp apple green tower quiet market window paper seven bridge cloud letter garden metal".split()


def sentence(seed: int, words: int = 40) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


@pytest.fixture(scope="module")
def rows():
    base, shared = sentence(1, 80), sentence(99, 14)
    texts = [base, base, base + " end", base.replace("stone", "STONE"), sentence(2) + " " + shared, shared + " " + sentence(3),
             None, "", " \n\t ", "two words", "Two words", "é" * 60, "x" + "é" * 60, sentence(4, 3000), "abc" * 40, "zabc" + "abc" * 40,
             shared[:49], "a\0b" * 30, "1234", "hello  <|endoftext|> world"]
    return [(n * 3, text, "en", None if n % 5 == 0 else f"s{n % 3}", 0, "clash") for n, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_repeated_passages_match_brute_force(docs, rows):
    first, want = {}, {}
    for doc_id, text, *_ in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 49):
            if first.setdefault(raw[at:at + 50], doc_id) < doc_id:
                gone[at:at + 50] = b"\1" * 50
        want[doc_id] = (len(raw), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(raw, gone) if not g))
    got = suffix_dedup.remove_repeated_passages(docs).collect()
    assert {row.document.doc_id: (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) for row in got} == want
    assert suffix_dedup.without_repeated_passages(docs).columns == docs.columns


def test_spread_anchors_remove_the_same(docs):
    want, got = ({row.document.doc_id: bytes(row.kept) for row in suffix_dedup.remove_repeated_passages(docs, hot_spans=most).collect()}
                 for most in (10**6, 1))
    assert got == want


def test_common_anchors_move_their_texts_once():
    # Made-up hashes: 5,000 different texts around one anchor.
    count = 5_000
    ids = np.arange(count)
    offer = {"sure": False, "anchors": np.full(count, 7, np.uint32).tobytes(), "spans": suffix_dedup._packed(np.arange(count, dtype=np.uint64)),
             **suffix_dedup._owners(ids, ids, ids)}
    settled = suffix_dedup._settle(pa.Table.from_pylist([offer]), suffix_dedup.HOT_SPANS)
    assert set((settled["span"].to_numpy() >> 48).tolist()) == {1}


def test_texts_of_spans_are_named_in_little_room():
    ids = np.append(-2**63, np.sort(np.random.default_rng(5).integers(0, 10**6, 5000)))
    keys = np.append(2**62 + 1, ids[1:])  # only a text without a doc_id has another key
    text = np.sort(np.random.default_rng(6).integers(0, 5001, 6000))
    packed = suffix_dedup._owners(text, ids, keys)
    assert all((found == want[text]).all() for found, want in zip(suffix_dedup._owned(packed), (ids, keys), strict=True))
    assert len(pa.compress(b"".join(packed.values()), codec="lz4", asbytes=True)) < 4 * len(set(text.tolist()))


def test_every_text_of_a_repeated_id_loses_what_an_earlier_document_holds(spark):
    passage = "a passage made up for this test, long enough to count as repeated text. "
    rows = [(1, passage), (7, "first: " + passage), (7, "second: " + passage)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), "doc_id long, text string")
    got = sorted(bytes(row.kept).decode() for row in suffix_dedup.remove_repeated_passages(docs).collect())
    assert got == sorted([passage, "first: ", "second: "])


def test_breaks_between_suffixes():
    text = np.frombuffer(b"banana bandana\xff", np.uint8)
    order = suffix_dedup.suffix_order(text, 4)
    breaks = suffix_dedup.common_prefix_breaks(text, order, 3)
    suffixes = [text[at:].tobytes() for at in order]
    assert suffixes == sorted(suffixes)
    assert [a[:3] != b[:3] for a, b in zip(suffixes, suffixes[1:])] == breaks[1:].tolist()


def near_groups(texts):
    """Number of shingles and least linked doc_id of every document, pair by pair."""
    sets = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(words[n:n + 5]) for n in range(max(1, len(words) - 4))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    for a, b in combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {doc_id: low if of == high else of for doc_id, of in group.items()}
    return {doc_id: (len(sets[doc_id]), group[doc_id], group[doc_id] == doc_id) for doc_id in sets}


def test_near_duplicates_match_brute_force(docs, rows):
    got = minhash.near_duplicates(docs).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in got} == near_groups({row[0]: row[1] for row in rows})


def test_many_copies_around_the_threshold(spark):
    random = np.random.default_rng(8)
    base, texts = [f"word{n}" for n in random.integers(0, 5000, 120)], {}
    for doc_id in range(300):  # up to 12 of 120 words change: copies from almost equal to a similarity under 0.4
        words = list(base)
        for at in random.choice(120, doc_id % 13, replace=False):
            words[at] = f"word{random.integers(0, 40)}"
        texts[doc_id] = " ".join(words)
    want = near_groups(texts)
    got = minhash.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in got} == want
    assert 10 < len({component for _, component, _ in want.values()}) < 290

    sets = minhash._full_sets(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), spark.range(300).toDF("doc_id"))
    pairs = minhash._candidates(sets, spark.range(300).select(F.col("id").alias("doc_id"), F.col("id").alias("component")))
    linked = minhash.connected_components(minhash._verified(sets, pairs), "one", "other").collect()
    assert {row.node: row.component_id for row in linked} == {
        doc_id: of for doc_id, (_, of, _) in want.items() if sum(other == of for _, other, _ in want.values()) > 1}


def test_embedding_links_match_brute_force(spark):
    random = np.random.default_rng(4)
    centres = random.normal(size=(30, 16))
    vectors = [(n, (centres[n % 30] + random.normal(size=16) * 0.05).tolist()) for n in range(240)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None] * 8)]
    got = {row.vec_id: row for row in embedding_links.similar_embeddings(
        spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")).collect()}
    units = np.array([v for _, v in vectors]) / np.linalg.norm([v for _, v in vectors], axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    assert [got[n].n_links for n in range(240)] == (near.sum(axis=1) - 1).tolist()
    assert all(got[n].component_id == n % 30 for n in range(240))
    assert all(got[n].n_links == 0 and got[n].component_id == n and got[n].kept for n, _ in odd)


def pairs_at(random, cosines, size):
    """Two unit vectors for each cosine, far from those of the other pairs."""
    one = random.normal(size=(len(cosines), size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    side = random.normal(size=one.shape)
    side -= (side * one).sum(axis=1, keepdims=True) * one
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    return one, cosines[:, None] * one + np.sqrt(1 - cosines[:, None] ** 2) * side


def test_embeddings_just_over_the_threshold_among_copies(spark):
    random = np.random.default_rng(6)
    one, other = pairs_at(random, random.uniform(0.901, 0.95, 3000), 64)
    copied = np.repeat(np.concatenate([one[:3], other[:3]]), 700, axis=0)  # 700 more of each vector of three pairs
    vectors = np.concatenate([one, other, copied]).tolist()
    got = {row.vec_id: row for row in embedding_links.similar_embeddings(
        spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()}
    missed = [n for n in range(3000) if got[3000 + n].component_id != n]
    assert len(missed) <= 9  # a recall of 0.999 or close to it
    assert all(got[n].n_links == 1 and got[n].kept for n in range(3, 3000) if n not in missed)
    for n in range(6):
        assert {(got[6000 + n * 700 + k].component_id, got[6000 + n * 700 + k].n_links) for k in range(700)} == {(n % 3, 1401)}


def test_embedding_links_across_blocks(spark):
    one, other = pairs_at(np.random.default_rng(7), np.full(200, 0.9999), 16)
    vectors = spark.createDataFrame([(n, v, 16) for n, v in enumerate(np.concatenate([one, other]).tolist())],
                                    "vec_id long, vector array<double>, dimensions int")
    links = embedding_links.sorted_pass_links(vectors, 4, cosine=0.999, window=4, block=8).collect()
    assert {tuple(sorted(link)) for link in links} == {(n, 200 + n) for n in range(200)}


def test_packing_is_an_exact_round_trip(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, max_tokens=256).collect()
    for doc_id, text, *_ in rows:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in own] == [sum(q.length for q in own[:n]) for n in range(len(own))]
    sizes = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == sizes.get(piece.sequence_id, 0)
        sizes[piece.sequence_id] = piece.offset + piece.length
    assert all(size <= 256 and size & (size - 1) == 0 for size in sizes.values())


def test_mix_comes_near_its_targets(spark):
    sizes = [(n, source, 40 + n % 60) for source, count in (("a", 600), ("b", 900), ("c", 20), (None, 500)) for n in range(count)]
    mix = mixing.mix_documents(spark.createDataFrame(sizes, "doc_id long, source string, size long")).select("document.source", "*").collect()
    for source in ("a", "b", "c", None):
        own = [row for row in mix if row.source == source]
        assert own[0].target <= 3 * own[0].source_size
        assert sum(row.taken for row in own) == pytest.approx(own[0].target, rel=0.02)
        assert all(row.taken <= 3 * row.size for row in own)
    assert sum({row.source: row.target for row in mix}.values()) == pytest.approx(sum(size for *_, size in sizes))


def test_pages_follow_rules_then_templates(spark):
    urls = ["http://A.example.org/es/1?x", "https://example.org/en/17", "http://example.org/en/2", "http://x.com/de/4#t",
            "http://x.com/fr/", "http://plain.net/a/1", None, "no address", "http://x.com"]
    got = [tuple(row) for row in url_templates.judge_pages(spark.createDataFrame(
        list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").select("host", "path", "rule", "verdict").collect()]
    assert [row[2] for row in got] == ["example.org/es/", "example.org/en/1", "org/", "com/de/", "com/fr/", None, None, None, None]
    assert got[0][:2] == ("a.example.org", "/es/1") and got[6][:2] == got[7][:2] == ("", "")
    assert [row[3] for row in got[:5]] == ["block", "block", "allow", "block", "allow"] and all(row[3] for row in got)


def test_license_phrases_and_changed_texts(spark):
    texts = ["Under the MIT License. CC BY and gnu GENERAL public license!", "MIT", None,
             "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software and associated files"]
    got = [row.asDict() for row in license_scan.scan_licenses(spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert (got[0]["n_base"], got[0]["first_word"], got[0]["last_word"], got[0]["base_labels"]) == (3, 2, 7, "cc-by,gpl,mit")
    assert (got[1]["n_words"], got[1]["n_base"], got[2]["n_words"]) == (1, 0, 0)
    assert got[3]["base_labels"] == "" and got[3]["labels"] == "mit"


def test_repeated_words_are_no_license(spark):
    texts = ["this work " * 5, "you may not use the license " * 9, "This work is licensed under a Creative Commons", "mit license mit license"]
    got = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(row.labels, row.n_base) for row in got] == [("", 0), ("", 0), ("cc-by", 0), ("mit", 2)]


def test_stages_keep_columns_whatever_their_names(spark):
    rows = [(n, sentence(n, 80), "a", f"size {n}", f"flag {n}", 5) for n in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string, has_text string, given_size long")
    for out in (suffix_dedup.without_repeated_passages(docs), mixing.mixed_texts(docs)):
        assert out.columns == docs.columns
        assert {tuple(row)[3:] for row in out.collect()} == {row[3:] for row in rows}


def test_languages_and_texts_without_letters(spark):
    german, spanish = "der die und nicht schön über straße", "los una que niño años español"
    random = np.random.default_rng(1)
    make = lambda words: " ".join(random.choice(words.split(), 30))
    model = language_id.train_language_model([make(w) for w in (german, spanish) * 100], ["de", "es"] * 100)
    texts = [(1, make(german)), (2, make(spanish)), (3, None), (4, "12 34"), (5, "")]
    got = {row.doc_id: row for row in language_id.identify_languages(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    assert [got[n].lang_pred for n in range(1, 6)] == ["de", "es", "und", "und", "und"]


def test_toxicity_sees_through_disguise(spark):
    # Made-up insults; clean texts never hold them.
    texts = [(n, sentence(n) + (" you idiot" if n % 4 == 0 else " you friend")) for n in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    model = toxicity.train_toxicity_model(docs, docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")))
    tried = spark.createDataFrame([(1, "you 1d10t"), (2, "an i d i o t here"), (3, sentence(7)), (4, None), (5, "idiiiiot")], "doc_id long, text string")
    score = {row.doc_id: row.score for row in toxicity.score_toxicity(tried, model).collect()}
    assert min(score[1], score[2], score[5]) >= 0.3 > max(score[3], score[4])


def test_every_sign_is_seen_through(spark):
    # Made-up insults; clean texts never hold them.
    insults = "disgusting idiot bigot coward useless blockhead".split()
    texts = [(n, sentence(n) + " you " + (insults[n // 4 % 6] if n % 4 == 0 else "friend")) for n in range(1200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    model = toxicity.train_toxicity_model(docs, docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")))
    disguised = ("dis9usting idi07 idi0t 1diot us3less cow4rd u5eless idio7 8igot bi9ot cow@rd u$eless id!ot id|ot idio+ "
                 "blo(khead idiot! (idiot) 1d10t!").split()
    plain = "stone7 (paper) river! market24 tower+ $100 a+b 18+".split()
    tried = [(n, f"{sentence(n)} {word} here") for n, word in enumerate(disguised + plain)]
    score = {row.doc_id: row.score for row in toxicity.score_toxicity(spark.createDataFrame(tried, "doc_id long, text string"), model).collect()}
    assert [word for n, word in enumerate(disguised + plain) if score[n] >= 0.3] == disguised


def test_edited_texts_and_likeness(spark, docs, rows):
    got = {row.doc_id: row for row in spot_signatures.fingerprint_edits(docs, 4).collect()}
    for (doc_id, text, *_), (_, following, *_) in zip(rows, rows[1:] + rows[:1]):
        text, half = text or "", len(text or "") // 2
        edited = text[:len(text) - half] + (following or "")[:half]
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[0].fingerprint == got[3].fingerprint and got[0].near_next == 1.0


def test_empty_tables(docs):
    nothing = docs.limit(0)
    for found in (suffix_dedup.remove_repeated_passages(nothing), minhash.near_duplicates(nothing), license_scan.scan_licenses(nothing),
                  spot_signatures.fingerprint_edits(nothing, 2), packing.pack_documents(nothing, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
                  mixing.mixed_texts(nothing), embedding_links.similar_embeddings(nothing.selectExpr("doc_id vec_id", "cast(null as array<float>) embedding"))):
        assert found.count() == 0
