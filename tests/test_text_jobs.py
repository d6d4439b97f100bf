"""Per-review text jobs against reference SQL, and worked examples of the operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexiflow.functions import text as T
from lexiflow.plans import text_jobs as J
from lexiflow.plans import text_sql as S
from tests.oracle import assert_matches_sql

CASES = [
    (J.normalize_whitespace, S.NORMALIZE_WHITESPACE_SQL),
    (J.strip_punctuation, S.STRIP_PUNCTUATION_SQL),
    (J.tokenize_words, S.TOKENIZE_WORDS_SQL),
    (J.tokenize_punct, S.TOKENIZE_PUNCT_SQL),
    (J.tokenize_filtered, S.TOKENIZE_FILTERED_SQL),
    (J.keep_alphabetic, S.KEEP_ALPHABETIC_SQL),
    (J.word_ngrams, S.WORD_NGRAMS_SQL),
    (J.encode_labels, S.ENCODE_LABELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), sql, folder)


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("o")).first()["o"]


def test_strip_punctuation_example(spark):
    noisy = "I am tired... I like fruits, and umm milk!"
    assert _one(spark, T.strip_punctuation, noisy) == "I am tired I like fruits and umm milk"
    assert _one(spark, T.strip_punctuation, "a\\b") == "a b"


def test_whitespace_includes_no_break_space(spark):
    assert _one(spark, T.normalize_whitespace, "  a \tb 　") == "a b"
    assert _one(spark, T.normalize_whitespace, None) is None


def test_tokenizers(spark):
    assert _one(spark, T.tokenize_punct, "Don't stop, 3.5!") == ["don", "'", "t", "stop", ",", "3", ".", "5", "!"]
    assert _one(spark, T.tokenize_words, "I saw a 10/10 film_x") == ["saw", "10", "10", "film_x"]
    assert _one(spark, T.tokenize_filtered, "It's  good,bad") == ["it's", "good", "bad"]
    assert _one(spark, T.tokenize_punct, "") == []


def test_bigrams(spark):
    assert _one(spark, lambda c: T.with_bigrams(T.tokenize_words(c)), "aa bb cc") == ["aa", "bb", "cc", "aa bb", "bb cc"]
    assert _one(spark, lambda c: T.with_bigrams(T.tokenize_words(c)), "aa") == ["aa"]
    assert _one(spark, lambda c: T.with_bigrams(T.tokenize_words(c)), "") == []


def test_stop_words_keep_order_and_repeats(spark):
    words = T.english_stop_words()
    assert len(words) == 181
    got = _one(spark, lambda c: T.remove_stop_words(T.tokenize_punct(c), words), "The film, THE film is good")
    assert got == ["film", ",", "film", "good"]


WHITE_SPACE_CHARS = "\t\n\x0b\f\r \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + \
    "    　"


def _brute_stem(text, rules):
    if text is None:
        return None
    for ch in WHITE_SPACE_CHARS:
        text = text.replace(ch, " ")
    out = []
    for word in (w.lower() for w in text.split(" ") if w):
        for step in sorted({r[0] for r in rules}):
            hits = [r for r in rules if r[0] == step and word.endswith(r[1]) and len(word) - len(r[1]) >= r[3]]
            if hits:
                _, suffix, repl, _ = max(hits, key=lambda r: len(r[1]))
                word = word[:len(word) - len(suffix)] + repl
        out.append(word)
    return " ".join(out)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_stem_reviews_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    rules = [tuple(r) for r in spark.read.parquet(f"{folder}/suffix_rules.parquet")
             .select("step", "suffix", "replacement", "min_stem").collect()]
    raw = {r["review_id"]: r["review"] for r in spark.read.parquet(f"{folder}/reviews.parquet").collect()}
    got = {r["review_id"]: r["out"] for r in J.stem_reviews(spark, folder).collect()}
    assert got == {k: _brute_stem(v, rules) for k, v in raw.items()}
