"""Reference SQL (DuckDB dialect) restating what the per-review text jobs return; used by the tests."""

from lexiflow.functions.text import (
    ASCII_PUNCT_CLASS,
    FILTER_SPLIT_PATTERN,
    PUNCT_TOKEN_PATTERN,
    WORD_TOKEN_PATTERN,
    WS_RUN,
)


def _q(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("'", "''") + "'"


def unicode_lower(x: str) -> str:
    """SQL lower-casing with the two full Unicode mappings the data needs: dotted capital I becomes i with a
    combining dot, and a capital sigma ending a word becomes the final sigma."""
    dotted = "replace(" + x + ", '\u0130', 'i\u0307')"
    final = "regexp_replace(" + dotted + ", '(\\p{L})\u03a3($|[^\\p{L}])', '\\1\u03c2\\2', 'g')"
    return "lower(" + final + ")"


def normalize_ws(x: str) -> str:
    return "regexp_replace(regexp_replace(" + x + ", " + _q(WS_RUN) + ", ' ', 'g'), '^ | $', '', 'g')"


def extract_all(x: str, pattern: str) -> str:
    return "regexp_extract_all(" + x + ", " + _q(pattern) + ")"


LOWER = unicode_lower("review")

UNIQUE_REVIEWS = "WITH r AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id) = 1)\n"

NORMALIZE_WHITESPACE_SQL = UNIQUE_REVIEWS + "SELECT review_id, " + normalize_ws("review") + " AS out FROM r"

STRIP_PUNCTUATION_SQL = UNIQUE_REVIEWS + (
    "SELECT review_id, " + normalize_ws("regexp_replace(review, " + _q("[" + ASCII_PUNCT_CLASS + "]") + ", ' ', 'g')")
    + " AS out FROM r")

TOKENIZE_WORDS_SQL = UNIQUE_REVIEWS + "SELECT review_id, " + extract_all(LOWER, WORD_TOKEN_PATTERN) + " AS tokens FROM r"

TOKENIZE_PUNCT_SQL = UNIQUE_REVIEWS + "SELECT review_id, " + extract_all(LOWER, PUNCT_TOKEN_PATTERN) + " AS tokens FROM r"

TOKENIZE_FILTERED_SQL = UNIQUE_REVIEWS + (
    "SELECT review_id, list_filter(regexp_split_to_array(" + LOWER + ", " + _q(FILTER_SPLIT_PATTERN) + "),"
    " lambda x: x <> '') AS tokens FROM r")

KEEP_ALPHABETIC_SQL = UNIQUE_REVIEWS + (
    "SELECT review_id, list_filter(" + extract_all(LOWER, PUNCT_TOKEN_PATTERN) + ","
    " lambda x: regexp_full_match(x, '\\p{L}+')) AS tokens FROM r")

WORD_NGRAMS_SQL = UNIQUE_REVIEWS + (
    "SELECT review_id, CASE WHEN t IS NULL THEN NULL ELSE"
    " list_concat(t, list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) END AS ngrams"
    " FROM (SELECT review_id, " + extract_all(LOWER, WORD_TOKEN_PATTERN) + " AS t FROM r)")

ENCODE_LABELS_SQL = UNIQUE_REVIEWS + (
    "SELECT review_id, sentiment, CASE lower(regexp_replace(sentiment, " + _q("^" + WS_RUN + "|" + WS_RUN + "$")
    + ", '', 'g')) WHEN 'positive' THEN 1 WHEN 'negative' THEN 0 END AS label FROM r")
