"""Column functions over text: white space, punctuation, tokenizers, token filters and n-grams.

Every function takes and returns a Column, so it stays inside whole-stage code generation.
The regular expressions are written so that Java's engine (Spark) and RE2 (DuckDB) read them alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space property, spelled out: tab to carriage return, space, next line, no-break space,
# ogham space mark, en quad to hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITE_SPACE = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
WS_RUN = f"[{WHITE_SPACE}]+"

# The 32 ASCII punctuation characters, in code-point order.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _class_of(chars: str) -> str:
    return "".join("\\" + c for c in chars)


ASCII_PUNCT_CLASS = _class_of(ASCII_PUNCTUATION)
ASCII_PUNCT_NO_APOSTROPHE_CLASS = _class_of(ASCII_PUNCTUATION.replace("'", ""))

# Word runs (letters, digits, underscore) and every other non-white-space character alone.
PUNCT_TOKEN_PATTERN = f"[\\p{{L}}\\p{{N}}_]+|[^\\p{{L}}\\p{{N}}_{WHITE_SPACE}]"
# Runs of two or more letters, digits or underscores.
WORD_TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Split points of the filtered tokenizer: white space and ASCII punctuation except the apostrophe.
FILTER_SPLIT_PATTERN = f"[{WHITE_SPACE}{ASCII_PUNCT_NO_APOSTROPHE_CLASS}]+"
ALPHABETIC_PATTERN = r"^\p{L}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_white_space(text: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(text), f"^{WS_RUN}|{WS_RUN}$", "")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each white-space run to one space and trim both ends; NULL stays NULL."""
    return trim_white_space(F.regexp_replace(_col(text), WS_RUN, " "))


def strip_punctuation(text: Column | str) -> Column:
    """Replace each ASCII punctuation character by a space, then normalise white space; case is kept."""
    return normalize_whitespace(F.regexp_replace(_col(text), f"[{ASCII_PUNCT_CLASS}]", " "))


def tokenize_punct(text: Column | str) -> Column:
    """Lower-cased word runs, with each punctuation or symbol character as its own token."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(PUNCT_TOKEN_PATTERN), 0)


def tokenize_words(text: Column | str) -> Column:
    """Lower-cased runs of at least two letters, digits or underscores."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_TOKEN_PATTERN), 0)


def tokenize_filtered(text: Column | str) -> Column:
    """Lower-cased pieces between white space and ASCII punctuation other than the apostrophe."""
    return F.filter(F.split(F.lower(_col(text)), FILTER_SPLIT_PATTERN), lambda t: t != "")


def split_white_space(text: Column | str) -> Column:
    """Non-empty white-space separated tokens, case kept."""
    return F.filter(F.split(_col(text), WS_RUN), lambda t: t != "")


def tokens_or_empty(tokens: Column) -> Column:
    """Treat the tokens of NULL text as no tokens."""
    return F.coalesce(tokens, F.array().cast("array<string>"))


def remove_stop_words(tokens: Column | str, stop_words: list[str]) -> Column:
    """Drop tokens whose lower-cased form is a stop word, keeping order and repeats.

    The membership test is an IN list, which the optimizer turns into a hash-set lookup.
    """
    words = sorted(set(stop_words))
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(words))


def keep_alphabetic(tokens: Column | str) -> Column:
    """Keep tokens made only of Unicode letters."""
    return F.filter(_col(tokens), lambda t: t.rlike(ALPHABETIC_PATTERN))


def with_bigrams(tokens: Column | str) -> Column:
    """Unigrams in order, followed by each adjacent pair joined by one space."""
    t = _col(tokens)
    n = F.greatest(F.size(t) - 1, F.lit(0))
    bigrams = F.zip_with(F.slice(t, 1, n), F.slice(t, 2, n), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(t, bigrams)


def english_stop_words() -> list[str]:
    """Spark's built-in 181-word English stop-word list."""
    from pyspark.ml.feature import StopWordsRemover

    return list(StopWordsRemover.loadDefaultStopWords("english"))


def sentiment_label(sentiment: Column | str) -> Column:
    """1 for 'positive', 0 for 'negative' after trimming and lower-casing; NULL otherwise."""
    s = F.lower(trim_white_space(_col(sentiment)))
    return F.when(s == "positive", F.lit(1)).when(s == "negative", F.lit(0)).otherwise(F.lit(None).cast("int"))


def threshold(score: Column | str, t: float = 0.5, inclusive: bool = False) -> Column:
    """Class from a score: strict (score > t) by default, or inclusive (score >= t)."""
    s = _col(score)
    return ((s >= t) if inclusive else (s > t)).cast("int")
