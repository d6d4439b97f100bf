"""Character alphabets: folding text to a small ASCII alphabet and encoding characters as ids.

Folding means canonical decomposition (NFD) followed by dropping every character outside the alphabet.
Spark has no Unicode normalisation function, so the decomposition is compiled once into a `translate`
table derived from Python's `unicodedata`: every code point whose decomposition keeps exactly one alphabet
character maps to it (no code point keeps more than one); everything else outside the alphabet is then
removed by one regular expression.
"""

from __future__ import annotations

import string
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The name classifier's alphabet: ASCII letters, period, comma and apostrophe (55 symbols).
CLASSIFIER_ALPHABET = string.ascii_letters + ".,'"
# The name generator's alphabet: ASCII letters and apostrophe; id 53 is the end marker.
GENERATOR_ALPHABET = string.ascii_letters + "'"
END_MARKER = "<EOS>"
END_ID = len(GENERATOR_ALPHABET)


@lru_cache(maxsize=None)
def decomposition_table(alphabet: str) -> tuple[str, str]:
    """(from, to) strings for `translate`: characters whose NFD keeps one alphabet character."""
    allowed = set(alphabet)
    src, dst = [], []
    for cp in range(0x80, 0x30000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        kept = [c for c in unicodedata.normalize("NFD", ch) if c in allowed]
        if len(kept) == 1:
            src.append(ch)
            dst.append(kept[0])
    return "".join(src), "".join(dst)


def _outside_class(alphabet: str) -> str:
    return "[^" + "".join("\\" + c if not c.isalnum() else c for c in alphabet) + "]"


def fold_to_alphabet(text: Column, alphabet: str = CLASSIFIER_ALPHABET) -> Column:
    """Decompose accented characters and drop everything outside `alphabet`, spaces and hyphens included."""
    src, dst = decomposition_table(alphabet)
    return F.regexp_replace(F.translate(text, src, dst), _outside_class(alphabet), "")


def char_ids(text: Column) -> Column:
    """Generator alphabet ids of a folded name: a-z 0-25, A-Z 26-51, apostrophe 52."""
    def one(ch: Column) -> Column:
        code = F.ascii(ch)
        return (F.when((code >= 97) & (code <= 122), code - 97)
                .when((code >= 65) & (code <= 90), code - 65 + 26)
                .when(ch == "'", F.lit(52))).cast("int")

    return F.transform(F.filter(F.split(text, ""), lambda c: c != ""), one)


def decode_chars(ids: Column) -> Column:
    """The text behind generator alphabet ids; the end marker gives no character."""
    letters = F.lit(string.ascii_lowercase + string.ascii_uppercase + "'")
    return F.array_join(F.transform(F.filter(ids, lambda i: i != END_ID), lambda i: F.substring(letters, i + 1, F.lit(1))), "")


def symbol_order(symbol: Column) -> Column:
    """Tie-break order of generator symbols: a-z, A-Z, apostrophe, then the end marker."""
    code = F.ascii(symbol)
    return (F.when(symbol == END_MARKER, F.lit(END_ID))
            .when((code >= 97) & (code <= 122), code - 97)
            .when((code >= 65) & (code <= 90), code - 65 + 26)
            .otherwise(F.lit(52))).cast("int")
