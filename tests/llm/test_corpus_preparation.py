"""Token counts, filter audits and fill-in-the-middle examples against plain versions. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexiflow.llm import fill_in_middle, filter_audit, token_counts

WORDS = "stone River lamp apple green tower quiet market window paper seven bridge cloud letter garden metal".split()
COLUMNS = "doc_id long, text string, source string, size string, part string, digest string"


def prose(seed: int, words: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


@pytest.fixture(scope="module")
def texts():
    shared = prose(7, 900)
    return [None, "", " ", "one", " one  two \n", prose(1, 30), prose(2, 6000), prose(2, 6000), "x" * 9000, "é日本" * 4000,
            " " * 5000 + "end", "a  <|endoftext|> b <|endoftext|>" * 300, "keep <P> as it is", "A B C D",
            prose(3, 40) + shared, prose(4, 50) + "\n" + shared + "\t", "\0 a\0b", "don't won't it's " * 700, prose(5, 210) + " 100%",
            "ONE " * 300, "word\r\n" * 250]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(n * 3, text, None if n % 5 == 0 else f"s{n % 2}", "clash", "clash", "clash") for n, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[6:7], COLUMNS)  # one row twice


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize(("piece", "overlap"), [(1 << 16, 512), (700, 64), (257, 16)])
def test_token_counts_match_the_tokenizer(docs, texts, tokenizer_file, piece, overlap):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    got = token_counts.count_tokens(docs, tokenizer_file, piece, overlap).collect()
    want = [(n * 3, len((text or "").encode()), len(tokenizer.encode(text or "", add_special_tokens=False).ids)) for n, text in enumerate(texts)]
    assert sorted(tuple(row) for row in got) == sorted(want + want[6:7])


def word_units(text: str) -> list[str]:
    return re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)


def plain_example(doc_id: int, text: str) -> tuple:
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    one, other, chosen, order = (int(digest[at:at + 8], 16) for at in range(0, 32, 8))
    units = word_units(text)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or chosen % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted((one % (len(units) + 1), other % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if order % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middle_examples_match_a_plain_version(spark, texts):
    rows = [(n, texts[n % len(texts)], "x") for n in range(400)]  # each text under many ids, so that most are cut
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    got = fill_in_middle.fill_in_middle(docs).withColumn("back", fill_in_middle.original_text(F.col("text"), F.col("form"))).collect()
    assert len(got) == 400 and {row.form for row in got} == {"plain", "psm", "spm"}
    for row in got:
        text = rows[row.doc_id][1] or ""
        assert tuple(row)[1:6] == plain_example(row.doc_id, text)
        assert row.back == text


def test_shared_chunks_are_read_once(texts):
    data = [text.encode() for text in texts[14:16]]
    cache = fill_in_middle.ChunkCache()
    for text in data:
        cuts = fill_in_middle.WordCuts(np.frombuffer(text, np.uint8), np.array([0, len(text)]), cache)
        units = word_units(text.decode())
        assert [cuts.cut(0, n)[0] for n in range(cuts.count(0) + 1)] == np.cumsum([0, *map(len, units)]).tolist()
    assert cache.shared >= 2
    key = next(iter(cache.known))
    cache.known[key] = b"other bytes", (99, True, True, 99)  # a hash that two chunks share by chance
    assert cache.summary(key, b"a b c") == (2, False, True, 5)


def plain_audit(rows):
    """rows: part, failed filters, marks of each document."""
    out = {}
    for part in {part for part, *_ in rows}:
        own = [(failed, marks) for p, failed, marks in rows if p == part]
        total, steps = dict.fromkeys("ABCDE", 0), {}
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [doc for doc in left if name in doc[0]]
                left = [doc for doc in left if name not in doc[0]]
                total[name] += len(gone)
                steps["".join(order), step] = (len(left), len(gone), sum(name in failed for failed, _ in own) - len(gone),
                                               sum(failed == {name} for failed, _ in own), *(sum(mark in marks for _, marks in gone) for mark in ("good", "toxic")))
        out |= {(part, order, step): (*counts, total[order[step - 1]]) for (order, step), counts in steps.items()}
    return out


def test_filter_audit_matches_a_plain_version(spark, docs, texts):
    rows, seen = [], set()
    for n, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {name for name, fails in (("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
                  ("C", 100 * len(re.findall("[A-Z]", text)) > 2 * len(text)), ("D", re.search("[#$%&*|]", text)), ("E", text in seen)) if fails}
        seen.add(text)
        rows.append(("" if n % 5 == 0 else f"s{n % 2}", failed, {mark for mark, every in (("good", 2), ("toxic", 3)) if n % every == 0}))
    assert set.union(*(failed for _, failed, _ in rows)) == set("ABCDE")
    marks = spark.createDataFrame([(n * 3, n % 2 == 0, n % 3 == 0) for n in range(len(texts))], "doc_id long, good boolean, toxic boolean")
    failures = filter_audit.documents_with_failures(docs.drop("part")).join(marks, "doc_id")
    got = filter_audit.audit_filters(failures, marks=["good", "toxic"]).collect()
    assert {tuple(row)[:3]: tuple(row)[3:] for row in got} == plain_audit(rows)
    assert len(got) == 600 * 3


def test_unions_of_sorted_lists():
    random = np.random.default_rng(5)
    for _ in range(300):
        lists = [sorted(set(random.integers(0, random.integers(1, 200), random.integers(0, 60)).tolist())) for _ in range(random.integers(0, 6))]
        assert filter_audit.union_size(lists) == len(set().union(*lists))
    assert filter_audit.gallop([1, 3, 5, 7, 9], 1, 8) == 4 and filter_audit.gallop([1, 3], 0, 99) == 2


def test_empty_tables_and_missing_ids(spark, docs, tokenizer_file):
    for rows in (docs.limit(0), docs.limit(0).repartition(2)):
        assert token_counts.count_tokens(rows, tokenizer_file).count() == 0
        assert fill_in_middle.fill_in_middle(rows).count() == 0
        assert filter_audit.audit_filters(filter_audit.documents_with_failures(rows)).count() == 0
    nobody = spark.createDataFrame([(None, "a b", None), (None, None, None)], "doc_id long, text string, source string")
    assert {(row.doc_id, row.n_tokens) for row in token_counts.count_tokens(nobody, tokenizer_file).collect()} == {(None, 2), (None, 0)}
    assert fill_in_middle.fill_in_middle(nobody).count() == 2
    audit = filter_audit.audit_filters(filter_audit.documents_with_failures(nobody)).filter("filter_order = 'ABCDE' and step = 1").collect()
    assert [(row.part, row.kept, row.removed) for row in audit] == [("", 0, 1)]  # rows without an id count as one document
