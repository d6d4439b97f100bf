"""WordPiece encoding and decoding: worked examples, unknown words, layout and a round trip on the tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from lexiflow.operators import subword as SW
from lexiflow.operators.encoder import extract_features
from lexiflow.plans import subword_jobs as J


def _pieces(spark, extra):
    base = [(0, "[PAD]"), (100, "[UNK]"), (101, "[CLS]"), (102, "[SEP]")]
    return spark.createDataFrame(base + extra, "piece_id int, piece string")


def test_tokenizing_example_and_unknown(spark):
    pieces = _pieces(spark, [(7, "to"), (8, "token"), (9, "##izing"), (10, "!")])
    docs = spark.createDataFrame([(1, "Tokenizing!"), (2, "Tokenx"), (3, None)], "id int, t string")
    got = {r["id"]: r for r in SW.encoder_inputs(docs, "id", "t", pieces, 6).collect()}
    assert got[1]["input_ids"] == [101, 8, 9, 10, 102, 0]
    assert got[1]["attention_mask"] == [1, 1, 1, 1, 1, 0] and got[1]["token_type_ids"] == [0] * 6
    assert got[2]["input_ids"] == [101, 100, 102, 0, 0, 0]
    assert got[3]["input_ids"] == [101, 102, 0, 0, 0, 0]
    text = {r["id"]: r["text"] for r in SW.decode(SW.encoder_inputs(docs, "id", "t", pieces, 6), "id", "input_ids", pieces).collect()}
    assert text[1] == "tokenizing !"


def test_truncation_keeps_first_pieces(spark):
    pieces = _pieces(spark, [(7, "a"), (8, "b")])
    docs = spark.createDataFrame([(1, "a b a b a")], "id int, t string")
    assert SW.encoder_inputs(docs, "id", "t", pieces, 5).first()["input_ids"] == [101, 7, 8, 7, 102]


def test_accents_are_stripped(spark):
    df = spark.createDataFrame([("Ça va, Éloïse?",)], "t string")
    assert df.select(SW.basic_words(F.col("t"))).first()[0] == ["ca", "va", ",", "eloise", "?"]


def test_decode_reencode_round_trip(spark, sf0001):
    inputs = J.subword_encoder_inputs(spark, sf0001)
    decoded = J.subword_decode(spark, sf0001)
    pieces = spark.read.parquet(f"{sf0001}/wordpieces.parquet")
    again = SW.encoder_inputs(decoded, "review_id", "text", pieces, 512)
    a = {r["review_id"]: r["input_ids"] for r in inputs.collect()}
    b = {r["review_id"]: r["input_ids"] for r in again.collect()}
    checked = 0
    for k, ids in a.items():
        if 100 in ids or ids[-1] != 0:
            continue
        assert b[k] == ids, k
        checked += 1
    assert checked > 10


def test_pretrained_vectors_cover_whole_texts(spark):
    pieces = _pieces(spark, [(7, "to"), (8, "token"), (9, "##izing"), (10, "!")])
    vectors = spark.createDataFrame([("token", [2.0, 1.0]), ("to", [0.0, 3.0]), ("izing", [9.0, 9.0])], "token string, vector array<double>")
    docs = spark.createDataFrame([(1, "Tokenizing! to"), (2, "!"), (3, None), (4, "! " * 600 + "token")], "id int, t string")
    got = {r["id"]: r["hidden"] for r in SW.pooled_piece_vectors(docs, "id", "t", pieces, vectors, 2).collect()}
    assert got == {1: [1.0, 2.0, 2.0, 3.0], 2: [0.0] * 4, 3: [0.0] * 4, 4: [2.0, 1.0, 2.0, 1.0]}


def test_features_of_a_given_encoder(spark):
    def make():
        return lambda ids, mask: (ids * mask).sum(axis=1, keepdims=True).astype("float32")

    rows = spark.createDataFrame([(1, [3, 4, 5], [1, 1, 0])], "id int, ids array<int>, mask array<int>")
    assert rows.select(extract_features(F.col("ids"), F.col("mask"), make, 3)).first()[0] == [7.0]


def test_texts_are_encoded_where_they_are(spark):
    pieces = _pieces(spark, [(7, "to"), (8, "##ken")])
    docs = spark.createDataFrame([(1, "token to"), (2, "ken " + "to" * 60)], "id int, t string")
    inputs = SW.encoder_inputs(docs, "id", "t", pieces, 6, ["t"])
    assert inputs.columns[:2] == ["id", "t"] and "Exchange" not in inputs._jdf.queryExecution().toString()
    assert [r["input_ids"] for r in inputs.orderBy("id").collect()] == [[101, 7, 8, 7, 102, 0], [101, 100, 100, 102, 0, 0]]


def test_ids_are_decoded_where_they_are(spark):
    pieces = _pieces(spark, [(7, "to"), (8, "##ken")])
    rows = spark.createDataFrame([(1, [101, 7, 8, 999, 7, 102, 0]), (2, []), (3, None)], "id int, ids array<int>")
    text = SW.decode(rows, "id", "ids", pieces)
    assert "Exchange" not in text._jdf.queryExecution().toString()
    assert {r["id"]: r["text"] for r in text.collect()} == {1: "token to", 2: "", 3: ""}
