"""Mix sources to target weights: equal blocks of words go to the sources, and to their shards, by highest quotients.

Sainte-Lague apportionment gives a party with v votes its s-th seat if v / (2s - 1) is among the highest quotients.
Seats are blocks of words here, and the parties are the shards of the sources, with their shares of the targets as votes.
Most seats are certain from a party's share alone, so quotients are compared for the last few seats of each party only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.llm.text_arrays import free_name
from lexiflow.operators.ordering import positions
from lexiflow.operators.sizing import broadcast_if_small
from lexiflow.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SHARD_WORDS = 2_000_000
MAX_BLOCK_WORDS = 1024


def word_count(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Each source's size and its target: source, source_size, target.

    `sizes` has source and size for each document. Sources in code-point order (NULL last) take the weights in
    turn. No target exceeds `max_repeats` times its source; the excess is shared by weight among the others.
    The table has one row for each source, so ordering it in one task is cheap.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_turn) - 1) % len(weights)
    weighted = (sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
                .withColumn("most", F.col("source_size") * F.lit(float(max_repeats))))
    # Sources fill up in the order of most / weight; the first that holds its share ends the filling.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = weighted.select(
        "*",
        F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("full"),
        F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)).alias("open_weight"),
        F.sum("source_size").over(everything).alias("total"))
    share = (F.col("total") - F.col("full")) / F.col("open_weight")
    level = F.max(F.when(F.col("most") / F.col("weight") >= share, share)).over(everything)
    return filled.select("source", "source_size",
                         F.least("most", F.col("weight") * F.coalesce(level, F.lit(0.0))).alias("target"))


def apportion(parties: DataFrame, seats: int) -> DataFrame:
    """`parties` with `quota`: `seats` seats dealt by highest quotients of `votes`; of equal quotients, in order of source and shard.

    With V votes and n parties, the divisor that gives out exactly all seats lies between V / (seats + n/2) and
    V / (seats - n/2). So a party's seats are known but for about votes * n / V of them, three a party on average.
    """
    whole = parties.agg(F.sum("votes").alias("votes"), F.count(F.when(F.col("votes") > 0, 1)).alias("n")).first()
    if not whole["n"]:
        return parties.withColumn("quota", F.lit(0).cast("long"))
    share = F.col("votes") * F.lit(seats / whole["votes"])
    doubt = F.col("votes") * F.lit(whole["n"] / 2 / whole["votes"]) + 1
    known = parties.withColumn("sure", F.greatest(F.floor(share - doubt), F.lit(0)).cast("long"))
    left = seats - known.agg(F.sum("sure")).first()[0]
    seat = F.explode(F.sequence(F.col("sure") + 1, F.ceil(share + doubt).cast("long")))
    open_seats = known.filter("votes > 0").select("source", "shard", "votes", seat.alias("seat")).withColumn(
        "quotient", F.col("votes") / (2 * F.col("seat") - 1))
    ranked = positions(open_seats, [], [-F.col("quotient")], [F.col("quotient").desc(), "source", "shard", "seat"], out="rank")
    won = ranked.filter(F.col("rank") < left).groupBy(F.col("source").alias("of"), F.col("shard").alias("part")).agg(F.count(F.lit(1)).alias("won"))
    return known.join(won, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("part")), "left").select(
        *parties.columns, (F.col("sure") + F.coalesce("won", F.lit(0))).alias("quota"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, seed: int = 7,
                  max_repeats: int = MAX_REPEATS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """How many words of each document the mix takes: document, size, source_size, target, taken, whole, parts.

    `docs` has doc_id, source and size (words); other columns, whatever their names, stay inside the struct
    `document`. A source's documents are dealt to shards of about `shard_words` words. As many equal blocks as make up
    all words are apportioned to the shards, none beyond `max_repeats` times its words. A shard's documents stand in a seeded order; the quota takes the shard
    `whole` times, and a run of blocks from a seeded start for what is left: `parts` holds the word ranges
    [first, last) taken of the document besides its `whole` copies.

    Documents without words take nothing. Equal rows count separately. An empty table gives an empty result. NULL
    sources form one source, and NULL doc_ids are documents like others.
    """
    rows = docs.select(F.struct("*").alias("document"), "doc_id", "source", F.col("size").cast("long").alias("size"))
    targets = materialize(source_targets(rows, weights, max_repeats))  # each use would read all texts again
    whole = targets.agg(F.sum("target").alias("words"), F.min(F.when(F.col("target") > 0, F.least("target", "source_size"))).alias("smallest")).first()
    block = max(1, min(MAX_BLOCK_WORDS, int((whole["smallest"] or 0) / 500)))
    plan = targets.withColumnRenamed("source", "of_source")
    dealt = (rows.join(broadcast_if_small(plan, 200), F.col("source").eqNullSafe(F.col("of_source")))
             .withColumn("shards", F.ceil(F.col("source_size") / F.lit(shard_words)))
             .withColumn("order", F.xxhash64(F.lit(seed), "doc_id"))
             .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.greatest("shards", F.lit(1)))))
    shares = dealt.groupBy("source", "shard").agg(F.sum("size").alias("words"), F.first("target").alias("target"), F.first("source_size").alias("source_size"))
    votes = F.when(F.col("source_size") > 0, F.col("target") * F.col("words") / F.nullif("source_size", F.lit(0))).otherwise(0.0)
    parties = materialize(shares.select("source", "shard", votes.alias("votes")))
    quotas = apportion(parties, round((whole["words"] or 0) / block)).select(
        F.col("source").alias("quota_source"), F.col("shard").alias("quota_shard"), F.col("quota").alias("blocks"))
    dealt = dealt.join(broadcast_if_small(materialize(quotas), 200),
                       F.col("source").eqNullSafe(F.col("quota_source")) & (F.col("shard") == F.col("quota_shard")))
    shard = Window.partitionBy("source", "shard")
    line = shard.orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (dealt.withColumn("at", F.coalesce(F.sum("size").over(line), F.lit(0)))
              .withColumn("length", F.sum("size").over(shard)).withColumn("block", F.lit(block)))
    quota = F.least("blocks", F.floor(F.lit(max_repeats) * F.col("length") / F.col("block"))) * F.col("block")
    start = F.pmod(F.xxhash64(F.lit(seed + 2), "source", "shard"), F.ceil(F.col("length") / F.col("block"))) * F.col("block")
    taken = (placed.withColumn("quota", F.when(F.col("length") > 0, quota).otherwise(0).cast("long"))
             .withColumn("whole", F.when(F.col("length") > 0, F.floor(F.col("quota") / F.col("length"))).otherwise(0))
             .withColumn("rest", F.col("quota") - F.col("whole") * F.col("length"))
             .withColumn("start", F.when(F.col("length") > 0, start).otherwise(0)))
    # The run may pass the end of the shard's line and go on at its beginning.
    def part(first: Column, last: Column) -> Column:
        return F.struct(F.greatest(first - F.col("at"), F.lit(0)).cast("long").alias("first"),
                        F.least(last - F.col("at"), F.col("size")).cast("long").alias("last"))

    runs = F.array(part(F.col("start"), F.least(F.col("start") + F.col("rest"), F.col("length"))),
                   part(F.lit(0), F.col("start") + F.col("rest") - F.col("length")))
    taken = taken.withColumn("parts", F.filter(runs, lambda run: run["last"] > run["first"]))
    words = F.col("whole") * F.col("size") + F.aggregate(
        "parts", F.lit(0).cast("long"), lambda total, run: total + run["last"] - run["first"])
    return taken.select("document", "size", "source_size", "target", words.alias("taken"), "whole", "parts")


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, with the columns of `docs`: a document taken twice stands there twice, and one
    taken in part keeps the words taken, with the white space before each. n_chars follows the text."""
    columns, given = docs.columns, free_name("given_size", docs.columns)
    if "size" in columns:  # a column of that name stays as it is
        docs = docs.withColumn(given, F.col("size"))
    mix = mix_documents(docs.withColumn("size", word_count(F.col("text"))), **options)
    whole = F.transform(F.when(F.col("whole") > 0, F.sequence(F.lit(1), F.col("whole").cast("int"))).otherwise(
        F.array().cast("array<int>")), lambda _: F.struct(F.lit(0).cast("long").alias("first"), F.col("size").alias("last")))
    copies = mix.select("document", "size", F.explode(F.concat(whole, "parts")).alias("run"))
    words = F.regexp_extract_all(F.col("document.text"), F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    text = F.when((F.col("run.first") == 0) & (F.col("run.last") == F.col("size")), F.col("document.text")).otherwise(
        F.array_join(F.slice(words, (F.col("run.first") + 1).cast("int"), (F.col("run.last") - F.col("run.first")).cast("int")), ""))
    out = copies.select(F.col("document"), text.alias("text"))
    fresh = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return out.select(*[fresh.get(name, F.col("document").getField(given if name == "size" else name)).alias(name) for name in columns])
