"""Path trees of several levels and quotas by highest quotients, against plain versions. All rows are made up for the tests."""

from __future__ import annotations

from heapq import heapify, heapreplace

import numpy as np
import pytest

from lexiflow.llm import mixing, url_templates

TREE = "host string, general string, labelled long, blocked long"


def templates(spark, rows):
    return {row.general: row.template for row in url_templates.path_templates(spark.createDataFrame([("h", *row) for row in rows], TREE)).collect()}


def test_siblings_merge_level_by_level(spark):
    got = templates(spark, [("/news/sport/*", 50, 0), ("/news/bets/*", 50, 50), ("/news/arts/*", 50, 1), ("/shop/*", 150, 51), ("", 0, 0), ("/", 0, 0)])
    # News and shop are alike, so their pages stand under one wildcard; below it, bets stand out.
    assert got["/news/sport/*"] == got["/news/arts/*"] != got["/news/bets/*"] and got["/news/bets/*"] == "/*/bets/*"
    assert (got[""], got["/"]) == ("", "/*")


def test_a_place_with_very_many_values_is_a_wildcard(spark):
    titles = [(f"/news/title-{chr(97 + n % 26)}{chr(97 + n // 26)}", 30, 30 * (n % 2)) for n in range(120)]
    assert set(templates(spark, titles).values()) == {"/*/*"}
    assert len(set(templates(spark, titles[:20]).values())) > 1


def test_paths_deeper_than_the_tree_are_whole(spark):
    deep = "/" + "/".join("abcdefghijkl")
    assert set(templates(spark, [(deep, 5, 5), ("/a", 0, 0)]).values()) == {"/*" * url_templates.DEPTH, "/*"}


def test_templates_judge_pages_below_a_common_start(spark):
    rules = (("block", "h.net/news/bets/1"), ("allow", "h.net/news/sport/1"))
    urls = [f"http://h.net/news/{part}/{n}{k}" for part in ("bets", "sport") for n in (1, 2) for k in range(30)]
    got = {row.page_id: row for row in url_templates.judge_pages(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert [got[n].verdict for n in range(120)] == ["block"] * 60 + ["allow"] * 60
    assert [got[n].rule is None for n in (0, 30, 60, 90)] == [False, True, False, True]
    assert url_templates.judge_pages(spark.createDataFrame([], "page_id long, url string")).count() == 0


def dealt_by_quotients(votes, seats):
    """Seats dealt one at a time to the highest quotient."""
    won, heap = dict.fromkeys(votes, 0), [(-n, key) for key, n in votes.items() if n]
    heapify(heap)
    for _ in range(seats):
        key = heap[0][1]
        won[key] += 1
        heapreplace(heap, (-votes[key] / (2 * won[key] + 1), key))
    return won


@pytest.mark.parametrize("seats", [3, 40, 5000])
def test_blocks_go_to_the_highest_quotients(spark, seats):
    random = np.random.default_rng(seats)
    votes = {(f"s{n % 7}", n): float(v) for n, v in enumerate([*random.pareto(0.8, 60) * 100, 50.0, 50.0, 50.0, 0.0])}
    parties = spark.createDataFrame([(*key, v) for key, v in votes.items()], "source string, shard long, votes double")
    got = {(row.source, row.shard): row.quota for row in mixing.apportion(parties, seats).collect()}
    assert got == dealt_by_quotients(votes, seats)


def test_no_votes_and_no_source(spark):
    parties = spark.createDataFrame([(None, 0, 3.0), ("a", 0, 1.0), ("b", 0, 0.0)], "source string, shard long, votes double")
    assert {row.source: row.quota for row in mixing.apportion(parties, 4).collect()} == {None: 3, "a": 1, "b": 0}
    assert [row.quota for row in mixing.apportion(parties.filter("votes = 0"), 4).collect()] == [0]
