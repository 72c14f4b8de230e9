"""Ranked search on made-up documents and queries."""

import random

from solarframe.llm import ranked_search as search
from tests.llm import brute


def texts(rng, n, words):
    return [" ".join(f"t{int(rng.expovariate(0.05))}" for _ in range(rng.randrange(words))) for _ in range(n)]


def found(spark, docs, items):
    docs = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "0 AS id", "'' AS terms")
    return sorted(map(tuple, search.ranked_search(docs, spark.createDataFrame(items, "item_id string, text string")).collect()))


def test_many_lists_ties_and_odd_rows(spark, monkeypatch):
    rng = random.Random(6)
    docs = list(enumerate(texts(rng, 900, 80)))
    docs += [(1000 + i, docs[i % 3][1]) for i in range(200)]  # copies score alike
    docs += [(2000, None), (2001, ""), (2002, "T1 " * 5000), (2003, "?!")]
    rng.shuffle(docs)
    items = [(str(i), text) for i, text in enumerate(texts(rng, 30, 40))] + [("copy", docs[5][1]), ("none", None), ("new", "unseen")]
    expected = sorted(brute.ranked_documents(docs, items))
    assert found(spark, docs, items) == expected
    monkeypatch.setattr(search, "LIST_POSTINGS", 500)
    monkeypatch.setattr(search, "SPLIT_TOGETHER", 2)
    monkeypatch.setattr(search, "QUERY_BYTES", 900)
    assert found(spark, docs, [*items, items[0]]) == expected


def test_few_intervals_are_scored(monkeypatch):
    import numpy as np

    rng = np.random.default_rng(1)
    docs, terms = np.repeat(np.arange(20_000), 5), np.tile(np.arange(5), 20_000)
    lists = search.PostingLists(np.arange(20_000), docs, terms, (rng.pareto(1, 100_000) * 100).astype(np.int64))
    seen, highest = [], lists.highest
    monkeypatch.setattr(lists, "highest", lambda a, b: seen.append(len(a)) or highest(a, b))
    lists.search(search.Query("q", np.arange(5), np.ones(5, int)), 10)
    assert sum(seen) < 4_000


def test_empty_tables(spark):
    assert found(spark, [], [("a", "b")]) == found(spark, [(1, "b")], []) == []
