"""Counts of hashes that one document alone has. All texts are made up."""

from collections import Counter

import numpy as np

from solarframe.llm import rarity


def numbers_in(text):
    return np.unique(np.array([int(x) * 0x9E3779B97F4A7C15 % 2**64 for x in text.split()], np.uint64))


def test_counts_are_those_of_every_document(spark, monkeypatch):
    texts = {i: f"{i} {i + 5000} {i // 2 + 10000} 7 {i}" for i in range(2000)} | {5000: "", 5001: "7", 5002: "20000 20001"}
    holders = Counter(x for text in texts.values() for x in set(text.split()))
    table = spark.createDataFrame(list(texts.items()), "id long, text string")
    for slice_hashes in (rarity.SLICE_HASHES, 20):
        monkeypatch.setattr(rarity, "SLICE_HASHES", slice_hashes)
        found = rarity.count_unshared(table.repartition(5), numbers_in, 5).collect()
        assert sorted(map(tuple, found)) == [
            (i, len(words), sum(holders[x] == 1 for x in words)) for i, words in sorted((i, set(t.split())) for i, t in texts.items())
        ]


def test_slices_grow_with_the_texts(spark):
    texts = spark.range(300_000).selectExpr("repeat('x', 1000) AS text")
    assert rarity.slices_for(texts.limit(0), 1) == 32
    assert rarity.slices_for(texts, 1) == 128
