"""Source profiles on made-up documents."""

import random

from solarframe.llm import source_divergence as divergence
from tests.llm import brute

SCHEMA = "lang string, source string, text string, term int"


def test_odd_documents(spark):
    rng = random.Random(3)
    word = lambda: f"Wörd{chr(97 + min(int(rng.expovariate(0.2)), 25))}"
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None]), " ".join(word() for _ in range(rng.randrange(60)))) for _ in range(300)]
    rows += [("fr", "a", None), ("fr", "b", ""), ("fr", "b", "rare"), ("it", "alone", "x " * 40)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)
    for least_docs, top in ((10, 10), (1, 3)):
        found = divergence.source_divergence(docs, least_docs=least_docs, top=top)
        assert sorted(map(tuple, found.collect())) == sorted(brute.source_divergence(rows, least_docs, top))


def test_small_memory_changes_nothing(spark, monkeypatch):
    rng = random.Random(4)
    rows = [("en", str(i % 7), " ".join(rng.choices("abcdefghij", k=30))) for i in range(200)]
    for name in ("COUNTED_TOGETHER", "COMPARED_TOGETHER", "SOURCE_BLOCK", "HELD_SUMS"):
        monkeypatch.setattr(divergence, name, 3)
    found = divergence.source_divergence(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA), top=3)
    assert sorted(map(tuple, found.collect())) == sorted(brute.source_divergence(rows, 10, 3))


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
