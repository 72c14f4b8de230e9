"""Nulls, empty and repeated texts, empty tables and clashing column names. All rows are made up."""

import random
import time

import pytest
from pyspark.sql import functions as F

from solarframe.llm.decontamination import find_contamination
from solarframe.llm.line_dedup import drop_repeated_lines
from solarframe.llm.passage_dedup import drop_repeated_passages
from solarframe.llm.personal_data import find_spans
from solarframe.llm.sharding import shuffle_into_shards
from solarframe.llm.shingle_join import near_duplicates
from solarframe.llm.vector_links import near_duplicate_vectors
from tests.llm import brute

LINE = "A line that several documents share."
PASSAGE = "One sentence has quite a few words in it here. Another one follows it and has just as many words. "
ROWS = [
    (1, f"{LINE}\nfirst", 0, "x"),
    (2, f"  {LINE.upper()} \nsecond", 0, "x"),
    (3, None, 0, None),
    (4, "", 0, None),
    (5, PASSAGE + "Tail.", 0, None),
    (6, "Head. " + PASSAGE, 0, None),
    (None, "no id", 0, None),
]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, id int, row string")


def test_lines(docs):
    found = {r.row.doc_id: (r.kept_text, r.n_dropped) for r in drop_repeated_lines(docs).collect()}
    assert found[1] == (f"{LINE}\nfirst", 0) and found[2] == ("second", 1)
    assert found[3] == found[4] == ("", 0) and found[None] == ("no id", 0)


def test_passages(docs):
    found = {r.row.doc_id: r.kept_text for r in drop_repeated_passages(docs).collect()}
    assert found[5] == PASSAGE + "Tail." and found[6] == "Head. "
    assert found[3] == found[4] == "" and found[None] == "no id"


def test_whole_passages_go(spark):
    rng = random.Random(8)
    sentence = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n)) + ". "
    rows = []
    for lengths in ((30, 15, 3), (3, 15, 30), (12, 3, 12), (1, 1, 19, 1), (60,), (2, 55, 2)):
        passage = "".join(map(sentence, lengths))
        rows += [(len(rows), sentence(4) + passage + sentence(4), ""), (len(rows) + 1, (a := sentence(4)) + passage + (b := sentence(4)), a + b)]
    rows += [(100, short := sentence(49), short), (101, short, short)]
    found = {r.row.doc_id: r.kept_text for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, left string")).collect()}
    assert all(found[i] == (left or text) for i, text, left in rows)


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    items = spark.createDataFrame([("a", "some words")], "item_id string, text string")
    for result in (
        drop_repeated_lines(none),
        drop_repeated_passages(none),
        near_duplicates(none),
        shuffle_into_shards(none, 3),
        find_contamination(none, items),
    ):
        assert result.count() == 0


def test_close_vectors_are_found(spark):
    rng = random.Random(5)
    rows = []
    for i in range(150):
        base = [rng.gauss(0, 1) for _ in range(64)]
        rows += [(3 * i + k, [x + rng.gauss(0, 0.07) for x in base], i % 3) for k in range(3)]
    rows += [(900, None, 1), (901, [0.0] * 64, 1), (902, rows[0][1], None), (903, rows[0][1], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    stored = [tuple(r) for r in frame.collect()]
    found = near_duplicate_vectors(frame).withColumn("kept", F.col("id") == F.col("component_id"))
    expected = {r[0]: r for r in brute.near_duplicate_embeddings(stored)}
    result = {r[0]: tuple(r) for r in found.collect()}
    assert result.keys() == expected.keys()
    links = [sum(r[1] for r in x.values()) for x in (result, expected)]
    assert links[1] > 600 and 0.98 * links[1] <= links[0] <= links[1]
    assert all(result[i][1] == 0 for i in (900, 901, 902))


def test_long_numbers_and_blanks():
    started = time.process_time()
    assert find_spans("0" * 5000 + ".1.1.1") == [(0, 5006, "ip")]
    for text in ("0" * 10**6, "account" + " " * 10**6, "token" + " " * 10**6, "1 " * 500_000):
        assert find_spans(text) == []
    assert time.process_time() - started < 30  # time with the square of the length would be hours
