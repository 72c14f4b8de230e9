"""The word-pair model against plain counts. All texts are made up."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from solarframe.llm import language_model, queries
from solarframe.llm.language_model import fit_language_model, score_texts
from solarframe.sources.tables import read_table
from tests.llm import brute

#: Each word is followed by one other and makes up 1/8000 of the tokens.
PAIRS = [(i, f"left{i % 2000} right{i % 2000}") for i in range(8000)]


@pytest.mark.parametrize("share", [language_model.HELD_SHARE, 1.0])
def test_pairs_of_infrequent_words_count(spark, monkeypatch, share):
    monkeypatch.setattr(language_model, "HELD_SHARE", share)  # at 1.0 tasks hold nothing, all is joined
    model, others = fit_language_model(spark.createDataFrame(PAIRS, "doc_id long, text string"))
    texts = [(1, "left7 right7"), (2, "left7 right8"), (3, "left7 new"), (4, None)]
    found = {r.id: r for r in score_texts(spark.createDataFrame(texts, "doc_id long, text string"), model, others).collect()}
    assert found[1].base_score == pytest.approx(found[2].base_score)
    assert found[1].score > found[2].score + 2
    assert [found[i].n_known for i in (1, 2, 3, 4)] == [3, 3, 2, 1]


@pytest.mark.parametrize("share", [language_model.HELD_SHARE, 0.01])
def test_scores_follow_from_counts(spark, monkeypatch, share):
    monkeypatch.setattr(language_model, "HELD_SHARE", share)
    monkeypatch.setattr(language_model, "mixture_weights", lambda bucket, *_: (np.arange(1, bucket.max() + 2) / 20, 0.9))
    rng = random.Random(3)
    texts = [[f"w{min(int(rng.paretovariate(0.7)), 60)}" for _ in range(10)] for _ in range(400)]
    learned, end = texts[:300], " "
    words = Counter(w for t in learned for w in [*t, end])
    pairs = Counter(p for t in learned for p in zip([end, *t], [*t, end]))
    total = sum(words.values())

    def chance(before, word):
        given = words[before].bit_length() / 20
        alone = 0.9 * words[word] / total + 0.1 / (len(words) + 1)
        return given * pairs[before, word] / max(words[before], 1) + (1 - given) * alone

    assert all(sum(chance(w, x) for x in [*words, "new"]) == pytest.approx(1) for w in words)
    texts.append(["new", "w1", "newer"])
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.id: r.score for r in score_texts(frame, *fit_language_model(frame.where("doc_id < 300"))).collect()}
    expected = {i: sum(math.log10(chance(*p)) for p in zip([end, *t], [*t, end])) for i, t in enumerate(texts)}
    assert found == pytest.approx(expected)


def test_known_words_and_base_scores(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = [tuple(r) for r in read_table(spark, data_dir, "documents").select("doc_id", "text").collect()]
    found = {r[0]: tuple(r)[1:6] for r in queries.scored_texts(spark, data_dir).collect()}
    expected = {r[0]: r[1:] for r in brute.base_scores(docs)}
    assert found.keys() == expected.keys()
    assert all(found[i] == pytest.approx(expected[i]) for i in expected)
