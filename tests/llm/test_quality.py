"""The quality score against densities computed plainly. All texts are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from solarframe.llm.quality import fit_quality, quality_score, text_statistics


def text(rng, good):
    words = [rng.choice(["the", "sun", "Measured", "light,", "today."]) for _ in range(rng.randrange(5, 60))]
    return " ".join(words if good else [w.upper() + "!" * rng.randrange(3) for w in words])


def test_score_is_the_posterior(spark):
    rng, shrink = random.Random(4), 0.1
    texts = [(i, text(rng, i % 3 == 0), int(i % 3 == 0)) for i in range(240)]
    docs = spark.createDataFrame([r[:2] for r in texts] + [(900, None), (901, "")], "doc_id long, text string").withColumn("label", F.lit(9))
    labels = spark.createDataFrame([(i, q) for i, _, q in texts[:200]] + [(900, None), (None, 1), (777, 1), (201, 5)], "doc_id long, quality int")
    model = fit_quality(docs, labels, shrink=shrink)
    found = {r.doc_id: r.score for r in docs.select("doc_id", quality_score(F.col("text"), model).alias("score")).collect()}

    rows = {k: np.array([text_statistics(t) for _, t, q in texts[:200] if q == k]) for k in (0, 1)}
    own = {k: np.cov(x.T, bias=True) for k, x in rows.items()}
    pooled = sum(len(x) * own[k] for k, x in rows.items()) / 200
    pooled = (1 - shrink) * pooled + shrink * np.diag(np.diag(pooled)) + 1e-3 * np.eye(len(pooled))

    def density(k, x):
        weight = shrink + (1 - shrink) * len(pooled) / (len(pooled) + len(rows[k]))
        cov, off = (1 - weight) * own[k] + weight * pooled, x - rows[k].mean(axis=0)
        return np.log(len(rows[k]) / 200) - np.linalg.slogdet(cov)[1] / 2 - off @ np.linalg.inv(cov) @ off / 2

    for i, t in [(i, t) for i, t, _ in texts] + [(900, ""), (901, "")]:
        bad, good = (density(k, np.array(text_statistics(t))) for k in (0, 1))
        assert found[i] == pytest.approx(1 / (1 + np.exp(bad - good)), abs=1e-6)
