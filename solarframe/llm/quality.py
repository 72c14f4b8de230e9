"""Quality classifier: regularised quadratic discriminant analysis on statistics of a document's text.

Each class is a normal distribution over transformed text statistics. Its covariance is shrunk towards
the pooled one and the pooled one towards its diagonal, so that rare classes stay well conditioned. A score
is the posterior probability of the good class, from the difference of two Mahalanobis log-densities.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarframe.llm.stage import texts_of

UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
DIGITS = bytes(range(48, 58))
SPACE = b" \t\n\v\f\r"
STOPS = b".,;:?'-"
MARKS = bytes(x for x in range(33, 127) if x not in UPPER + LOWER + DIGITS + STOPS)


def text_statistics(text: str) -> list[float]:
    """Statistics of one text, transformed to be roughly normal within a class. Defined for every text."""
    data = text.encode()
    words = data.split()
    n, n_words = len(data) + 1, len(words) + 1
    share = lambda chars: (len(data) - len(data.translate(None, chars))) / n
    logit = lambda x: math.log((x + 1e-3) / (1 - x + 1e-3))
    different = len(set(words))
    commonest = Counter(words).most_common(1)[0][1] if words else 0
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    return [
        math.log(n_words),
        math.log(n / n_words),
        logit(share(UPPER)),
        logit(share(DIGITS)),
        logit(share(STOPS)),
        logit(share(MARKS)),
        logit(sum(len(x) <= 3 for x in words) / n_words),
        math.log((different + 1) / n_words**0.8),
        logit(commonest / n_words),
        logit(repeats / n_words),
        logit(sum(x[-1] in MARKS for x in words) / n_words),
    ]


N_STATISTICS = len(text_statistics(""))


@dataclass(frozen=True)
class QualityModel:
    """Means, inverse Cholesky factors and log-normalisers of the bad (0) and the good (1) class."""

    means: np.ndarray
    whitening: np.ndarray
    offsets: np.ndarray

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """The probability of the good class for each row."""
        logs = []
        for mean, whiten, offset in zip(self.means, self.whitening, self.offsets):
            logs.append(offset - 0.5 * np.square((statistics - mean) @ whiten.T).sum(axis=1))
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def model_from_moments(counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrink: float) -> QualityModel:
    """``counts`` (2), ``sums`` (2, d) and ``products`` (2, d, d) of the statistics of each class. Without documents
    of both, the model can't tell them apart and scores everything 0.5."""
    if not counts.all():
        return QualityModel(np.zeros_like(sums), np.zeros_like(products), np.zeros(2))
    means = sums / counts[:, None]
    scatter = products - counts[:, None, None] * np.einsum("ki,kj->kij", means, means)
    pooled = scatter.sum(axis=0) / counts.sum()
    pooled = (1 - shrink) * pooled + shrink * np.diag(np.diag(pooled)) + 1e-3 * np.eye(len(pooled))
    whitening, offsets = [], []
    for n, own in zip(counts, scatter):
        weight = shrink + (1 - shrink) * len(pooled) / (len(pooled) + n)
        factor = np.linalg.cholesky((1 - weight) * own / n + weight * pooled)
        whitening.append(np.linalg.inv(factor))
        offsets.append(math.log(n / counts.sum()) - np.log(np.diag(factor)).sum())
    return QualityModel(means, np.array(whitening), np.array(offsets))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col="doc_id", text_col="text", label_col="quality", shrink=0.1) -> QualityModel:
    """Learn from every document that has a label of 0 or 1.

    Only a text's statistics are joined with the labels, not the text, and Spark adds up their products for each
    class. Documents with several labels count once for each; other labels are ignored. If a class has no
    documents, all texts get the score 0.5.
    """
    d = N_STATISTICS

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.array([text_statistics(x.as_py()) for x in texts], pa.list_(pa.float64()))

    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")
    )
    described = texts_of(docs, id_col, text_col).select("id", statistics("text").alias("x")).join(known, "id")
    value = lambda i: F.get("x", F.lit(i))
    moments = [F.sum(value(i)) for i in range(d)] + [F.sum(value(i) * value(j)) for i in range(d) for j in range(i + 1)]
    counts, sums, products = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for label, n, *found in described.groupBy("label").agg(F.count("*"), *moments).collect():  # a row for each class
        counts[label], sums[label] = n, found[:d]
        products[label][np.tril_indices(d)] = found[d:]
        products[label] += np.tril(products[label], -1).T
    return model_from_moments(counts, sums, products, shrink)


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability, from 0 to 1, that a text is good. A null text is scored as an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = np.array([text_statistics(x.as_py() or "") for x in texts]).reshape(-1, N_STATISTICS)
        return pa.array(model.scores(rows), pa.float64())

    return score(text)
