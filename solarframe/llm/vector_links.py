"""Near-duplicate embeddings, by spherical-cap filters.

A filter is the cap of all directions close enough to its centre. Centres are structured random products: a
rotated vector is cut into blocks, each block has a small random code book, and every combination of codes
is a centre. So the centres near a vector are decoded from a few short lists, without looking at them all.
Vectors that meet in a filter are compared exactly. One side of the join uses slightly larger caps, so that
a close pair on a cap's edge still meets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarframe.llm.components import connected_components
from solarframe.llm.stage import NULL_ID, back_to_id, known_id, stored

BLOCKS = 3


class CapFilters:
    """``codes`` ** 3 filters for vectors of ``dim`` dimensions; the same seed gives the same filters."""

    def __init__(self, dim: int, codes: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.codes = codes
        self.rotation = np.linalg.qr(random.normal(size=(max(dim, BLOCKS),) * 2))[0][:dim]
        self.cuts = np.array_split(np.arange(max(dim, BLOCKS)), BLOCKS)
        books = [random.normal(size=(codes, len(cut))) for cut in self.cuts]
        self.books = [b / np.linalg.norm(b, axis=1, keepdims=True) / np.sqrt(BLOCKS) for b in books]

    def decode(self, units: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, filters and scores of all centres whose product with a vector is at least ``share`` of the
        largest that the vector has with any centre. Scores are given as such shares."""
        turned = units @ self.rotation
        scores = [turned[:, cut] @ book.T for cut, book in zip(self.cuts, self.books)]
        best = sum(s.max(axis=1) for s in scores)
        rows, codes, sums = np.arange(len(units)), np.zeros(len(units), np.int64), np.zeros(len(units))
        for i, score in enumerate(scores):
            best_rest = sum((s.max(axis=1) for s in scores[i + 1 :]), np.zeros(len(units)))
            reach = sums[:, None] + score[rows]
            at, code = np.nonzero(reach + best_rest[rows][:, None] >= share * best[rows][:, None])
            rows, codes, sums = rows[at], codes[at] * self.codes + code, reach[at, code]
        return rows, codes, sums / best[rows]


def near_duplicate_vectors(
    vectors: DataFrame,
    least_cosine: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cap: float = 0.9,
    margin: float = 0.06,
) -> DataFrame:
    """``id``, ``n_links`` and ``component_id`` of every vector.

    Vectors with equal, known labels are linked when their cosine, in double precision, is at least
    ``least_cosine``. Vectors that are null, zero or hold null or non-finite numbers, vectors without an id and
    vectors of another dimension than a partner's link with nothing. The component is the smallest id reachable over links.
    Equal vectors are compared once and counted as often as they occur. A vector is in a filter if
    its product with the centre is at least ``cap`` of its best one; ``margin`` widens one side of the join.
    No pair below ``least_cosine`` is linked; a few above it can be missed.
    """
    rows = vectors.select(known_id(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    sound = F.coalesce(norm > 0, F.lit(False)) & (norm < float("inf")) & F.col("label").isNotNull() & (F.col("id") < NULL_ID)
    equal = stored(
        rows.withColumn("norm", norm)
        .where(sound)
        .groupBy("label", "v")
        .agg(F.min("id").alias("a"), F.count("*").alias("copies"), F.first("norm").alias("norm")),
        "distinct_vectors",
    )
    largest = equal.groupBy(F.size("v").alias("dim")).count().agg(F.max("dim"), F.sum("count")).first()
    dim, count = largest[0] or 1, largest[1] or 0
    codes = max(16, round((count / 4) ** (1 / BLOCKS)))

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, CapFilters] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sizes = np.array([len(x) for x in part["v"]])
                for size in np.unique(sizes):
                    own = part.take(pa.array(np.flatnonzero(sizes == size)))
                    units = own["v"].flatten().to_numpy().reshape(-1, size) / own["norm"].to_numpy()[:, None]
                    caps = found.setdefault(int(size), CapFilters(int(size), codes))
                    which, filter_ids, scores = caps.decode(units, cap - margin)
                    own = own.take(pa.array(which))
                    yield pa.RecordBatch.from_arrays(
                        [own["a"], own["label"], pa.array(filter_ids), pa.array(scores >= cap), own["v"], own["norm"]],
                        ["a", "label", "filter", "inner", "v", "norm"],
                    )

    label_type = equal.schema["label"].dataType.simpleString()
    met = stored(
        equal.mapInArrow(filters, f"a long, label {label_type}, filter long, inner boolean, v array<double>, norm double"),
        "filtered_vectors",
    )
    inner = met.where("inner").select("label", "filter", F.col("a").alias("b"), F.col("v").alias("w"), F.col("norm").alias("norm2"))
    dot = F.aggregate(F.zip_with("v", "w", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    pairs = stored(
        met.join(inner, ["label", "filter"])
        .where((F.col("a") != F.col("b")) & (F.size("v") == F.size("w")))
        .where(dot / (F.col("norm") * F.col("norm2")) >= least_cosine)
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct(),
        "vector_links",
    )
    copies = equal.select("a", "copies")
    ways = pairs.union(pairs.select("b", "a"))
    others = ways.join(copies.toDF("b", "copies"), "b").groupBy("a").agg(F.sum("copies").alias("others"))
    classes = (
        copies.join(others, "a", "left")
        .join(connected_components(pairs).toDF("a", "component"), "a", "left")
        .select("a", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"), F.coalesce("component", "a").alias("component"))
    )
    members = rows.where((F.col("id") < NULL_ID) & F.col("label").isNotNull()).join(equal.select("label", "v", "a"), ["label", "v"]).select("id", "a")
    linked = members.join(classes, "a").groupBy("id").agg(F.max("links").alias("links"), F.min("component").alias("component"))
    return rows.select("id").join(linked, "id", "left").select(
        back_to_id("id").alias("id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        back_to_id(F.coalesce("component", "id")).alias("component_id"),
    )
