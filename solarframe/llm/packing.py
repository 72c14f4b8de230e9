"""Best-fit decreasing packing of pieces into sequences of a fixed capacity.

Pieces of one length are interchangeable, so the whole corpus is packed by its histogram of lengths, which
has at most ``capacity`` rows. The driver runs best-fit decreasing on it: lengths from long to short, each
into the tightest open sequences, which a segment tree over remaining capacities finds in logarithmic time.
Equal sequences are kept as one range, so a step places thousands of pieces at once. The resulting rules
say where the n-th piece of each length goes; Spark numbers the pieces and applies them.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Pieces of one length that one task numbers.
NUMBERED_TOGETHER = 200_000


class OpenSequences:
    """Ranges of equal open sequences by what remains free in them, under a segment tree."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.leaves)
        self.ranges: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def _update(self, free: int) -> None:
        node = free + self.leaves
        self.open[node] = bool(self.ranges[free])
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def add(self, free: int, first: int, count: int) -> None:
        if free and count:
            self.ranges[free].append((first, count))
            self._update(free)

    def take(self, free: int) -> tuple[int, int]:
        found = self.ranges[free].pop()
        self._update(free)
        return found

    def tightest(self, length: int) -> int | None:
        """The smallest free capacity of at least ``length``."""
        node = length + self.leaves
        while not self.open[node]:
            while node % 2:  # a right child: go up until a subtree to the right exists
                node //= 2
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_rules(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Rows of ``length, first, sequence, each, offset``, ordered by length and first.

    Pieces of ``length`` from number ``first`` on go into sequences from ``sequence`` on, ``each`` into
    every one, beginning at ``offset``.
    """
    rules, sequences = [], 0
    bins = OpenSequences(capacity)
    for length in sorted(histogram, reverse=True):
        placed, left = 0, histogram[length]
        while left:
            free = bins.tightest(length)
            if free is None:
                free, first, count = capacity, sequences, -(-left // (capacity // length))
                sequences += count
            else:
                first, count = bins.take(free)
            each = free // length
            full = min(count, left // each)
            rules.append((length, placed, first, each, capacity - free))
            bins.add(free - each * length, first, full)
            placed, left = placed + full * each, left - full * each
            if full < count and left:  # fewer than would fill the next sequence
                bins.add(free - left * length, first + full, 1)
                placed, left, full = placed + left, 0, full + 1
            bins.add(free, first + full, count - full)
    return np.array(sorted(rules), np.int64).reshape(-1, 5)


def pack_best_fit(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there; every other column stays.

    ``pieces`` should be a stored table, as it is read twice. Lengths run from 1 to ``capacity``. Sequences
    are filled without gaps. Equal rows are separate pieces. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    histogram = {r[0]: r[1] for r in pieces.groupBy(length_col).count().toLocalIterator()}
    if wrong := [x for x in histogram if x is None or not 0 < x <= capacity]:
        raise ValueError(f"lengths must run from 1 to {capacity}; found {wrong[:5]}")
    rules = spark.sparkContext.broadcast(best_fit_rules(histogram, capacity))
    groups = max(1, -(-max(histogram.values(), default=0) // NUMBERED_TOGETHER))

    rows = pieces.select(
        F.struct("*").alias("row"),
        F.col(length_col).cast("long").alias("length"),
        F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)).alias("part"),
    )
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        rows.groupBy("length", "part")
        .count()
        .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("length", "part").orderBy(F.xxhash64("row"))
    numbered = rows.join(parts, ["length", "part"]).withColumn(
        "number", F.col("before") + F.row_number().over(within) - 1
    )

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, number = lengths.to_numpy(), numbers.to_numpy()
        table = rules.value
        keys = table[:, 0] * (1 << 48) + table[:, 1]
        _, first, sequence, each, offset = table[np.searchsorted(keys, length * (1 << 48) + number, "right") - 1].T
        step = number - first
        return pa.StructArray.from_arrays(
            [pa.array(sequence + step // each), pa.array(offset + step % each * length)], ["sequence_id", "offset"]
        )

    return numbered.withColumn("place", place("length", "number")).select("row.*", "place.*")
