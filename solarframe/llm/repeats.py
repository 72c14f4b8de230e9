"""A bitmap of what more than one document holds, found without moving the documents' hashes.

It takes two Bloom filters: a hash's bits go into the first when it is seen and into the second when it was
in the first already. Every task fills a pair over its own documents, and the pairs are merged slice by
slice. The second filter never misses a repeat; the fuller it gets, the more single hashes it holds too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a filter that are merged and sent as one row.
SLICE_BITS = 1 << 20
#: Bits of a filter for each hash expected in it.
BITS_EACH = 8


def filter_size(texts: DataFrame, bytes_each: int, most: int) -> int:
    """Bits (a power of two, ``most`` at most) of a filter for the hashes of ``texts``, if there is one for
    every ``bytes_each`` bytes of text."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(most, 1 << max(16, (total * BITS_EACH // bytes_each).bit_length()))


def bit_places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Two bit positions for each 64-bit hash, as an array of shape (2, n)."""
    return (np.stack([hashes >> np.uint64(32), hashes]) & np.uint64(min(bits, 1 << 32) - 1)).astype(np.int64)


def holds(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` the bitmap holds."""
    places = bit_places(hashes, 8 * len(bitmap))
    return ((bitmap[places >> 3] >> (places & 7).astype(np.uint8)) & 1).all(axis=0)


def add(bitmap: np.ndarray, hashes: np.ndarray) -> None:
    places = bit_places(hashes, 8 * len(bitmap)).ravel()
    np.bitwise_or.at(bitmap, places >> 3, np.left_shift(1, places & 7).astype(np.uint8))


def repeat_filter(texts: DataFrame, hashes_of: Callable[[str], np.ndarray], bits: int) -> np.ndarray:
    """The bitmap, of ``bits`` bits (a power of two, 2**32 at most), of hashes that several rows share.

    ``hashes_of`` gives the distinct 64-bit hashes of a text.
    """
    width = min(bits, SLICE_BITS) // 8

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                found = [hashes_of(x.as_py()) for x in batch["text"][at : at + 256]]
                hashes, counts = np.unique(np.concatenate(found), return_counts=True)
                add(twice, hashes[(counts > 1) | holds(once, hashes)])
                add(once, hashes)
        for at in range(0, bits // 8, width):
            if once[at : at + width].any():
                packed = [pa.compress(x[at : at + width].tobytes(), "zstd", asbytes=True) for x in (once, twice)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([at // width], pa.int32()), *(pa.array([x], pa.binary()) for x in packed)],
                    ["part", "once", "twice"],
                )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part, *packed in zip(*(batch[c].to_pylist() for c in ("part", "once", "twice"))):
                once, twice = (np.frombuffer(pa.decompress(x, width, "zstd", asbytes=True), np.uint8) for x in packed)
                if part in merged:
                    before, both = merged[part]
                    both |= twice | (before & once)
                    before |= once
                else:
                    merged[part] = once.copy(), twice.copy()
        for part, (_, twice) in merged.items():
            packed = pa.compress(twice.tobytes(), "zstd", asbytes=True)
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([packed], pa.binary())], ["part", "twice"])

    slices = (
        texts.select("text")
        .mapInArrow(fill, "part int, once binary, twice binary")
        .repartition("part")
        .mapInArrow(merge, "part int, twice binary")
    )
    bitmap = np.zeros(bits // 8, np.uint8)
    for part, twice in zip(*slices.toArrow().columns):  # no more than the bitmap itself
        at = part.as_py() * width
        bitmap[at : at + width] = np.frombuffer(pa.decompress(twice, width, "zstd", asbytes=True), np.uint8)
    return bitmap
