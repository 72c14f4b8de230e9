"""How many of a document's hashes no other document has, counted without sending each hash as a row.

A task gathers the hashes of many documents, sorts them and deals them into slices of the hash space, as one packed row
for each slice. Hashes that meet an equal one in their slice are shared. What goes back is how many of each document
are not. Space grows with the texts alone, and no task holds more than a batch of documents or a slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hashes that a task gathers before it deals them out.
GATHERED = 2_000_000
#: Hashes that a slice holds, on average, at most.
SLICE_HASHES = 1 << 22
#: Stands for the owner of a hash that several documents of a batch have; a batch has fewer documents.
SHARED = (1 << 16) - 1


def slices_for(texts: DataFrame, bytes_each: int) -> int:
    """Slices (a power of two) for the hashes of ``texts``, if there is one for every ``bytes_each`` bytes of text."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 << max(5, (total // bytes_each // SLICE_HASHES).bit_length())


def first_of_equal(ordered: np.ndarray) -> np.ndarray:
    """Which values of a sorted array differ from the one before."""
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return new


def count_unshared(texts: DataFrame, hashes_of: Callable[[str], np.ndarray], bytes_each: int) -> DataFrame:
    """``id``, ``n`` (its hashes) and ``unshared`` (those that no other row has) of each row of ``texts``.

    ``hashes_of`` gives the distinct 64-bit hashes of a text. About one hash in a thousand is taken for a shared one
    by chance, never a shared one for an unshared.
    """
    slices = slices_for(texts, bytes_each)

    def dealt(batch: int, ids: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(x) for x in found])
        hashes = np.concatenate(found)
        order = np.argsort(hashes)
        hashes, owners = hashes[order], np.repeat(np.arange(len(found), dtype=np.uint16), sizes)[order]
        first = np.flatnonzero(first_of_equal(hashes))
        owners = np.where(np.diff(first, append=len(hashes)) > 1, np.uint16(SHARED), owners[first])
        hashes = hashes[first]
        ends = np.searchsorted(hashes >> np.uint64(65 - slices.bit_length()), np.arange(slices + 1, dtype=np.uint64))
        pack = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
        # One slice, another for each batch, also carries the ids and numbers of hashes along.
        along = lambda x: pa.array([x.astype(np.int64).tobytes() if i == batch % slices else None for i in range(slices)], pa.binary())
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(slices, batch)),
                pa.array(np.full(slices, len(ids))),
                pa.array(range(slices), pa.int32()),
                pack(hashes.astype(np.uint32)),
                pack(owners),
                along(np.array(ids)),
                along(sizes),
            ],
            ["batch", "documents", "slice", "hashes", "owners", "ids", "sizes"],
        )

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Numbers of batches: those of a task follow each other, and tasks start far apart.
        number = TaskContext.get().partitionId() * ((1 << 32) + 1)
        ids, found, size = [], [], 0
        for batch in batches:
            for key, text in zip(batch["id"].to_pylist(), batch["text"]):
                ids.append(key)
                found.append(hashes_of(text.as_py()))
                size += len(found[-1])
                if size >= GATHERED or len(ids) == SHARED:
                    yield dealt(number, ids, found)
                    number, ids, found, size = number + 1, [], [], 0
        if ids:
            yield dealt(number, ids, found)

    def compare(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_py(), np.uint32) for x in table["hashes"]]
        hashes = np.concatenate(parts)
        order = np.argsort(hashes)
        new = first_of_equal(hashes[order])
        alone = np.empty(len(hashes), bool)
        alone[order] = new & np.append(new[1:], True)
        unshared, at = [], 0
        for documents, owners, part in zip(table["documents"].to_pylist(), table["owners"], parts):
            owners = np.frombuffer(owners.as_py(), np.uint16)[alone[at : at + len(part)]]
            counts = np.bincount(owners[owners != SHARED], minlength=documents).astype(np.uint32)
            unshared.append(pa.compress(counts.tobytes(), "zstd", asbytes=True))
            at += len(part)
        return table.select(["batch", "ids", "sizes"]).append_column("unshared", pa.array(unshared, pa.binary()))

    def add_up(table: pa.Table) -> pa.Table:
        ids, sizes = (np.frombuffer(table[c].drop_null()[0].as_py(), np.int64) for c in ("ids", "sizes"))
        unshared = np.zeros(len(ids), np.int64)
        for packed in table["unshared"]:
            unshared += np.frombuffer(pa.decompress(packed.as_py(), 4 * len(ids), "zstd", asbytes=True), np.uint32)
        return pa.table({"id": ids, "n": sizes, "unshared": unshared})

    return (
        texts.select("id", "text")
        .mapInArrow(deal, "batch long, documents long, slice int, hashes binary, owners binary, ids binary, sizes binary")
        .groupBy("slice")
        .applyInArrow(compare, "batch long, ids binary, sizes binary, unshared binary")
        .groupBy("batch")
        .applyInArrow(add_up, "id long, n long, unshared long")
    )
