"""Near-duplicate documents: an exact join on the Jaccard similarity of their word shingles.

A document with more shingles that no other has than it may differ in links with none, so these are counted
first. Documents with equal shingle sets are one class, and only one of each
class is compared. Two sets that
are similar enough differ in few shingles. So if shingles are dealt by hash into more parts than that, at
least one part is the same in both: documents that share no part cannot link. Documents that do form
families. Families are compared in tiles, blocks of documents from neighbouring bands of set size. In a
tile, hashed bitmap signatures bound the overlap of two sets from above by counting bits, and only pairs
that the bound lets pass have their sorted shingle arrays intersected.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from math import exp

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarframe.llm.components import connected_components
from solarframe.llm.rarity import count_unshared
from solarframe.llm.stage import NULL_ID, back_to_id, broadcast_up_to, stored, texts_of

#: Largest set size of each band; neighbouring sizes differ by a quarter at most.
BAND_TOPS = [1]
while BAND_TOPS[-1] < 1 << 40:
    BAND_TOPS.append(max(BAND_TOPS[-1] + 1, BAND_TOPS[-1] * 5 // 4))

SIGNATURE_BITS = 1024
#: Bytes of text for each shingle, to tell how many there are.
SHINGLE_BYTES = 6
#: Documents that one block of a large family holds, on average.
BLOCK = 1000


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str, width: int) -> np.ndarray:
    """The sorted distinct hashes of a text's runs of ``width`` words, compared without case (A-Z).

    A text of fewer words is one shingle; without words the set is empty.
    """
    words = text.encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    width = min(width, len(words))
    shingles = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        shingles = mix(shingles + hashes[i : i + len(shingles)])
    return np.unique(shingles)


def most_different(n: int, percent: int) -> int:
    """In how many shingles a set of ``n`` and a similar one can differ at most."""
    return (n + n * 100 // percent) * (100 - percent) // (100 + percent)


@cache
def parts_in(band: int, percent: int) -> int:
    """Into how many parts sets of a band are dealt: so many that more parts are likely to hold a shingle
    than can differ. One part if similar sets of the band are equal."""
    top = BAND_TOPS[band]
    different = most_different(top, percent)
    parts = different + 1
    while different and parts * (1 - exp(-top / parts)) < 1.08 * different + 2 and parts < 4 * top:
        parts += parts // 20 + 1
    return parts


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any two different sets with ``percent`` similarity or more share at least one.

    A key stands for the shingles of one part. Each shingle in which two sets differ spoils one part, so
    if a set fills more parts than it can differ in, one that holds shingles is equal in both. Sets that
    fill fewer, which is rare, share a key of their own in each band.
    """
    n, keys = len(shingles), []
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
    band = bisect_left(BAND_TOPS, n)
    while n and (band == 0 or BAND_TOPS[band - 1] < n or (BAND_TOPS[band - 1] + 1) * percent <= n * 100):
        parts = parts_in(band, percent)
        if parts > 1:
            part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)  # rises with the hash
            ends = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
            filled = np.flatnonzero(np.diff(ends))
            salt = filled.astype(np.uint64) + np.uint64((band + 1) << 40)
            keys.append(mix(mix(salt) + np.diff(sums[ends])[filled]))
            if len(filled) <= most_different(n, percent):
                keys.append(mix(np.array([band + 1], np.uint64)))
        band += 1
    return np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)


def linkable_ids(counts: DataFrame, percent: int) -> DataFrame:
    """Ids of documents that share enough of their ``n`` shingles to be similar to another; see :func:`most_different`."""
    different = F.expr(f"(n + n * 100 div {percent}) * {100 - percent} div {100 + percent}")
    return counts.where((F.col("unshared") <= different) & (F.col("n") > 0) & (F.col("id") != NULL_ID)).select("id").distinct()


def document_keys(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``id``, ``n`` (set size), ``digest`` (of the set, null if it is empty) and ``keys`` of each document."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [shingle_set(x.as_py(), width) for x in part["text"]]
                found = [part_keys(x, percent) for x in sets]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part["id"],
                        pa.array([len(x) for x in sets], pa.int64()),
                        pa.array([xxhash.xxh3_128_digest(x.tobytes()) if len(x) else None for x in sets], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found))),
                    ],
                    ["id", "n", "digest", "keys"],
                )

    return texts.mapInArrow(keys, "id long, n long, digest binary, keys array<long>")


def links_in_tile(ids: np.ndarray, sides: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all documents of a tile which its links connect.

    A document is compared with those of the other side, or of its own if the tile has one side. Pairs
    that earlier links connect already are skipped.
    """
    n = np.array([len(x) for x in sets])
    signatures = np.zeros((len(sets), SIGNATURE_BITS), bool)
    for signature, shingles in zip(signatures, sets):
        signature[(shingles % np.uint64(SIGNATURE_BITS)).astype(np.int64)] = True
    signatures = np.packbits(signatures, axis=1).view(np.uint64)
    group, links = np.arange(len(sets)), []
    two_sides = len(np.unique(sides)) > 1
    for i in range(len(sets) - 1):
        rest = np.flatnonzero((group[i + 1 :] != group[i]) & (~two_sides | (sides[i + 1 :] != sides[i]))) + i + 1
        needed = -(-(n[rest] + n[i]) * percent // (100 + percent))
        mine = n[i] - np.bitwise_count(signatures[i] & ~signatures[rest]).sum(axis=1, dtype=np.int64)
        theirs = n[rest] - np.bitwise_count(signatures[rest] & ~signatures[i]).sum(axis=1, dtype=np.int64)
        for j, need in zip(*(x[np.minimum(mine, theirs) >= needed] for x in (rest, needed))):
            if group[i] != group[j] and len(np.intersect1d(sets[i], sets[j], assume_unique=True)) >= need:
                group[group == group[j]] = group[i]
                links.append((int(ids[i]), int(ids[j])))
    return links


def tiles_of(members: DataFrame, percent: int) -> DataFrame:
    """``id``, ``tile``, ``side`` and ``bundle``: a row for each tile that a family's document belongs to.

    A family of up to ``BLOCK`` documents is one tile. A larger one is dealt into blocks by size band and
    hash; each block is a tile, and so is each pair of blocks whose set sizes allow links. Small tiles
    share bundles, the unit that a task loads.
    """
    tops = F.array(*(F.lit(top).cast("long") for top in BAND_TOPS))
    large = F.col("family_size") > BLOCK
    sizes = members.groupBy("family").agg(F.count("*").alias("family_size"))
    banded = (
        members.join(sizes, "family")
        .withColumn("low", F.when(large, F.coalesce(F.array_max(F.filter(tops, lambda x: x < F.col("n"))), F.lit(0))).otherwise(-1))
        .withColumn("top", F.when(large, F.array_min(F.filter(tops, lambda x: x >= F.col("n")))).otherwise(0))
    )
    bands = banded.groupBy("family", "low", "top").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    blocks = bands.select("family", "low", "top", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    others = blocks.select("family", F.col("low").alias("low2"), F.col("block").alias("block2"))
    pairs = blocks.join(others, "family").where(
        f"low2 = low and block2 >= block or low2 > low and (low2 + 1) * {percent} <= top * 100"
    )
    tile = F.xxhash64("family", "low", "block", "low2", "block2").alias("tile")
    left = pairs.select("family", "low", "block", tile, F.lit(0).alias("side"))
    right = pairs.where("low2 > low or block2 > block").select(
        "family", F.col("low2").alias("low"), F.col("block2").alias("block"), tile, F.lit(1).alias("side")
    )
    bundles = members.count() * 4 // BLOCK + 1
    placed = banded.join(bands, ["family", "low", "top"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    return placed.join(left.union(right), ["family", "low", "block"]).select(
        "id", "tile", "side", F.when(F.col("low") >= 0, F.col("tile")).otherwise(F.pmod("tile", F.lit(bundles))).alias("bundle")
    )


def family_links(texts: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """``a``, ``b``: enough links between the documents of each family to connect what links connect."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(x.as_py(), width).tobytes() for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.binary())], ["id", "shingles"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("tile", "ascending"), ("id", "ascending")])
        ids, tiles, sides = (table[c].to_numpy() for c in ("id", "tile", "side"))
        edges = np.flatnonzero(np.diff(tiles, prepend=tiles[0] - 1, append=tiles[-1] + 1))
        links = []
        for start, end in zip(edges, edges[1:]):
            own = [np.frombuffer(x.as_py(), np.uint64) for x in table["shingles"][start:end]]
            links += links_in_tile(ids[start:end], sides[start:end], own, percent)
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    wanted = texts.join(broadcast_up_to(members.select("id"), 2_000_000), "id", "left_semi").mapInArrow(sets, "id long, shingles binary")
    return stored(wanted, "shingles").join(tiles_of(members, percent), "id").groupBy("bundle").applyInArrow(compare, "a long, b long")


def with_first(rows: DataFrame, column: str) -> DataFrame:
    """``a``, ``b`` and the column: every ``id`` with the smallest one that has the same value, unless that
    is its own. The smallest ones are stored apart, so Spark can split the join at a value that very many have."""
    firsts = rows.groupBy(column).agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last").drop("last")
    return rows.join(stored(firsts, f"first_by_{column}"), column).where("a < id").select("a", F.col("id").alias("b"), column)


def near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked when the Jaccard similarity of their sets of ``width``-word shingles is at least
    ``percent`` per cent. The component is the smallest id reachable over links, the document's own
    included. Documents without words or without an id are linked with nothing. Rows with equal ids are separate rows of
    one document; its links are those of all its texts.
    """
    texts = texts_of(docs, id_col, text_col)
    counts = stored(count_unshared(texts, lambda text: shingle_set(text, width), SHINGLE_BYTES), "shingle_counts")
    linkable = texts.join(broadcast_up_to(linkable_ids(counts, percent), 2_000_000), "id", "left_semi")
    keyed = stored(document_keys(linkable, width, percent), "shingle_keys")
    copies = stored(
        with_first(keyed.where("digest is not null").select("id", "digest"), "digest").withColumn("set", F.hash("digest")).drop("digest"),
        "equal_sets",
    )
    keys = (
        keyed.withColumn("set", F.hash("digest"))
        .join(broadcast_up_to(copies.select(F.col("b").alias("id"), "set"), 2_000_000), ["id", "set"], "left_anti")
        .select("id", F.explode("keys").alias("key"))
    )
    shared = with_first(keys, "key").select("a", "b")
    families = connected_components(shared).toDF("id", "family")
    members = stored(families.join(keyed.groupBy("id").agg(F.max("n").alias("n")), "id"), "families")
    links = family_links(texts, members, width, percent)
    components = connected_components(links.union(copies.select("a", "b"))).toDF("id", "component")
    return counts.join(components, "id", "left").select(
        back_to_id("id").alias("id"),
        F.col("n").alias("n_shingles"),
        back_to_id(F.coalesce("component", "id")).alias("component_id"),
    )
