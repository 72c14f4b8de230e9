"""Drop lines that an earlier document already has.

Two Bloom filters find the suspects: a line's bits go into the first when it is seen and into the second
when it was already in the first. Every task fills a pair over its own documents and the pairs are merged
slice by slice, so no line leaves its task for this. Only lines that the second filter holds are shuffled,
to confirm them exactly and to choose the document that keeps them. The filters grow with the corpus up to
a given size; a corpus too large for them costs more shuffled suspects, never a wrong result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarframe.llm.repeats import filter_size, holds, repeat_filter
from solarframe.llm.stage import known_id, stored, texts_of

BLANKS = " \t\n\v\f\r"
#: Bytes of text for each line, to size the filters.
LINE_BYTES = 64


def line_digest(line: str, min_chars: int) -> bytes | None:
    """128 bits that identify a line but for case (A-Z) and blanks at its ends; None for a short line."""
    key = line.strip(BLANKS)
    return xxhash.xxh3_128_digest(key.encode().lower()) if len(key) >= min_chars else None


def digests_in(text: str, min_chars: int) -> set[bytes]:
    found = {line_digest(line, min_chars) for line in text.split("\n")}
    found.discard(None)
    return found


def line_hashes(digests: set[bytes]) -> np.ndarray:
    """The first 64 bits of each digest."""
    return np.frombuffer(b"".join(digests), np.uint64)[::2]


def lines_to_drop(texts: DataFrame, min_chars: int, filter_bits: int) -> DataFrame:
    """``id``, ``drops``: for each document that loses lines, the digests of those lines."""
    spark = texts.sparkSession
    bits = filter_size(texts, LINE_BYTES, filter_bits)
    bitmap = spark.sparkContext.broadcast(repeat_filter(texts, lambda text: line_hashes(digests_in(text, min_chars)), bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for owner, text in zip(batch["id"].to_pylist(), batch["text"]):
                if digests := digests_in(text.as_py(), min_chars):
                    hit = holds(bitmap.value, line_hashes(digests))
                    kept = [d for d, known in zip(digests, hit) if known]
                    ids += [owner] * len(kept)
                    found += kept
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["id", "line"])

    suspected = stored(texts.mapInArrow(suspects, "id long, line binary"), "suspected_lines")
    repeated = stored(  # apart from the join, which Spark can then split at a line that very many documents have
        suspected.groupBy("line")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .where("first < last")
        .select("line", "first"),
        "repeated_lines",
    )
    return (
        suspected.join(repeated, "line")
        .where("id > first")
        .groupBy("id")
        .agg(F.collect_set("line").alias("drops"))
    )


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 10,
    filter_bits: int = 1 << 29,
) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with ``kept_text``, ``n_lines`` and ``n_dropped``.

    A line is compared without the blanks at its ends and without case (A-Z). If at least two documents
    hold a line of ``min_chars`` code points or more, it stays, as often as it occurs, in the document
    with the smallest id and goes from all others. Rows with equal ids are one document. An empty or null
    text is one empty line. ``filter_bits`` (a power of two) is the largest size of each filter.
    """
    drops = stored(lines_to_drop(texts_of(docs, id_col, text_col), min_chars, filter_bits), "dropped_lines")

    @F.arrow_udf("struct<kept_text string, n_lines long, n_dropped long>")
    def keep(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        kept, total, gone = [], [], []
        for text, drop in zip(texts, dropped):
            lines = (text.as_py() or "").split("\n")
            total.append(len(lines))
            if drop.is_valid:
                unwanted = set(drop.as_py())
                lines = [x for x in lines if line_digest(x, min_chars) not in unwanted]
            kept.append("\n".join(lines))
            gone.append(total[-1] - len(lines))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(gone, pa.int64())],
            ["kept_text", "n_lines", "n_dropped"],
        )

    rows = docs.select(F.struct("*").alias("row")).withColumn("id", known_id(F.col("row")[id_col]))
    return (
        rows.join(drops, "id", "left")
        .withColumn("result", keep(F.col("row")[text_col], F.col("drops")))
        .select("row", "result.*")
    )
