"""Drop passages that occurred before, in an earlier document or earlier in the same one.

Short runs of consecutive sentences that together cover every longer passage are hashed, and runs are joined
over the whole corpus. The first occurrence of a run stays; sentences that any later occurrence covers go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarframe.llm.stage import known_id, stored, texts_of

#: A sentence ends behind its closing marks and the white space after them, or at a line's end.
SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?]+[^\S\n]*\n?|\n|$)")


def sentences_of(text: str) -> list[str]:
    """The text cut into sentences; joined, they are the text again."""
    return [s for s in SENTENCE.findall(text) if s]


def runs_of(
    sentences: list[str], least_sentences: int, least_words: int, least_alone: int
) -> Iterator[tuple[int, int, bytes]]:
    """The shortest long enough runs from each sentence and up to each sentence: start, end and 128-bit hash.

    Every sentence of a long enough passage lies in such a run inside the passage. Sentences are compared by
    their words, without case (A-Z); those without words don't count.
    """
    worded = [(i, words) for i, s in enumerate(sentences) if (words := s.encode().lower().split())]
    texts = [b" ".join(words) for _, words in worded]
    before = [0, *accumulate(len(words) for _, words in worded)]

    def enough(start: int, end: int) -> bool:
        words = before[end] - before[start]
        return words >= least_alone or (end - start >= least_sentences and words >= least_words)

    first = 0  # the first start without a long enough run so far
    for end in range(1, len(worded) + 1):
        known = first
        while first < end and enough(first, end):
            first += 1
        for start in range(max(min(known, first - 1), 0), first):
            run = b"\n".join(texts[start:end])
            yield worded[start][0], worded[end - 1][0] + 1, xxhash.xxh3_128_digest(run)


def drop_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_sentences: int = 2,
    least_words: int = 20,
    least_alone: int = 50,
) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with ``kept_text``, ``n_sentences`` and ``n_dropped``.

    A run has at least ``least_sentences`` sentences and ``least_words`` words, or ``least_alone`` words in any
    number of sentences; shorter repeats stay.
    The first occurrence is the one in the smallest id, earliest in its text. Rows with equal ids are
    versions of one document, in a fixed order; equal rows are one version and lose the same sentences. Empty
    and null texts stay empty.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (key, version, *run)
                for key, version, text in zip(batch["id"].to_pylist(), batch["version"].to_pylist(), batch["text"])
                for run in runs_of(sentences_of(text.as_py()), least_sentences, least_words, least_alone)
            ]
            columns = zip(*found) if found else [()] * 5
            kinds = (pa.int64(), *[pa.int32()] * 3, pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    names = ["id", "version", "start", "end", "run"]
    texts = texts_of(docs, id_col, text_col).withColumn("version", F.hash("text"))
    occurring = stored(texts.mapInArrow(runs, "id long, version int, start int, end int, run binary"), "runs")
    place = F.struct("id", "version", "start")
    repeated = stored(
        occurring.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last").select("run", "first"),
        "repeated_runs",
    )
    covered = stored(
        occurring.join(repeated, "run")
        .where(place > F.col("first"))
        .groupBy("id", "version")
        .agg(F.collect_set(F.struct("start", "end")).alias("covered")),
        "covered_sentences",
    )

    @F.arrow_udf("struct<kept_text string, n_sentences long, n_dropped long>")
    def keep(texts: pa.Array, covers: pa.Array) -> pa.Array:
        kept, total, gone = [], [], []
        for text, cover in zip(texts, covers):
            sentences = sentences_of(text.as_py() or "")
            dropped = {i for run in cover.as_py() or () for i in range(run["start"], run["end"])}
            kept.append("".join(s for i, s in enumerate(sentences) if i not in dropped))
            total.append(len(sentences))
            gone.append(len(dropped))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(gone, pa.int64())],
            ["kept_text", "n_sentences", "n_dropped"],
        )

    rows = docs.select(F.struct("*").alias("row")).select(
        "row",
        known_id(F.col("row")[id_col]).alias("id"),
        F.hash(F.coalesce(F.col("row")[text_col], F.lit(""))).alias("version"),
    )
    return (
        rows.join(covered, ["id", "version"], "left")
        .withColumn("result", keep(F.col("row")[text_col], F.col("covered")))
        .select("row", "result.*")
    )
