"""From raw documents to training sequences: good texts only, without repeated lines, near copies and
benchmark passages, packed into sequences of 4096 tokens."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarframe.llm.decontamination import find_contamination
from solarframe.llm.line_dedup import drop_repeated_lines
from solarframe.llm.packing import pack_best_fit
from solarframe.llm.quality import fit_quality, quality_score
from solarframe.llm.shingle_join import near_duplicates
from solarframe.llm.stage import back_to_id, broadcast_up_to, stored
from solarframe.llm.tokens import token_pieces
from solarframe.sources.tables import read_table

SEQUENCE_TOKENS = 4096


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good, judged by the labelled ones among them."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= 0.5)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document has. A document that loses all its lines stays, empty."""
    changed = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}
    return drop_repeated_lines(docs).select(
        *[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns]
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies (Jaccard similarity of
    five-word shingles of 0.8 or more). Documents without an id stay."""
    copies = stored(near_duplicates(docs, width=5, percent=80).where("id <> component_id").select("id"), "near_copies")
    return docs.join(broadcast_up_to(copies, 2_000_000), docs["doc_id"] == copies["id"], "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter one."""
    return find_contamination(docs, read_table(spark, sf_dir, "benchmark")).where(F.size("hits") == 0).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack: a row for each piece of a document, with its tokens and its place in a sequence."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = stored(token_pieces(docs, path, SEQUENCE_TOKENS, end_id=1), "pieces")
    return pack_best_fit(pieces, SEQUENCE_TOKENS).select(
        "sequence_id", "offset", "length", back_to_id("id").alias("doc_id"), "piece", "start", "ids"
    )


STAGES = [
    ("quality", keep_good_texts),
    ("repeated_lines", drop_lines),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
