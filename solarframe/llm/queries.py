"""The corpus jobs over stored tables: functions of ``(spark, data_dir)`` that return a digest of an
operator's result, one row for each document, vector or piece."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarframe.llm.decontamination import find_contamination, words_hit
from solarframe.llm.language_model import fit_language_model, score_texts
from solarframe.llm.line_dedup import drop_repeated_lines
from solarframe.llm.packing import pack_best_fit
from solarframe.llm.passage_dedup import drop_repeated_passages
from solarframe.llm.personal_data import BASE_KINDS, personal_data
from solarframe.llm.quality import fit_quality, quality_score
from solarframe.llm.ranked_search import ranked_search
from solarframe.llm.sharding import shuffle_into_shards
from solarframe.llm.shingle_join import near_duplicates
from solarframe.llm.source_divergence import source_divergence
from solarframe.llm.stage import back_to_id, stored
from solarframe.llm.tokens import token_pieces
from solarframe.llm.vector_links import near_duplicate_vectors
from solarframe.llm.web_archive import page_of, read_captures, write_archive
from solarframe.sources.storage import scratch_path
from solarframe.sources.tables import read_table

SEQUENCE_TOKENS = 4096


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents packed into training sequences of 4096 tokens: where each piece of a document lies."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(read_table(spark, data_dir, "documents"), path, SEQUENCE_TOKENS, end_id=1)
    digests = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return pack_best_fit(digests, SEQUENCE_TOKENS).select(
        back_to_id("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is text of the benchmark, by shared windows of 10 words."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "row.doc_id",
        "n_words",
        words_hit(F.col("hits")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of embeddings of one label with a cosine of 0.98 or more."""
    found = near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return found.select(
        F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind and the places of all items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", personal_data(F.col("text")).alias("items"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    joined = lambda items: F.array_join(F.transform(items, place), ",")
    count = lambda kind: F.size(F.filter("items", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return docs.select(
        "doc_id",
        *map(count, BASE_KINDS),
        F.sha2(joined(F.filter("items", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        joined(F.col("items")).alias("spans"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document when passages that occurred before are dropped."""
    return drop_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "row.doc_id", "n_sentences", "n_dropped", "kept_text"
    )


def scored_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of each document, by a language model of nine tenths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    model, others = fit_language_model(docs.where(~held_out))
    return score_texts(docs, model, others).select(
        F.col("id").alias("doc_id"),
        F.coalesce(F.crc32(F.col("id").cast("string").cast("binary")) % 10 == 0, F.lit(False)).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents shuffled into 8 shards of equal row counts: the shard and slot of each."""
    text = F.coalesce("row.text", F.lit(""))
    return shuffle_into_shards(read_table(spark, data_dir, "documents"), shards=8).select(
        "row.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles have a Jaccard similarity of 0.9 or more."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), width=3, percent=90)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def scored_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_quality(docs.where(~held_out), read_table(spark, data_dir, "labels"))
    return docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), quality_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document when lines that an earlier one has are dropped."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web pages written as an archive and read back: size and digest of each payload, and which page holds it."""
    path = scratch_path(spark, "web_archive")
    write_archive(read_table(spark, data_dir, "pages"), path)
    return read_captures(spark, path, payloads=False).select(
        page_of(F.col("record_id")).alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.type").alias("record_type"),
        page_of(F.col("response.refers_to")).alias("refers_to"),
    )


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the sources of each language differ, and the terms that set each one apart."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    found = ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
