"""Shuffle a corpus into shards of equal row counts, in two passes.

The first pass scatters rows uniformly into buckets that fit in a task's memory, by a seeded hash. The
second shuffles each bucket (Fisher-Yates) and writes it. The written buckets, one after another, are the
shuffled corpus; counting their rows gives each row its place in it, and shards are equal stretches of
places. Everything runs on DataFrame functions, and texts move between machines once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarframe.llm.stage import stored


def buckets_for(docs: DataFrame, bucket_bytes: int) -> int:
    """How many buckets keep whole rows, all columns included, within ``bucket_bytes`` on average."""
    size = docs.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))) + 100)).first()[0] or 0
    return max(1, -(-size // bucket_bytes))


def shuffle_into_shards(
    docs: DataFrame,
    shards: int,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = 48 << 20,
) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with its ``shard`` (from 0) and ``slot`` there.

    Row counts of shards differ by one at most; slots run from 0 without gaps. Equal rows are separate
    rows and are scattered too, as the hash also takes the input partition. The same stored table and
    seed give the same order. To write one folder per shard, sort by nothing and use
    ``write.partitionBy("shard")``: a written bucket lies in one shard or two.
    """
    buckets = buckets_for(docs, bucket_bytes)
    key = F.xxhash64(F.lit(seed), F.col(f"row.{id_col}"), F.col(f"row.{text_col}"), "from")
    scattered = (
        docs.select(F.struct("*").alias("row"), F.spark_partition_id().alias("from"))
        .select("row", key.alias("key"))
        .withColumn("bucket", F.pmod("key", F.lit(buckets)).cast("int"))
        .repartitionById(buckets, F.col("bucket"))
        .sortWithinPartitions("bucket", "key")
    )
    shuffled = stored(
        scattered.groupBy("bucket")
        .agg(F.collect_list("row").alias("rows"))
        .select("bucket", F.posexplode(F.shuffle("rows", seed)).alias("at", "row")),
        "shuffled_buckets",
    )
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(shuffled.groupBy("bucket").count(), "bucket_counts")  # a row for each bucket
    total = counts.agg(F.sum("count")).first()[0] or 0
    starts = counts.select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    return (
        shuffled.join(starts, "bucket")
        .withColumn("place", F.col("before") + F.col("at"))
        .withColumn("shard", F.expr(f"cast(place * {shards} div {max(total, 1)} as int)"))
        .select("row", "shard", F.expr(f"place - (shard * {total}L + {shards - 1}) div {shards}").alias("slot"))
    )
