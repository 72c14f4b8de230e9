"""Find documents that contain passages of a benchmark.

A passage is a window of consecutive benchmark words, taken as a set of tokens ordered by rarity in the
corpus. A window that occurs in a document has all its tokens there, so the rarest one alone is the
necessary prefix: documents are joined on it, the token's place in the window bounds where the window could
start, and only these places are compared word for word. Everything runs on DataFrame functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarframe.llm.stage import broadcast_up_to, known_id, stored

#: ASCII characters between words, once A-Z are lower-case.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; a text of single-byte characters takes the fast way."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def benchmark_windows(benchmark: DataFrame, item_col: str, text_col: str, window_words: int) -> DataFrame:
    """``window`` (its words joined by blanks), ``width`` and the ``items`` it occurs in."""
    words = benchmark.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words"))
    width = F.least(F.size("words"), F.lit(window_words))
    return (
        words.where("size(words) > 0")
        .withColumn("width", width)
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("width") + 1)))
        .select(F.array_join(F.slice("words", F.col("start"), F.col("width")), " ").alias("window"), "width", "item")
        .groupBy("window", "width")
        .agg(F.collect_set("item").alias("items"))
    )


def rarest_tokens(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """``windows`` with their rarest ``word`` and its ``place``; those with a word no text has are gone."""
    tokens = windows.select("window", "width", F.posexplode(F.split("window", " ")).alias("place", "word"))
    vocabulary = stored(tokens.select("word").distinct(), "benchmark_words")
    counts = texts.select(F.explode(words_of(F.col("text"))).alias("word"))
    counts = counts.join(broadcast_up_to(vocabulary, 1_000_000), "word").groupBy("word").count()
    rarest = (
        tokens.join(counts, "word")
        .groupBy("window", "width")
        .agg(F.count("*").alias("known"), F.min(F.struct("count", "place", "word")).alias("rarest"))
        .where("known = width")
        .select("window", "rarest.place", "rarest.word")
    )
    return windows.join(rarest, "window")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = 10,
) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with ``n_words``, ``hits`` and ``items``.

    Words are runs of digits, lower-cased letters and characters beyond ASCII. ``hits`` lists the windows
    found: ``start`` (in words, from 0), ``width`` and ``items``; ``items`` names, sorted, all benchmark
    items with a window in the document. A window has ``window_words`` words, or all words of a shorter
    item. Null texts and texts without words have no windows. Equal rows get equal results.
    """
    rows = docs.select(F.struct("*").alias("row")).select(
        "row", known_id(F.col("row")[id_col]).alias("id"), F.coalesce(F.col("row")[text_col], F.lit("")).alias("text")
    )
    keyed = rows.withColumn("hash", F.xxhash64("text"))
    windows = stored(benchmark_windows(benchmark, item_col, item_text_col, window_words), "benchmark_windows")
    anchors = stored(rarest_tokens(windows, keyed), "benchmark_anchors")
    places = (
        keyed.select("id", "hash", F.posexplode(words_of(F.col("text"))).alias("at", "word"))
        .join(broadcast_up_to(anchors, 200_000), "word")
        .where("at >= place")
        .select("id", "hash", F.struct(F.expr("at - place").alias("start"), "width", "window", "items").alias("place"))
    )
    candidates = stored(places.groupBy("id", "hash").agg(F.collect_set("place").alias("places")), "benchmark_places")
    occurring = lambda words: F.filter(
        "places", lambda p: F.array_join(F.slice(words, p["start"] + 1, p["width"]), " ") == p["window"]
    )
    # Passed as an argument, a text's words are made once, not once for each place, if a filter on hits moves down.
    found = F.when(F.col("places").isNotNull(), F.transform(F.array("words"), occurring)[0])
    hits = F.transform(F.coalesce(found, F.array()), lambda p: F.struct(p["start"], p["width"], p["items"]))
    return (
        keyed.join(candidates, ["id", "hash"], "left")
        .select("row", "places", words_of(F.col("text")).alias("words"))
        .select("row", F.size("words").cast("long").alias("n_words"), hits.alias("hits"))
        .withColumn("items", F.array_sort(F.array_distinct(F.flatten("hits.items"))))
    )


def words_hit(hits: Column) -> Column:
    """How many words of the document lie in at least one of ``hits``."""
    spans = F.transform(hits, lambda h: F.sequence(h["start"], h["start"] + h["width"] - 1))
    return F.size(F.array_distinct(F.flatten(spans))).cast("long")
