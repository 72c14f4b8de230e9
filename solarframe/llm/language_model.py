"""Score texts with an interpolated word-pair language model (deleted interpolation).

The probability of a word mixes its share among all words that follow the word before it with its own
probability, which in turn mixes its share of all words with that of any word of the vocabulary. How much the
pair counts depends on how frequent the word before is: contexts fall into buckets by frequency, and
expectation-maximisation learns each bucket's weight on deleted counts, in which every occurrence is scored by
the counts of all others.

All words and pairs of the training texts are counted, and all have an estimate. The logarithm of a text's
probability is a sum over its words and pairs, so each is looked up alone. Those that make up more than a
fixed share of the corpus are few, whatever its size, so every task holds them; all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarframe.llm.stage import back_to_id, stored, texts_of

#: The end of a text counts as a word; no other word holds a blank.
END = xxhash.xxh3_64_intdigest(b" ")
#: A word or a pair with at least this share of all words is held by every task.
HELD_SHARE = 2**-20
#: Words that a task counts together.
COUNTED_TOGETHER = 4_000_000


def word_ids(text: str) -> np.ndarray:
    """Hashes of the words, compared without case (A-Z), and of the end."""
    words = text.encode().lower().split()
    ids = np.empty(len(words) + 1, np.uint64)
    ids[:-1] = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    ids[-1] = END
    return ids.view(np.int64)


def with_pairs(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of the texts, the word before each (the end of another text before the first), and the
    keys of these pairs, as :func:`pair_key` makes them."""
    words = np.concatenate(texts)
    before = np.roll(words, 1)  # each text ends in the same word
    return words, before, before ^ (words << 1 | (words.view(np.uint64) >> 63).view(np.int64))


def pair_key(before: str, word: str) -> Column:
    """One hash for a pair of hashes: the first, and the second turned by a bit."""
    return F.col(before).bitwiseXOR(F.shiftleft(word, 1).bitwiseOR(F.shiftrightunsigned(word, 63)))


def count_pairs(texts: DataFrame) -> DataFrame:
    """``before``, ``word`` and ``n``: how often each word follows each other one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(waiting: list[np.ndarray]) -> pa.RecordBatch:
            words, before, keys = with_pairs(waiting)
            _, first, n = np.unique(keys, return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (before[first], words[first], n)], ["before", "word", "n"])

        waiting, size = [], 0
        for batch in batches:
            for text in batch["text"]:
                waiting.append(word_ids(text.as_py()))
                size += len(waiting[-1])
                if size > COUNTED_TOGETHER:
                    yield counted(waiting)
                    waiting, size = [], 0
        if waiting:
            yield counted(waiting)

    counts = texts.select("text").mapInArrow(count, "before long, word long, n long")
    return counts.groupBy("before", "word").agg(F.sum("n").alias("n"))


def with_count(pairs: DataFrame, column: str, vocabulary: DataFrame, least: float) -> DataFrame:
    """Add how often the word in ``column`` occurs, as ``<column>_n``. Only pairs of words that occur less
    than ``least`` times are dealt out by that word, so no task gets all pairs of a frequent one."""
    counts = vocabulary.select(F.col("key").alias(column), F.col("n").alias(f"{column}_n"))
    frequent = F.broadcast(counts.where(F.col(f"{column}_n") >= least))
    others = pairs.join(frequent, column, "left_anti").join(counts.where(F.col(f"{column}_n") < least), column)
    return pairs.join(frequent, column).unionByName(others)


def bucket_of(n: Column) -> Column:
    """The bucket of a context that occurs ``n`` times: the power of two below. The half keeps whole powers
    clear of rounding."""
    return F.floor(F.log2(n + 0.5)).cast("int")


def mixture_weights(
    bucket: np.ndarray, pair: np.ndarray, word: np.ndarray, uniform: float, n: np.ndarray, passes: int = 60
) -> tuple[np.ndarray, float]:
    """Expectation-maximisation: the weight of the pair's estimate in each bucket of contexts, and that of
    the word's against the uniform one, which make events that occur ``n`` times likeliest."""
    given, own = np.full(bucket.max() + 1, 0.5), 0.5
    total = np.maximum(np.bincount(bucket, n), 1)
    for _ in range(passes):
        left = 1 - given[bucket]
        shares = np.stack([given[bucket] * pair, left * own * word, left * (1 - own) * uniform])
        by_pair, by_word, by_none = shares * (n / shares.sum(axis=0))
        given = (np.bincount(bucket, by_pair) / total).clip(1e-6, 1 - 1e-6)
        own = float(np.clip(by_word.sum() / max(by_word.sum() + by_none.sum(), 1e-9), 1e-6, 1 - 1e-6))
    return given, own


@dataclass(frozen=True)
class LanguageModel:
    """What every task holds: the frequent words and pairs, sorted by key, with their counts (0 for a pair)
    and what they add to a text's score. ``unseen`` is the score of a word that no training text has."""

    n_tokens: int
    n_words: int
    unseen: float
    keys: np.ndarray
    counts: np.ndarray
    gains: np.ndarray

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 for others."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[LanguageModel, DataFrame]:
    """Learn from all texts of ``docs``. Returns what every task holds and a table of all other words and
    pairs, which :func:`score_texts` joins: ``key``, ``n`` (0 for a pair) and ``gain``, what it adds to the
    score of a text. Without any text to learn from, the end is the only word and all scores are 0."""
    pairs = stored(count_pairs(texts_of(docs, id_col, text_col)), "pairs")
    vocabulary = stored(pairs.groupBy(F.col("word").alias("key")).agg(F.sum("n").alias("n")), "vocabulary")
    n_tokens, n_words = (x or 0 for x in vocabulary.agg(F.sum("n"), F.count("*")).first())
    if not n_tokens:
        none = np.empty(0, np.int64)
        return LanguageModel(0, 0, 0.0, none, none, none.astype(float)), vocabulary.select("key", "n", F.lit(0.0).alias("gain"))
    least, uniform = n_tokens * HELD_SHARE, 1 / (n_words + 1)
    for column in ("before", "word"):
        pairs = with_count(pairs, column, vocabulary, least)
    pairs = stored(pairs.select(pair_key("before", "word").alias("key"), "n", "before_n", "word_n"), "counted_pairs")

    deleted = (F.col("n") - 1) / F.greatest(F.col("before_n") - 1, F.lit(1))
    events = (
        pairs.groupBy(bucket_of(F.col("before_n")).alias("bucket"), F.round(F.log2(deleted) * 4), F.round(F.log2("word_n") * 4))
        .agg(
            (F.sum(deleted * F.col("n")) / F.sum("n")).alias("pair"),
            (F.sum((F.col("word_n") - 1) * F.col("n")) / F.sum("n") / max(n_tokens - 1, 1)).alias("word"),
            F.sum("n").alias("n"),
        )
        .select("bucket", "pair", "word", "n")
        .toArrow()  # similar events are one row, so their number hardly depends on the corpus
    )
    bucket, pair, word, n = (x.to_numpy() for x in events.columns)
    given, own = mixture_weights(bucket, pair, word, uniform, n)

    weights = F.array(*map(F.lit, given.tolist()))
    alone = lambda n: own / n_tokens * F.col(n) + (1 - own) * uniform
    weight = lambda n: F.get(weights, bucket_of(F.col(n)))
    unseen = float(np.log10((1 - own) * uniform))
    # A text's contexts are its words in another order, so a word also brings what it leaves to the next one.
    word_gain = F.log10((1 - weight("n")) * alone("n")) - unseen
    odds = weight("before_n") / (1 - weight("before_n"))
    pair_gain = F.log10(1 + odds * F.col("n") / F.col("before_n") / alone("word_n"))
    frequent, others = (
        vocabulary.where(chosen)
        .select("key", "n", word_gain.alias("gain"))
        .unionByName(pairs.where(chosen).select("key", F.lit(0).cast("long").alias("n"), pair_gain.alias("gain")))
        for chosen in (F.col("n") >= least, F.col("n") < least)
    )
    held = frequent.toArrow().sort_by("key")
    return LanguageModel(n_tokens, n_words, unseen, *(x.to_numpy().copy() for x in held.columns)), others


def score_texts(
    docs: DataFrame, model: LanguageModel, others: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (log10 probability by
    word counts with 0.1 added) and ``score`` (by the model) of each document.

    An empty or null text is its end alone. Rows with equal ids are one document, scored over all its texts.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    unseen_base = float(np.log10(0.1 / (model.n_tokens + 0.1 * (model.n_words + 1))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [word_ids(text.as_py()) for text in part["text"]]
                sizes = np.array([len(x) for x in texts])
                words, _, pairs = with_pairs(texts)
                keys, row = np.concatenate([words, pairs]), np.tile(np.repeat(np.arange(len(texts)), sizes), 2)
                place = model.find(keys)
                found = place >= 0
                counts, total = model.counts[place[found]], lambda x: np.bincount(row[found], x, len(texts))
                sums = [
                    sizes,
                    total(counts > 0).astype(np.int64),
                    sizes * unseen_base + total(np.log10(counts / 0.1 + 1)),
                    sizes * model.unseen + total(model.gains[place[found]]),
                ]
                ids = part["id"].to_numpy()
                sums = pa.StructArray.from_arrays([pa.array(x) for x in sums], ["n_tokens", "n_known", "base", "score"])
                # A row of sums has nothing to look up; its id stands there to spread such rows.
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids), sums], ["id", "key", "sums"])
                ids, keys = ids[row[~found]], keys[~found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(keys), pa.nulls(len(ids), sums.type)], ["id", "key", "sums"]
                )

    scored = texts_of(docs, id_col, text_col).mapInArrow(
        score, "id long, key long, sums struct<n_tokens: long, n_known: long, base: double, score: double>"
    )
    either = lambda field, value: F.sum(F.coalesce(F.col("sums")[field], value, F.lit(0)))
    return (
        scored.join(others, "key", "left")
        .groupBy("id")
        .agg(
            F.sum("sums.n_tokens").alias("n_tokens"),
            either("n_known", (F.col("n") > 0).cast("long")).alias("n_known"),
            either("base", F.log10(F.col("n") / 0.1 + 1)).alias("base_score"),
            either("score", F.col("gain")).alias("score"),
        )
        .withColumn("id", back_to_id("id"))
    )
