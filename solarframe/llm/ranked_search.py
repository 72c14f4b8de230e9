"""Rank documents for texts that serve as queries: the best matches of each query among all documents.

A pass over the documents keeps how often each holds every term of the queries. These rows are the index;
every task turns its part into posting lists, one for each term, by document and with the term's exact impact on
a score. A sparse table over each list finds the highest impact within any interval of documents at once. The
sum of these maxima bounds all scores in the interval. The search always takes the intervals with the highest
bounds, scores the document of maximum impact in each, and splits the interval there. It ends when no bound
reaches the last of the best documents found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from solarframe.llm.stage import back_to_id, stored, texts_of

#: Terms are runs of letters A-Z, compared without case, digits and characters beyond ASCII.
TERM_BYTES = bytes(x if x > 127 or chr(x).isdigit() or chr(x).islower() else ord(chr(x).lower()) if chr(x).isupper() else 32 for x in range(256))
#: Bytes of query texts that are searched together.
QUERY_BYTES = 8_000_000
#: Postings in one set of lists, and intervals that are split together.
LIST_POSTINGS, SPLIT_TOGETHER = 1_000_000, 256


def terms_in(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


@dataclass
class Query:
    """The numbers of a query's terms and how often it repeats each; the best ``(score, document)`` so far."""

    key: object
    terms: np.ndarray
    repeats: np.ndarray
    best: list[tuple[int, int]] = field(default_factory=list)


def index_documents(docs: DataFrame, numbers: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``id``, ``n`` (terms with repeats), and the numbered ``terms`` with their ``counts``, of each document with any term."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, found = [], [], []
            for key, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                if terms := terms_in(text):
                    ids.append(key)
                    sizes.append(len(terms))
                    counts = Counter(map(numbers.get, terms))
                    counts.pop(None, None)
                    found.append(counts)
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            flat = lambda part: np.fromiter((x for counts in found for x in part(counts)), np.int32, ends[-1])
            lists = [pa.ListArray.from_arrays(ends, flat(part)) for part in (dict.keys, dict.values)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *lists], ["id", "n", "terms", "counts"])

    texts = texts_of(docs, id_col, text_col).select("id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(index, "id long, n long, terms array<int>, counts array<int>")


class PostingLists:
    """Posting lists of some documents, numbered by id, with a sparse table for the highest impact in a range."""

    def __init__(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, place = ids[by_id], np.empty(len(ids), np.int64)
        place[by_id] = np.arange(len(ids))
        keys = terms * len(ids) + place[docs]
        order = np.argsort(keys)
        self.keys, self.impacts = keys[order], impacts[order]
        self.docs = self.keys % len(ids)
        longest = int(np.bincount(terms).max(initial=1))
        self.log = np.frexp(np.arange(longest + 1))[1] - 1  # of the largest power of two within a length
        self.table = np.zeros((self.log[-1] + 1, len(keys)), np.int32)
        self.table[0] = np.arange(len(keys))
        for level in range(1, len(self.table)):
            half = 1 << (level - 1)
            left, right = self.table[level - 1, :-half], self.table[level - 1, half:]
            self.table[level, :-half] = np.where(self.impacts[left] >= self.impacts[right], left, right)

    def highest(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of the first highest impact from ``start`` to before ``end``, and that impact, 0 if there is none."""
        some = end > start
        level = self.log[np.where(some, end - start, 1)]
        left = self.table[level, np.where(some, start, 0)]
        right = self.table[level, np.where(some, end - (1 << level), 0)]
        place = np.where(self.impacts[left] >= self.impacts[right], left, right)
        return place, np.where(some, self.impacts[place], 0)

    def search(self, query: Query, k: int) -> None:
        """Bring the ``k`` best documents of ``query`` up to date with these lists."""
        n = len(self.ids)
        start, end = np.searchsorted(self.keys, [query.terms * n, (query.terms + 1) * n])
        used = end > start
        terms, repeats, start, end = (x[used] for x in (query.terms, query.repeats, start, end))

        def bounded(low: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
            """Intervals with the bound of their scores and the document at which to split them."""
            place, impact = self.highest(start, end)
            impact = impact * repeats
            split = self.docs[place[np.arange(len(low)), impact.argmax(axis=1)]]
            return [low, start, end, impact.sum(axis=1), split]

        waiting = bounded(np.zeros(1, int), start[None], end[None]) if len(terms) else []
        while waiting:
            low, _, _, bound, _ = waiting
            least, last = query.best[k - 1] if len(query.best) >= k else (0, 0)
            open_ = (bound > least) | ((bound == least) & (least > 0) & (self.ids[np.minimum(low, n - 1)] < last))
            waiting = [x[open_] for x in waiting]
            if not len(waiting[0]):
                break
            first = np.argsort(-waiting[3], kind="stable")
            low, start, end, _, split = (x[first[:SPLIT_TOGETHER]] for x in waiting)
            middle = np.searchsorted(self.keys, terms * n + split[:, None])
            at = np.minimum(middle, len(self.keys) - 1)
            present = (middle < end) & (self.docs[at] == split[:, None])
            scores = (self.impacts[at] * present * repeats).sum(axis=1)
            query.best = sorted([*query.best, *zip(scores.tolist(), self.ids[split].tolist())], key=lambda x: (-x[0], x[1]))[:k]
            parts = bounded(np.concatenate([low, split + 1]), np.concatenate([start, middle + present]), np.concatenate([middle, end]))
            waiting = [np.concatenate([x[first[SPLIT_TOGETHER:]], y]) for x, y in zip(waiting, parts)]


def best_documents(index: DataFrame, queries: list[Query], weights: np.ndarray, n_docs: int, n_terms: int, k: int, key_type) -> DataFrame:
    """``item``, ``id`` and ``score`` of the ``k`` best documents of each query in every partition of ``index``."""
    arrow_type = to_arrow_type(key_type)

    def lists(parts: list[pa.RecordBatch]) -> PostingLists:
        rows = pa.Table.from_batches(parts).combine_chunks()
        terms, counts = (rows[c].combine_chunks().flatten().to_numpy() for c in ("terms", "counts"))
        ids, sizes = rows["id"].to_numpy(), rows["n"].to_numpy()
        docs = np.repeat(np.arange(len(ids)), rows["terms"].combine_chunks().value_lengths().to_numpy())
        length = 25 + 75 * sizes * n_docs // n_terms
        counts = counts.astype(np.int64)
        impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length[docs]))
        return PostingLists(ids, docs, terms.astype(np.int64), impacts)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def search_all() -> None:
            found = lists(waiting)
            for query in queries:
                found.search(query, k)

        waiting, postings = [], 0
        for query in queries:
            query.best = []
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                waiting.append(batch.slice(at, 1000))
                postings += len(waiting[-1]["terms"].flatten())
                if postings > LIST_POSTINGS:
                    search_all()
                    waiting, postings = [], 0
        if postings:
            search_all()
        rows = [(query.key, doc, score) for query in queries for score, doc in query.best if score > 0]
        keys, docs, scores = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(keys, arrow_type), pa.array(docs, pa.int64()), pa.array(scores, pa.int64())], ["item", "id", "score"])

    return index.mapInArrow(search, f"item {key_type.simpleString()}, id long, score long")


def search_block(docs: DataFrame, items: list, k: int, id_col: str, text_col: str, key_type) -> DataFrame:
    """The best documents of some queries, given as rows ``item``, ``text``."""
    texts: dict[object, Counter] = {}
    for item, text in items:
        texts.setdefault(item, Counter()).update(terms_in((text or "").encode()))
    numbers = {term: i for i, term in enumerate(sorted(set().union(*texts.values())))}
    queries = [
        Query(item, np.array([numbers[t] for t in terms], np.int64), np.array(list(terms.values()), np.int64))
        for item, terms in texts.items()
    ]
    index = stored(index_documents(docs, numbers, id_col, text_col), "search_index")
    n_docs, n_terms = (x or 0 for x in index.agg(F.count("*"), F.sum("n")).first())
    holders = np.zeros(len(numbers), np.int64)
    found = index.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holders[found["term"].to_numpy()] = found["count"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
    return best_documents(index, queries, weights, n_docs, n_terms, k, key_type)


def ranked_search(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: ``item``, ``rank`` (from 1), ``id``, ``score``.

    A score adds up over the query's terms, repeats included: a term's rarity times its saturated frequency in the
    document, which counts less in long documents (BM25 in whole numbers). Equal scores rank by id. Repeated rows of
    ``queries`` count once, and rows with equal ids are one query with all their terms. Queries and documents without
    terms have no matches; each row of ``docs`` is a document. Queries are searched in blocks of a bounded size.
    """
    items = queries.select(F.col(item_col).alias("item"), F.coalesce(F.col(item_text_col), F.lit("")).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // QUERY_BYTES + 1
    key_type = items.schema["item"].dataType
    block_of = F.pmod(F.xxhash64("item"), F.lit(blocks))
    parts = [search_block(docs, items.where(block_of == i).collect(), k, id_col, text_col, key_type) for i in range(blocks)]
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    found = reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return found.select("item", "rank", back_to_id("id").alias("id"), "score")
