"""Compare the sources of a corpus by the terms they use, within each language.

A source's profile gives every kept term of its language a smoothed share in billionths. Two profiles differ
by the sum over terms of ``(p - q)**2 / (p + q)``. For each source the job ranks all other sources of its
language by that difference, and the terms that it uses most above the language's own share.

The top terms come from a dominance skyband: a term cannot rank among the first ``k`` if ``k`` others have at
least its count in the source, at most its count in the language and come earlier in the alphabet. Every task
keeps the terms that fewer than ``k`` others dominate, the kept ones are merged, and only what then remains is
ranked exactly. All arithmetic is on integers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarframe.llm.stage import stored

SCALE = 1_000_000_000
#: Terms are runs of letters A-Z, compared without case, and of characters beyond ASCII.
TERM_BYTES = bytes(x if x > 127 or chr(x).islower() else ord(chr(x).lower()) if chr(x).isupper() else 32 for x in range(256))
#: Different terms that a task counts before it passes them on.
COUNTED_TOGETHER = 2_000_000
#: Terms of a source that a task compares with those it has kept.
COMPARED_TOGETHER = 1_000
#: Sources whose differences to all others a task sums together, and how many sums it holds.
SOURCE_BLOCK, HELD_SUMS = 512, 10_000_000


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs`` (documents with it), several rows each."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, docs) in found.items():
                size = len(n)
                terms = pa.array(n.keys(), pa.binary()).cast(pa.string())
                group = [pa.array([x]).take(pa.array(np.zeros(size, int))) for x in (lang, source)]
                yield pa.RecordBatch.from_arrays([*group, terms, pa.array(n.values()), pa.array(map(docs.__getitem__, n))], schema=schema)

        found = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
                words = text.translate(TERM_BYTES).split()
                n, docs = found[lang, source]
                n.update(words)
                docs.update(set(words))
            if sum(len(n) for n, _ in found.values()) > COUNTED_TOGETHER:
                yield from counted()
                found.clear()
        yield from counted()

    return docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def share(n: str, total: str) -> str:
    """SQL for the smoothed share of a term with ``n`` occurrences among ``total``, in billionths, at least 1."""
    return f"1 + ({SCALE}BD * ({n} + 2)) div ({total} + 2 * n_terms)"


def summed_differences(terms: DataFrame) -> DataFrame:
    """``lang``, ``a``, ``b`` (places of two sources) and ``value``, from the ``shares`` of each term in all
    sources of its language, for the sources from ``first`` on."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed() -> Iterator[pa.RecordBatch]:
            for (lang, first), sums in held.items():
                rows = [{"lang": lang, "a": first + i, "differences": x.tolist()} for i, x in enumerate(sums)]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("lang", pa.string()), ("a", pa.int32()), ("differences", pa.list_(pa.int64()))]))

        held: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            rows = defaultdict(list)
            for lang, first, shares in zip(batch["lang"].to_pylist(), batch["first"].to_pylist(), batch["shares"]):
                rows[lang, first].append(shares.values.to_numpy())
            for (lang, first), shares in rows.items():
                p = np.stack(shares)
                block = p[:, first : first + SOURCE_BLOCK]
                sums = held.setdefault((lang, first), np.zeros((block.shape[1], p.shape[1]), np.int64))
                for i, q in enumerate(block.T[:, :, None]):
                    sums[i] += ((p - q) ** 2 // (p + q)).sum(axis=0)
            if sum(x.size for x in held.values()) > HELD_SUMS:
                yield from summed()
                held.clear()
        yield from summed()

    sums = terms.select("lang", "first", "shares").mapInArrow(add_up, "lang string, a int, differences array<long>")
    return sums.select("lang", "a", F.posexplode("differences").alias("b", "value")).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def skyband(terms: DataFrame, k: int) -> DataFrame:
    """Of each partition, the rows that fewer than ``k`` others of their ``lang`` and ``source`` dominate:
    by a higher or equal ``n``, a lower or equal ``lang_n`` and an earlier ``term``."""

    def undominated(rows: pa.Table) -> pa.Table:
        n, lang_n = rows["n"].to_numpy(), rows["lang_n"].to_numpy()
        place = np.empty(len(n), int)
        place[rows["term"].combine_chunks().cast(pa.binary()).to_numpy(zero_copy_only=False).argsort()] = np.arange(len(n))
        dominates = (n[:, None] >= n) & (lang_n[:, None] <= lang_n) & (place[:, None] < place)
        return rows.filter(pa.array(dominates.sum(axis=0) < k))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[tuple[str, str], pa.Table] = {}
        for batch in batches:
            places = defaultdict(list)
            for i, group in enumerate(zip(batch["lang"].to_pylist(), batch["source"].to_pylist())):
                places[group].append(i)
            for group, chosen in places.items():
                for at in range(0, len(chosen), COMPARED_TOGETHER):
                    rows = pa.Table.from_batches([batch.take(pa.array(chosen[at : at + COMPARED_TOGETHER]))])
                    kept[group] = undominated(pa.concat_tables([kept[group], rows]) if group in kept else rows)
        for rows in kept.values():
            yield from rows.to_batches()

    return terms.mapInArrow(keep, terms.schema)


def source_divergence(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", least_docs: int = 10, top: int = 10
) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, highest value first, then by item).

    Part ``pair`` ranks all other sources of the language by how much they differ. Part ``term`` ranks the ``top``
    terms that the source uses more than the language does. Only terms in at least ``least_docs`` documents of a
    language count there; without any, all its pairs have the value 0. Null texts, languages and sources are
    empty strings, and every row is a document of its own.
    """
    clean = lambda column, name: F.coalesce(docs[column], F.lit("")).alias(name)
    rows = docs.select(clean(lang_col, "lang"), clean(source_col, "source"), clean(text_col, "text").cast("binary").alias("text"))
    counts = count_terms(rows).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = stored(
        counts.groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
        .where(F.col("docs") >= least_docs)
        .drop("docs"),
        "kept_terms",
    )
    in_sources = terms.select("lang", "term", "lang_n", F.inline("counts"))
    langs = terms.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("n_terms"))
    groups = stored(
        rows.select("lang", "source")
        .distinct()
        .join(in_sources.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .na.fill(0),
        "source_totals",
    )

    value = F.expr("(p - q) * (p - q) div (p + q)").alias("value")
    used = in_sources.join(groups, ["lang", "source"]).selectExpr(
        "lang", "source", "term", "n", "lang_n", f"{share('n', 'total')} AS p", f"{share('lang_n', 'lang_total')} AS q"
    )
    kept = skyband(used.where("p > q"), top).repartition("lang", "source")
    top_terms = skyband(kept, top).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), value)

    profiles = groups.groupBy("lang", "n_terms").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"))
    of_source = share("coalesce(try_element_at(found, x.source), 0)", "x.total")
    shares = F.expr(f"transform(sources, x -> {of_source})")
    blocks = F.explode(F.sequence(F.lit(0), F.size("sources") - 1, F.lit(SOURCE_BLOCK)))
    differences = summed_differences(
        terms.withColumn("found", F.map_from_entries("counts")).join(profiles, "lang").select("lang", blocks.alias("first"), shares.alias("shares"))
    )
    others = (
        profiles.select("lang", "sources", F.posexplode("sources.source").alias("a", "source"))
        .select("lang", "a", "source", F.posexplode("sources.source").alias("b", "item"))
        .where("a <> b")
    )
    pairs = others.join(differences, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")
    )

    best_first = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = lambda part: part.withColumn("rank", F.row_number().over(best_first))
    return ranked(pairs).unionByName(ranked(top_terms).where(F.col("rank") <= top))
