"""Every corpus query against a plain version over whole tables, clean ones and odd ones."""

import os
import zlib
from collections import defaultdict

import pytest

from solarframe.llm import queries
from solarframe.sources.tables import read_table
from tests.llm import brute


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def rows(frame, *columns):
    return sorted(tuple(r) for r in frame.select(*columns).collect())


def documents(spark, data_dir):
    return [tuple(r) for r in read_table(spark, data_dir, "documents").select("doc_id", "text").collect()]


def test_deduplicated_lines(spark, data_dir):
    result = queries.deduplicated_lines(spark, data_dir)
    assert rows(result, "*") == sorted(brute.deduplicated_lines(documents(spark, data_dir)))


def test_contaminated_documents(spark, data_dir):
    items = [tuple(r) for r in read_table(spark, data_dir, "benchmark").select("item_id", "text").collect()]
    expected = sorted(brute.contaminated_documents(documents(spark, data_dir), items))
    assert any(r[-1] for r in expected)
    assert rows(queries.contaminated_documents(spark, data_dir), "*") == expected


def test_near_duplicate_documents(spark, data_dir):
    expected = sorted(brute.near_duplicate_documents(documents(spark, data_dir)))
    assert any(r[0] != r[2] for r in expected)
    assert rows(queries.near_duplicate_documents(spark, data_dir), "*") == expected


def test_near_duplicate_embeddings(spark, data_dir):
    vectors = [tuple(r) for r in read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label").collect()]
    expected = sorted(brute.near_duplicate_embeddings(vectors))
    assert rows(queries.near_duplicate_embeddings(spark, data_dir), "*") == expected


def test_personal_data_report(spark, data_dir):
    columns = ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"]
    expected = sorted(brute.personal_data_report(documents(spark, data_dir)))
    assert any(r[1] for r in expected) and any(r[3] for r in expected)
    assert rows(queries.personal_data_report(spark, data_dir), *columns) == expected


def test_packed_sequences(spark, data_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    result = queries.packed_sequences(spark, data_dir).collect()
    expected = sorted(brute.pieces(documents(spark, data_dir), tokenizer))
    assert sorted(tuple(r)[:5] for r in result) == expected
    filled = defaultdict(int)
    for r in sorted(result, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert sorted(4096 - x for x in filled.values()) == brute.best_fit([r[3] for r in expected], 4096)


def test_shuffled_shards(spark, data_dir):
    result = queries.shuffled_shards(spark, data_dir).collect()
    expected = [(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in documents(spark, data_dir)]
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in result) == sorted(expected)
    slots = defaultdict(list)
    for r in result:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(8))
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_scored_quality(spark, data_dir):
    labels = {r.doc_id: r.quality for r in read_table(spark, data_dir, "labels").collect()}
    result = queries.scored_quality(spark, data_dir).collect()
    assert len(result) == len(documents(spark, data_dir))
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in result)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in result)
    held_out = [(r.predicted, labels[r.doc_id]) for r in result if r.held_out and labels.get(r.doc_id) is not None]
    assert sum(a == b for a, b in held_out) >= 0.95 * len(held_out) > 50


def test_archived_pages(spark, data_dir):
    pages = [tuple(r) for r in read_table(spark, data_dir, "pages").select("page_id", "html").collect()]
    key = lambda r: (r[0], r[3])
    result = queries.archived_pages(spark, data_dir).collect()
    assert sorted(map(tuple, result), key=key) == sorted(brute.archived_pages(pages), key=key)


def test_diverging_sources(spark, data_dir):
    docs = read_table(spark, data_dir, "documents").select("lang", "source", "text").collect()
    assert rows(queries.diverging_sources(spark, data_dir), "*") == sorted(brute.source_divergence(map(tuple, docs)))


def test_best_matches(spark, data_dir):
    items = [tuple(r) for r in read_table(spark, data_dir, "benchmark").select("item_id", "text").collect()]
    expected = sorted(brute.ranked_documents(documents(spark, data_dir), items))
    assert rows(queries.best_matches(spark, data_dir), "*") == expected
