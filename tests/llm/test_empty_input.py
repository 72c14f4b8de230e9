"""Every corpus job over tables without rows, and without labels."""

import os
import shutil

import pytest

import corpus_pipeline
from solarframe.llm import queries
from solarframe.sources.tables import read_table, table_path

TABLES = ("documents", "embeddings", "pages", "benchmark", "labels")


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    for name in TABLES:
        read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), name).limit(0).write.parquet(table_path(path, name))
    return path


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_sequences,
        queries.deduplicated_passages,
        queries.contaminated_documents,
        queries.near_duplicate_embeddings,
        queries.personal_data_report,
        queries.shuffled_shards,
        queries.scored_texts,
        queries.near_duplicate_documents,
        queries.scored_quality,
        queries.deduplicated_lines,
        queries.archived_pages,
        queries.diverging_sources,
        queries.best_matches,
        corpus_pipeline.run,
    ],
)
def test_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_no_labels(spark, empty_dir, tmp_path):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    shutil.copy(table_path(source, "documents"), tmp_path)
    shutil.copytree(table_path(empty_dir, "labels"), table_path(str(tmp_path), "labels"))
    assert {r.score for r in queries.scored_quality(spark, str(tmp_path)).collect()} == {0.5}
