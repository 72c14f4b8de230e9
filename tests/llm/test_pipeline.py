"""Every stage of the pipeline against a plain version over the stage's own input."""

import os

import corpus_pipeline
from solarframe.llm.stage import stored
from solarframe.sources.tables import read_table
from tests.llm import brute


def test_each_stage_takes_effect(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    items = [tuple(r) for r in read_table(spark, data_dir, "benchmark").select("item_id", "text").collect()]
    docs = read_table(spark, data_dir, "documents")
    texts, columns = [{r.doc_id: r.text for r in docs.collect()}], docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
        assert docs.columns == columns
        texts.append({r.doc_id: r.text for r in docs.collect()})
    given, good, cleaned, single, clean = texts

    labels = {r.doc_id: r.quality for r in read_table(spark, data_dir, "labels").collect()}
    right = [(i in good) == (labels[i] == 1) for i in given if labels.get(i) is not None]
    assert sum(right) >= 0.95 * len(right) > 0
    assert {i: brute.sha(t) for i, t in cleaned.items()} == {r[0]: r[3] for r in brute.deduplicated_lines(list(good.items()))}
    components = brute.near_duplicate_documents(list(cleaned.items()), width=5, percent=80)
    assert single == {i: cleaned[i] for i, _, component in components if i == component}
    assert clean == {r[0]: single[r[0]] for r in brute.contaminated_documents(list(single.items()), items) if not r[-1]}

    name, pack = corpus_pipeline.STAGES[-1]
    packed = stored(pack(spark, docs, data_dir), name)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == clean.keys()
