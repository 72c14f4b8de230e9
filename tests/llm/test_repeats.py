"""The filter of repeated hashes, and sizes that follow from the data. All texts are made up."""

import numpy as np
import pytest

from solarframe.llm.repeats import filter_size, holds, repeat_filter
from solarframe.llm.sharding import buckets_for


def numbers_in(text):
    return np.unique(np.array([int(x) * 0x9E3779B97F4A7C15 % 2**64 for x in text.split()], np.uint64))


@pytest.fixture
def texts(spark):
    return spark.createDataFrame([(f"{i} {i + 5000} {i // 2 + 10000} {i}",) for i in range(2000)], "text string")


def test_filter_holds_what_rows_share(spark, texts):
    jobs = []
    for partitions in (3, 40):
        group = f"filter over {partitions} partitions"
        spark.sparkContext.setJobGroup(group, group)
        bitmap = repeat_filter(texts.repartition(partitions), numbers_in, 1 << 21)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
        assert holds(bitmap, numbers_in(" ".join(map(str, range(10000, 11000))))).all()
        assert holds(bitmap, numbers_in(" ".join(map(str, range(7000))))).mean() < 0.05
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1]


def test_filters_grow_with_the_texts(texts):
    small, large = filter_size(texts, 1, 1 << 30), filter_size(texts.union(texts).union(texts).union(texts), 1, 1 << 30)
    assert large == 4 * small and filter_size(texts, 1, 1 << 17) == 1 << 17
    assert filter_size(texts.limit(0), 1, 1 << 30) == 1 << 16


def test_buckets_follow_from_whole_rows(spark):
    wide = spark.createDataFrame([(i, None, "x" * 1000, [1.5] * 20) for i in range(500)], "doc_id long, text string, note string, v array<double>")
    assert 10 <= buckets_for(wide, 50_000) <= 20
    assert buckets_for(wide.limit(0), 50_000) == 1
