"""Silver as it stood, against an upsert of what had landed by then."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from solarframe.operators.site_series import latest_file_rows
from solarframe.plans import history, jobs
from solarframe.schema import PREPARED_COLUMNS
from solarframe.sources.storage import scratch_path


def rows(frame):
    return sorted(map(str, frame.select(*PREPARED_COLUMNS).distinct().collect()))


def test_any_moment_can_be_read(spark, odd):
    raw = jobs.raw_readings(spark, odd)
    cutoffs = jobs._landing_cutoffs(raw)
    root = scratch_path(spark, "test_history")
    found = history.silver_history(raw, root, cutoffs)
    landed = [r[0] for r in raw.select("landed_at").distinct().orderBy("landed_at").collect()]
    for moment in (landed[0] - dt.timedelta(days=1), landed[0], landed[len(landed) // 2], landed[-1]):
        assert rows(history.silver_at(found, moment)) == rows(latest_file_rows(raw.where(F.col("landed_at") <= F.lit(moment))))


def test_invalid_delivery_ends_the_rows_before_it(spark, odd):
    raw = jobs.raw_readings(spark, odd)
    old = raw.where(F.col("ghi") > 0).limit(1)
    again = old.withColumns({"landed_at": F.col("landed_at") + F.expr("INTERVAL 1 DAY"), "ghi": F.lit(-1.0)})
    found = history.silver_history(old.unionByName(again), scratch_path(spark, "test_history")).collect()
    assert [r.valid_to - r.valid_from for r in found] == [dt.timedelta(days=1)]
