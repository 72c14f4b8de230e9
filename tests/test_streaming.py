"""Streaming jobs on a small made-up landing folder fed file by file."""

import datetime as dt
import os
import tempfile

from solarframe.schema import bronze_schema
from solarframe.streaming import  stream_logger_file_match


def _row(hour, minute, ghi, landed, sensor=10, site=1, day=1):
    # Made-up reading of one sensor on 2018-06-<day>; only time, ghi and landing time vary.
    return (site, sensor, f"landing/s{sensor}/readings_2018-06.csv", landed, 2018, 6, day, hour, minute,
            20.0, 1.0, 1.0, 1.0, 5.0, 50.0, 100.0, ghi, 40.0, 30.0, 0.2, 1000.0, 2.0, None)


def _land(spark, folder, rows):
    spark.createDataFrame(rows, bronze_schema()).coalesce(1).write.mode("append").parquet(folder)


def test_logger_line_meets_a_file_that_lands_after_a_restart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sent, landing, out, ckpt = (os.path.join(root, n) for n in ("sent", "landing", "out", "ckpt"))
    sites = spark.createDataFrame([(1, 0)], "site_id long, utc_offset_hours int")
    # Made-up lines: the first has a file reading, the second has none.
    noon, one = dt.datetime(2018, 6, 1, 12), dt.datetime(2018, 6, 1, 13)
    lines = [(1, 10, noon, noon, 99.0), (2, 10, one, one, float("nan"))]
    spark.createDataFrame(lines, "line_id long, sensor_id long, logged_at timestamp, received_at timestamp, ghi double").write.parquet(sent)
    _land(spark, landing, [_row(11, 0, 90.0, dt.datetime(2018, 6, 2))])
    stream_logger_file_match(spark, sent, landing, sites, out, ckpt).awaitTermination()
    _land(spark, landing, [_row(12, 0, 100.0, dt.datetime(2018, 7, 1))])
    stream_logger_file_match(spark, sent, landing, sites, out, ckpt).awaitTermination()
    found = spark.read.parquet(out).select("line_id", "confirmed", "file_landed_at", "file_ghi").collect()
    assert [tuple(r) for r in found] == [(1, True, dt.datetime(2018, 7, 1), 100.0)]
    assert not os.path.exists(os.path.join(ckpt, "state"))  # no group of rows held as state
