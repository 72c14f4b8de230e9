"""Streams of the lines that data loggers send: alarms for silent loggers, and lines matched with landed files.

Time is told by arrivals: the clock of a stream is the latest arrival seen. The alarms keep a small state for each
sensor and set timers on that clock, less a millisecond, so that rows of that very moment still count. How arrivals
are cut into batches changes nothing, and a stopped job resumes from its checkpoint without losing or repeating rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from solarframe.functions.timestamps import utc_instant
from solarframe.operators.cleaning import with_rejection_reason
from solarframe.streaming.jobs import read_landing_stream, start_stream

LOGGER_SCHEMA = "line_id long, sensor_id long, logged_at timestamp, received_at timestamp, ghi double"
TICK = "1 millisecond"


def read_logger_stream(spark: SparkSession, logger_dir: str) -> DataFrame:
    """Logger lines as they arrive: a file source over ``logger_dir``, oldest files first."""
    return spark.readStream.schema(LOGGER_SCHEMA).parquet(logger_dir)


def instant(micros: int) -> datetime:
    return datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=micros)


def append_to(rows: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    return start_stream(rows.writeStream.format("parquet").option("path", path).outputMode("append"), checkpoint, available_now, None)


def stream_silent_loggers(
    spark: SparkSession, logger_dir: str, out_path: str, checkpoint: str, silent_hours: int = 24, available_now: bool = True
) -> StreamingQuery:
    """One row for each time a sensor's logger falls silent, written while the silence lasts.

    A logger is silent once more than ``silent_hours`` have passed since its last line arrived, by the arrivals of
    all sensors. Its state is two times and whether the alarm was raised. Repeated lines change nothing.
    """
    limit = silent_hours * 3_600_000_000

    def alarm(sensor: int, last: int, logged: int) -> tuple:
        return sensor, instant(last), instant(logged), instant(last + limit)

    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, logged, raised = state.get if state.exists else (None, None, False)
        found = []
        if state.hasTimedOut:
            found.append(alarm(key[0], last, logged))
            state.update((last, logged, True))
        else:
            rows = pd.concat(list(batches)).sort_values(["received", "logged"])
            for received, at in zip(rows["received"].tolist(), rows["logged"].tolist()):
                if last is not None and received - last > limit and not raised:
                    found.append(alarm(key[0], last, logged))
                if last is None or received > last:
                    last, raised = received, False
                logged = at if logged is None else max(logged, at)
            state.update((last, logged, raised))
            if not raised:
                state.setTimeoutTimestamp((last + limit) // 1000 - 1)
        if found:
            yield pd.DataFrame(found, columns=["sensor_id", "last_received_at", "last_logged_at", "alarm_at"])

    lines = read_logger_stream(spark, logger_dir).withWatermark("received_at", TICK)
    alarms = (
        lines.select("sensor_id", "received_at", F.unix_micros("received_at").alias("received"), F.unix_micros("logged_at").alias("logged"))
        .groupBy("sensor_id")
        .applyInPandasWithState(
            watch,
            "sensor_id long, last_received_at timestamp, last_logged_at timestamp, alarm_at timestamp",
            "last long, logged long, raised boolean",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return append_to(alarms, out_path, checkpoint, available_now)


def stream_logger_file_match(
    spark: SparkSession,
    logger_dir: str,
    landing_dir: str,
    sites: DataFrame,
    out_path: str,
    checkpoint: str,
    wait_days: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Match each logger line with the file reading of its sensor and time, whichever arrives first.

    A line is written as confirmed when it has both; the first delivery of the reading counts. It is written as
    unconfirmed when ``wait_days`` have passed since ``logged_at`` on both streams. Lines and files that arrive
    later than that are ignored, so the state of a time lasts no longer. Lines sent twice count once.

    The state is a narrow table beside the checkpoint's own files: the lines and readings that can still match, and
    the latest arrival of each stream. A batch joins it with what arrived and writes the next one, in two folders by
    turns, so a batch that is run again finds the state it started from. Output has a folder for each batch.
    """
    wait = wait_days * 86_400_000_000
    state_schema = "sensor_id long, time long, from_file boolean, line_id long, ghi double, arrived long, done boolean"

    def match(batch: DataFrame, batch_id: int) -> None:
        session, state = batch.sparkSession, f"{checkpoint}/open_rows/turn"
        if batch_id:
            batch = batch.unionByName(session.read.schema(state_schema).parquet(f"{state}={(batch_id - 1) % 2}"))
        batch.persist()
        try:
            latest = batch.groupBy("from_file").agg(F.max("arrived").alias("arrived")).collect()
            # Nothing that still counts can arrive for times before this one.
            over = min(r["arrived"] for r in latest) - wait if len(latest) == 2 else -(1 << 63)
            known = batch.where(F.col("arrived") < F.col("time") + wait)
            files = known.where("from_file").groupBy("sensor_id", "time").agg(
                F.min("arrived").alias("landed"), F.min_by("ghi", "arrived").alias("file_ghi")
            )
            lines = known.where("NOT from_file").groupBy("line_id", "sensor_id", "time").agg(
                F.first("ghi").alias("ghi"), F.min("arrived").alias("arrived"), F.max("done").alias("done")
            )
            matched = lines.join(files, ["sensor_id", "time"], "left")
            settled = F.col("landed").isNotNull() | (F.col("time") < over)
            matched.where(~F.col("done") & settled).select(
                "line_id", "sensor_id", F.timestamp_micros("time").alias("logged_at"), F.col("ghi").alias("logger_ghi"),
                F.col("landed").isNotNull().alias("confirmed"), F.timestamp_micros("landed").alias("file_landed_at"), "file_ghi",
            ).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
            clocks = session.createDataFrame([(r["from_file"], r["arrived"]) for r in latest], "from_file boolean, arrived long")
            (
                matched.withColumns({"done": F.col("done") | settled, "from_file": F.lit(False)}).drop("landed", "file_ghi")
                .unionByName(files.select("sensor_id", "time", F.lit(True).alias("from_file"), F.col("landed").alias("arrived"), F.col("file_ghi").alias("ghi")), allowMissingColumns=True)
                .where(F.col("time") >= over)
                .unionByName(clocks, allowMissingColumns=True)
                .write.mode("overwrite").parquet(f"{state}={batch_id % 2}")
            )
        finally:
            batch.unpersist()

    files = (
        with_rejection_reason(read_landing_stream(spark, landing_dir))
        .join(F.broadcast(sites.select("site_id", "utc_offset_hours")), "site_id", "left")
        .select(
            "sensor_id",
            F.when(F.col("reason").isNull(), F.unix_micros(utc_instant("timestamp", "utc_offset_hours"))).alias("time"),
            F.lit(True).alias("from_file"), F.lit(None).cast("long").alias("line_id"), "ghi",
            F.unix_micros("landed_at").alias("arrived"), F.lit(False).alias("done"),
        )
    )
    lines = read_logger_stream(spark, logger_dir).select(
        "sensor_id", F.unix_micros("logged_at").alias("time"), F.lit(False).alias("from_file"), "line_id", "ghi",
        F.unix_micros("received_at").alias("arrived"), F.lit(False).alias("done"),
    )
    return start_stream(lines.unionByName(files).writeStream.foreachBatch(match), checkpoint, available_now, None)
