"""Silver with its past: every delivery stays readable, with the time for which its rows were in force.

Rows are only ever added, with the delivery log of the incremental append. A delivery ends the rows of the one
before it through that log: when a row was replaced is looked up, not written into it, so adding a delivery
rewrites nothing, and deliveries may be added in any order and any number of runs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solarframe.operators.cleaning import prepare_readings
from solarframe.plans.silver import DELIVERY_KEY, append_new_deliveries, committed_deliveries, read_incremental_silver


def read_history(spark: SparkSession, root: str, schema) -> DataFrame:
    """Every silver row of every delivery with ``valid_from`` and ``valid_to``, null while it is in force.

    ``schema`` is that of the stored rows. A later delivery without any valid row also ends the rows before it.
    """
    following = F.lead("landed_at").over(Window.partitionBy("source_file").orderBy("landed_at"))
    deliveries = committed_deliveries(spark, root).select(*DELIVERY_KEY).distinct()
    replaced = deliveries.withColumn("valid_to", following).where("valid_to IS NOT NULL")
    rows = read_incremental_silver(spark, root, schema)
    return rows.join(replaced, DELIVERY_KEY, "left").select(*rows.columns, F.col("landed_at").alias("valid_from"), "valid_to")


def silver_at(history: DataFrame, moment: datetime) -> DataFrame:
    """Silver as it stood at ``moment``: the rows of each file's latest delivery by then."""
    at = F.lit(moment)
    in_force = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(in_force).drop("valid_from", "valid_to")


def silver_history(raw: DataFrame, root: str, cutoffs=()) -> DataFrame:
    """Add the deliveries of ``raw`` to the history under ``root``, those landed up to each cutoff in turn and then
    the rest, and return it. Deliveries that it already has are left out."""
    for cutoff in [*cutoffs, None]:
        append_new_deliveries(raw, root, cutoff)
    stored = prepare_readings(raw).withColumn("batch", F.lit(0).cast("long")).schema
    return read_history(raw.sparkSession, root, stored)
