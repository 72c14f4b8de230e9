"""Sigma clipping: robust group means that discard outliers pass by pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarframe.operators.profiles import daytime
from solarframe.sources.storage import checkpoint_root


def sigma_clipped_means(values: DataFrame, keys, value: str, sigmas: float = 3.0) -> DataFrame:
    """Per group of ``keys``: repeatedly drop values farther than ``sigmas`` population standard
    deviations from the mean of the values still kept, until a pass drops nothing.

    The values are first reduced to (group, value, multiplicity), which is exact and usually far
    smaller than the rows. The small per-group state holds the mean and deviation of every pass so far
    (the cuts), the kept count and the pass count, and is checkpointed each round so lineage stays
    short. Each round applies
    all cuts, then one aggregate gives the kept count and mean and a second the deviation about that
    mean. A kept count equal to the previous round's means the previous pass dropped nothing, which
    ends the group. A group holding most rows costs no more than others: its values are spread over
    all tasks. The loop ends when every group has ended, which it must, as each pass drops at least one
    value; the driver sees only whether any group goes on.
    """
    keys = list(keys)
    checkpoint_root(values.sparkSession)
    hist = (
        values.groupBy(*keys, F.col(value).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .checkpoint()
    )
    state = (
        hist.groupBy(*keys)
        .agg(F.sum("_n").alias("total"))
        .withColumns({
            "_cuts": F.array().cast("array<struct<mean:double,sd:double>>"),
            "_kept": F.lit(None).cast("long"),
            "clipped_mean": F.lit(None).cast("double"),
            "passes": F.lit(0),
            "done": F.lit(False),
        })
        .checkpoint()
    )

    def kept_by(cuts):
        return F.forall(cuts, lambda c: F.abs(F.col("_v") - c["mean"]) <= sigmas * c["sd"])

    while True:
        active = state.where(~F.col("done")).select(*keys, "_cuts")
        kept = hist.join(active, keys).where(kept_by("_cuts"))
        moments = kept.groupBy(*keys).agg(
            F.sum("_n").alias("_k"),
            (F.sum(F.col("_v") * F.col("_n")) / F.sum("_n")).alias("_mean"),
        )
        spread = (
            kept.join(moments, keys)
            .groupBy(*keys, "_k", "_mean")
            .agg(F.sqrt(F.sum(F.col("_n") * (F.col("_v") - F.col("_mean")) ** 2) / F.col("_k")).alias("_sd"))
        )
        joined = state.join(spread, keys, "left")
        ended = F.col("done") | F.col("_k").isNull() | F.coalesce(F.col("_kept") == F.col("_k"), F.lit(False))
        cut = F.struct(F.col("_mean").alias("mean"), F.col("_sd").alias("sd"))
        state = joined.select(
            *keys, "total",
            F.when(ended, F.col("_cuts")).otherwise(F.array_append("_cuts", cut)).alias("_cuts"),
            F.when(ended, F.col("_kept")).otherwise(F.col("_k")).alias("_kept"),
            F.when(F.col("done") | F.col("_k").isNull(), F.col("clipped_mean")).otherwise(F.col("_mean")).alias("clipped_mean"),
            F.when(ended, F.col("passes")).otherwise(F.col("passes") + 1).alias("passes"),
            ended.alias("done"),
        ).checkpoint()
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
    return state.select(
        *keys,
        "clipped_mean",
        F.coalesce("_kept", F.lit(0)).cast("long").alias("kept"),
        (F.col("total") - F.coalesce("_kept", F.lit(0))).cast("long").alias("dropped"),
        F.col("passes").cast("int").alias("passes"),
    )


def sigma_clipped_monthly_ghi(prepared: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Per site and calendar month: the sigma-clipped mean of daylight ghi, values kept and dropped,
    and the passes needed."""
    values = daytime(prepared, nan_is_day=False).select("site_id", "month", "ghi")
    return sigma_clipped_means(values, ["site_id", "month"], "ghi", sigmas)
