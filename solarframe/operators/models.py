"""Fitted models: ordinary least squares and k-means weather regimes.

Least squares needs only the means and the centred cross-products of the columns, which one aggregate
pass computes whatever the row count; the driver then solves a system the size of the feature list.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solarframe.functions.stats import finite
from solarframe.operators.profiles import daytime
from solarframe.schema import HUMIDITY_FEATURES


def complete_rows(df: DataFrame, cols) -> DataFrame:
    """Rows where every one of ``cols`` is present and not NaN."""
    cond = None
    for c in cols:
        term = finite(c).isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond)


def _solve(n: int, means: np.ndarray, cov: np.ndarray, sxy: np.ndarray, ybar: float):
    """Coefficients [intercept, slopes...] from centred moments; the least-norm vector if not unique."""
    p = len(means)
    if n > 0 and p > 0 and np.linalg.matrix_rank(cov) == p:
        slopes = np.linalg.solve(cov, sxy)
        return np.concatenate([[ybar - means @ slopes], slopes])
    # Rebuild the uncentred normal equations with the intercept column and take the pseudo-inverse,
    # which yields the least-norm solution over the whole coefficient vector.
    gram = np.empty((p + 1, p + 1))
    gram[0, 0] = n
    gram[0, 1:] = gram[1:, 0] = n * means
    gram[1:, 1:] = cov + n * np.outer(means, means)
    rhs = np.concatenate([[n * ybar], sxy + n * means * ybar])
    return np.linalg.pinv(gram) @ rhs


def least_squares(spark: SparkSession, df: DataFrame, target: str, features) -> DataFrame:
    """Unweighted, unregularised least squares of ``target`` on an intercept and ``features``.

    Rows need every column present and not NaN. Pass one computes count and means; pass two the centred
    cross-products (numerically safer than raw sums), from which the coefficients and ``r_squared``
    follow. Output: one row per term with ``coefficient``, ``rows_used`` and ``r_squared``.
    """
    features = list(features)
    cols = [target, *features]
    rows = complete_rows(df, cols).select(*cols)
    first = rows.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in cols]).first()
    n = int(first["n"])
    mean = {c: (first[c] or 0.0) for c in cols}
    centred = {c: F.col(c) - F.lit(mean[c]) for c in cols}
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    second = rows.agg(*[F.sum(centred[a] * centred[b]).alias(f"{a}__{b}") for a, b in pairs]).first()
    s = {(a, b): (second[f"{a}__{b}"] or 0.0) for a, b in pairs}

    def moment(a, b):
        return s.get((a, b), s.get((b, a)))

    p = len(features)
    cov = np.array([[moment(a, b) for b in features] for a in features]).reshape(p, p)
    sxy = np.array([moment(a, target) for a in features])
    coef = _solve(n, np.array([mean[c] for c in features]), cov, sxy, mean[target])
    syy = moment(target, target)
    if n > 0:
        # The fitted slopes solve the centred normal equations (or are their least-norm solution), so
        # the residual sum of squares is Syy - b . Sxy; no further pass over the rows is needed.
        ssr = max(syy - float(np.dot(coef[1:], sxy)), 0.0)
        r2 = None if syy == 0 else 1.0 - ssr / syy
    else:
        coef = np.full(p + 1, np.nan)
        r2 = None
    schema = T.StructType([
        T.StructField("term", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("rows_used", T.LongType()),
        T.StructField("r_squared", T.DoubleType()),
    ])
    terms = ["intercept", *features]
    data = [
        (t, None if np.isnan(c) else float(c), n, None if r2 is None else float(r2))
        for t, c in zip(terms, coef)
    ]
    return spark.createDataFrame(data, schema)


def humidity_linear_model(spark: SparkSession, prepared: DataFrame) -> DataFrame:
    """Relative humidity as a linear function of the eight measures it is correlated with."""
    return least_squares(spark, prepared, "relative_humidity", HUMIDITY_FEATURES)


GHI_MODEL_FEATURES = ["clearsky_ghi", "solar_zenith_angle", "relative_humidity", "temperature"]


def ghi_linear_model(spark: SparkSession, prepared: DataFrame) -> DataFrame:
    """Daytime ghi from clear-sky ghi, zenith angle, humidity and temperature."""
    return least_squares(spark, daytime(prepared), "ghi", GHI_MODEL_FEATURES)


REGIME_FEATURES = ["ghi", "temperature", "relative_humidity", "wind_speed"]
#: Readings that one task of the clustering keeps in memory, on average, at most.
CLUSTERED_TOGETHER = 2_000_000


def spread(rows: DataFrame, count: int, most: int) -> DataFrame:
    """``rows``, dealt into more partitions if those they have hold more than ``most`` of the ``count`` rows on average."""
    return rows.repartition(count // most + 1) if count > most * rows.rdd.getNumPartitions() else rows


def kmeans_weather_regimes(prepared: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 300) -> DataFrame:
    """Cluster daylight readings into ``k`` weather regimes from irradiance, temperature, humidity and
    wind.

    Features are standardised so no unit dominates, then Spark ML's k-means (k-means|| start) runs
    distributed. It reads its input, kept in memory, in every pass, so a task gets a bounded number of
    readings, however many a file holds. Each regime is reported with its size and the mean of every feature in original units
    over the readings assigned to it, ordered by mean ghi. Without usable readings there are no regimes.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    rows = complete_rows(daytime(prepared, nan_is_day=False), REGIME_FEATURES).select(*REGIME_FEATURES)
    count = rows.count()
    if not count:
        centres = [F.col(c).alias(f"centre_{c}") for c in REGIME_FEATURES]
        return rows.select(F.lit(0).alias("regime"), F.lit(0).cast("long").alias("readings"), *centres)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=REGIME_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed, maxIter=max_iter),
    ])
    model = pipeline.fit(spread(rows, count, CLUSTERED_TOGETHER))
    if model.stages[-1].summary.numIter >= max_iter:
        logging.getLogger(__name__).warning("k-means stopped after %d passes without converging", max_iter)
    assigned = model.transform(rows)
    summary = assigned.groupBy("_cluster").agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.avg(c).alias(f"centre_{c}") for c in REGIME_FEATURES],
    )
    from pyspark.sql import Window

    order = Window.orderBy(F.col("centre_ghi"), F.col("_cluster"))
    return summary.withColumn("regime", (F.row_number().over(order) - 1).cast("int")).select(
        "regime", "readings", *[f"centre_{c}" for c in REGIME_FEATURES]
    )
