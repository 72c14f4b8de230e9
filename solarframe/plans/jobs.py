"""Jobs over a folder of tables, each a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` holds one Parquet data set per table: ``readings`` (landed raw readings: landing columns
plus the 19 raw fields), ``sites``, ``sensors``, ``logger_readings`` and ``job_runs``. Jobs that store tables write them under
the session's shared checkpoint folder (see ``sources.storage``), each run in a new folder, so the
returned DataFrame stays readable after the call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solarframe.operators import (
    calibration,
    cleaning,
    climate,
    correlation,
    landing,
    loggers,
    models,
    profiles,
    quality,
    robust,
    runlog,
    sensors as sensor_ops,
    series,
    similar_days as similarity,
    site_series,
    sketches,
    sun,
    supply,
)
from solarframe.plans import comparisons, history, research, silver
from solarframe.schema import DATE_PARTS, PREPARED_COLUMNS, bronze_schema
from solarframe.sources.reports import read_report, write_report
from solarframe.sources.storage import scratch_path
from solarframe.sources.tables import read_table


# --- inputs -----------------------------------------------------------------------------------------

def raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed readings read with the declared raw types, bound by name."""
    return read_table(spark, data_dir, "readings", schema=bronze_schema())


def prepared_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.prepare_readings(raw_readings(spark, data_dir))


def _sensors(spark, data_dir):
    return read_table(spark, data_dir, "sensors")


def _sites(spark, data_dir):
    return read_table(spark, data_dir, "sites")


def _job_runs(spark, data_dir):
    return read_table(spark, data_dir, "job_runs")


def _logger_readings(spark, data_dir):
    return read_table(spark, data_dir, "logger_readings")


def _landing_cutoffs(raw: DataFrame, waves: int = 4):
    """Instants splitting the landing period into ``waves`` equal spans."""
    lo, hi = raw.agg(F.min("landed_at"), F.max("landed_at")).first()
    if lo is None:
        return []
    step = (hi - lo) / waves
    return [lo + step * i for i in range(1, waves)]


# --- cleaning ----------------------------------------------------------------------------------------

def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_headers(raw_readings(spark, data_dir))


def assemble_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.with_timestamp(raw_readings(spark, data_dir)).select(
        "site_id", "sensor_id", "source_file", *DATE_PARTS, "timestamp"
    )


def valid_timestamp_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.valid_timestamp_filter(raw_readings(spark, data_dir)).select(
        "site_id", "sensor_id", "source_file", *DATE_PARTS, "timestamp"
    )


def valid_irradiance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.valid_irradiance_filter(raw_readings(spark, data_dir)).select(
        "site_id", "sensor_id", "source_file", "landed_at", "dhi", "dni", "ghi"
    )


def prepare_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_readings(spark, data_dir)


def prepared_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_readings(spark, data_dir).agg(F.count(F.lit(1)).alias("rows_processed"))


def daytime_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.daytime(prepared_readings(spark, data_dir))


def humidity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.humidity_bands(prepared_readings(spark, data_dir))


def preview_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.preview_readings(prepared_readings(spark, data_dir))


def site_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.site_data_quality(raw_readings(spark, data_dir))


def quarantine_invalid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.quarantine_invalid_readings(raw_readings(spark, data_dir), scratch_path(spark, "quarantine"))


# --- profiles ----------------------------------------------------------------------------------------

def monthly_daytime_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.monthly_daytime_profile(prepared_readings(spark, data_dir))


def monthly_ghi_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.monthly_ghi_ranking(prepared_readings(spark, data_dir))


def humidity_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.humidity_band_summary(prepared_readings(spark, data_dir))


def site_monthly_daytime_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.site_monthly_daytime_profile(prepared_readings(spark, data_dir))


def site_year_month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.site_year_month_profile(prepared_readings(spark, data_dir))


def site_humidity_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.site_humidity_band_summary(prepared_readings(spark, data_dir))


def clearness_index_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.clearness_index_monthly(prepared_readings(spark, data_dir))


def diffuse_fraction_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.diffuse_fraction_monthly(prepared_readings(spark, data_dir))


def clearsky_ratio_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.clearsky_ratio_by_hour(prepared_readings(spark, data_dir))


def clearsky_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.clearsky_exceedance(prepared_readings(spark, data_dir))


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.monthly_anomalies(prepared_readings(spark, data_dir))


def monthly_ghi_rank_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.monthly_ghi_rank_per_site(prepared_readings(spark, data_dir))


def sunniest_month_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.sunniest_month_per_site(prepared_readings(spark, data_dir))


def hourly_diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.hourly_diurnal_profile(prepared_readings(spark, data_dir))


def daily_site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.daily_site_summary(prepared_readings(spark, data_dir))


def top_sunniest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.top_sunniest_days(prepared_readings(spark, data_dir))


def sigma_clipped_monthly_ghi(spark: SparkSession, data_dir: str) -> DataFrame:
    return robust.sigma_clipped_monthly_ghi(prepared_readings(spark, data_dir))


# --- correlations and models -------------------------------------------------------------------------

def ghi_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.ghi_correlations(prepared_readings(spark, data_dir))


def humidity_correlations_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.humidity_correlations_wide(prepared_readings(spark, data_dir))


def humidity_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.humidity_correlation_ranking(prepared_readings(spark, data_dir))


def site_ghi_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.site_ghi_correlations(prepared_readings(spark, data_dir))


def readings_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.correlation_matrix(prepared_readings(spark, data_dir))


def humidity_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.humidity_linear_model(spark, prepared_readings(spark, data_dir))


def ghi_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.ghi_linear_model(spark, prepared_readings(spark, data_dir))


def kmeans_weather_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.kmeans_weather_regimes(prepared_readings(spark, data_dir))


def approx_ghi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_ghi_quantiles(prepared_readings(spark, data_dir))


def approx_distinct_timestamps_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_timestamps_per_site(prepared_readings(spark, data_dir))


def trailing_ghi_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and month with readings: percentiles of daylight ghi over the 90 days up to the month's end.
    Readings are read once, into stored daily sketches; the overlapping periods are made of those."""
    path = scratch_path(spark, "daily_ghi_sketches")
    sketches.daily_ghi_sketches(prepared_readings(spark, data_dir)).write.parquet(path)
    daily = spark.read.schema("site_id long, date date, readings long, ghi_sketch binary").parquet(path)
    month_end = F.last_day("date")
    periods = daily.select(F.date_sub(month_end, 89).alias("first_day"), month_end.alias("last_day")).distinct()
    return sketches.ghi_percentiles_over(daily, periods)


# --- run log -----------------------------------------------------------------------------------------

def run_log_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.run_log_metrics(_job_runs(spark, data_dir))


def run_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.run_log_summary(_job_runs(spark, data_dir))


# --- series, sensors and landing ---------------------------------------------------------------------

def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.dedup_readings(prepared_readings(spark, data_dir))


def duplicate_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.duplicate_readings_report(prepared_readings(spark, data_dir))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.reading_gaps(prepared_readings(spark, data_dir), _sensors(spark, data_dir))


def _latest(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """One row per sensor and time from its latest delivery, keeping only ``cols``: deduplicating the
    narrow projection moves a fraction of the bytes of whole rows, and the values kept still come
    from a single row."""
    narrow = prepared_readings(spark, data_dir).select("sensor_id", "timestamp", "landed_at", *cols)
    return series.dedup_latest(narrow)


def rolling_three_hour_ghi(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.rolling_mean(_latest(spark, data_dir, "ghi"), "ghi", 3)


def gap_fill_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.gap_fill_interpolation(
        _latest(spark, data_dir, "ghi"), _sensors(spark, data_dir), prepared=prepared_readings(spark, data_dir)
    )


def daily_irradiation(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_irradiation(_latest(spark, data_dir, "site_id", "ghi"), _sensors(spark, data_dir))


def sensor_monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.sensor_monthly_completeness(prepared_readings(spark, data_dir), _sensors(spark, data_dir))


def sensor_uptime_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.sensor_uptime_streaks(prepared_readings(spark, data_dir), _sensors(spark, data_dir))


def sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.sensor_coverage(prepared_readings(spark, data_dir), _sensors(spark, data_dir))


def sensor_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_ops.sensor_model_summary(prepared_readings(spark, data_dir), _sensors(spark, data_dir))


def readings_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_ops.readings_utc(prepared_readings(spark, data_dir), _sites(spark, data_dir))


def file_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.file_arrival_report(raw_readings(spark, data_dir))


def landing_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.landing_volume_daily(raw_readings(spark, data_dir))


# --- silver and reports ------------------------------------------------------------------------------

def parquet_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.parquet_round_trip(prepared_readings(spark, data_dir), scratch_path(spark, "parquet_round_trip"))


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    run = silver.bronze_to_silver(raw_readings(spark, data_dir), scratch_path(spark, "silver"))
    return silver.read_silver(spark, run.path)


def silver_layout_by_site_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.write_silver_by_site_year(prepared_readings(spark, data_dir), scratch_path(spark, "silver_by_site_year"))


def incremental_silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_readings(spark, data_dir)
    root = scratch_path(spark, "incremental_silver")
    return silver.incremental_silver_append(raw, root, _landing_cutoffs(raw)).select(*PREPARED_COLUMNS)


def redelivered_file_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_readings(spark, data_dir)
    root = scratch_path(spark, "upsert_silver")
    return silver.redelivered_file_replace(raw, f"{root}/silver", f"{root}/staging", _landing_cutoffs(raw))


def silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history as deliveries arrive, in four runs."""
    raw = raw_readings(spark, data_dir)
    return history.silver_history(raw, scratch_path(spark, "silver_history"), _landing_cutoffs(raw)).select(
        *PREPARED_COLUMNS, "valid_from", "valid_to"
    )


PROFILE_REPORT_SCHEMA = T.StructType([
    T.StructField("month", T.IntegerType()),
    T.StructField("avg_ghi", T.DoubleType()),
    T.StructField("avg_dni", T.DoubleType()),
    T.StructField("avg_dhi", T.DoubleType()),
    T.StructField("avg_temperature", T.DoubleType()),
])


def csv_report_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = scratch_path(spark, "report") + "/monthly_daytime_profile"
    write_report(monthly_daytime_profile(spark, data_dir), path)
    return read_report(spark, path, PROFILE_REPORT_SCHEMA)


def cached_working_set(spark: SparkSession, data_dir: str) -> DataFrame:
    ws, _, _ = comparisons.cached_working_set(prepared_readings(spark, data_dir))
    return ws


def compare_layers(spark: SparkSession, data_dir: str) -> comparisons.Comparison:
    """Time bronze against silver and save the routes' metrics as a CSV report."""
    raw = raw_readings(spark, data_dir)
    run = silver.bronze_to_silver(raw, scratch_path(spark, "layer_silver"))
    compared = comparisons.layer_comparison(raw, run.path, input_path=data_dir)
    write_report(compared.route_metrics(), scratch_path(spark, "layer_metrics"))
    return compared


def layer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_layers(spark, data_dir).table


def ghi_research_case(spark: SparkSession, data_dir: str) -> DataFrame:
    return research.ghi_research_case(prepared_readings(spark, data_dir), scratch_path(spark, "reports"))


def humidity_research_case(spark: SparkSession, data_dir: str) -> DataFrame:
    path = scratch_path(spark, "reports") + "/relative_humidity_correlations"
    return research.humidity_research_case(prepared_readings(spark, data_dir), path)


# --- delivery and instrument quality -----------------------------------------------------------------

def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.redelivery_changes(prepared_readings(spark, data_dir))


def sensor_drift_against_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sensor_drift_against_site(prepared_readings(spark, data_dir))


def late_file_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_file_impact(prepared_readings(spark, data_dir))


def site_cadence_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_ops.site_cadence_mismatch(
        prepared_readings(spark, data_dir), _logger_readings(spark, data_dir), _sensors(spark, data_dir)
    )


def irradiance_quality_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every prepared reading with its test outcomes, then summarise them."""
    path = scratch_path(spark, "tested_readings")
    sun.with_quality_tests(prepared_readings(spark, data_dir)).write.parquet(path)
    return sun.irradiance_quality_control(spark.read.parquet(path))


def logger_clock_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    return sun.logger_clock_offset(_logger_readings(spark, data_dir), _sensors(spark, data_dir), _sites(spark, data_dir))


def logger_file_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return loggers.logger_file_comparison(_logger_readings(spark, data_dir), readings_utc(spark, data_dir))


def sensor_calibration_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibration.sensor_calibration_periods(site_series.latest_file_rows(raw_readings(spark, data_dir)))


# --- hourly series -----------------------------------------------------------------------------------

def gold_hourly_site_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the hourly series of each site and read it back."""
    path = scratch_path(spark, "hourly_site_series")
    rows = site_series.latest_file_rows(raw_readings(spark, data_dir))
    site_series.hourly_site_series(rows).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def typical_irradiance_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_series.typical_irradiance_year(gold_hourly_site_series(spark, data_dir))


def day_ahead_ghi_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest year and save the errors of forecast and persistence as a CSV report."""
    forecast = site_series.day_ahead_ghi_forecast(gold_hourly_site_series(spark, data_dir))
    write_report(site_series.forecast_errors(forecast), scratch_path(spark, "forecast_errors"))
    return forecast


def best_panel_tilt(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = site_series.latest_file_rows(raw_readings(spark, data_dir))
    return sun.best_panel_tilt(rows, _sites(spark, data_dir))


def continuous_site_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each site's completed hourly series and read it back."""
    path = scratch_path(spark, "continuous_site_series")
    sites = _sites(spark, data_dir)
    supply.continuous_site_series(gold_hourly_site_series(spark, data_dir), sites).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dark_spell_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply.dark_spell_storage(continuous_site_series(spark, data_dir))


def plant_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply.plant_yield(
        typical_irradiance_year(spark, data_dir), best_panel_tilt(spark, data_dir), _sites(spark, data_dir)
    ).select("site_id", "month", "tilt_deg", "hours", "yield_kwh")


def similar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.similar_days(gold_hourly_site_series(spark, data_dir))


def shared_weather_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.shared_weather_patterns(gold_hourly_site_series(spark, data_dir))


def site_trend_season_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.site_trend_season_rest(gold_hourly_site_series(spark, data_dir))
