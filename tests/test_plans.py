"""Plans: filters and columns reach the scan, studies scan once, plain jobs run nothing in Python."""

import re

from solarframe.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_prunes_columns_and_pushes_filters(spark, tiny):
    plan = _plan(jobs.monthly_daytime_profile(spark, tiny))
    assert "PushedFilters: [IsNotNull(ghi)" in plan or "GreaterThan(ghi,0.0)" in plan
    assert "relative_humidity" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_correlation_studies_scan_once(spark, tiny):
    for name in ["ghi_correlations", "humidity_correlation_ranking", "readings_correlation_matrix"]:
        plan = _plan(getattr(jobs, name)(spark, tiny))
        assert plan.count("FileScan parquet") == 1, name


def test_no_python_evaluation_in_core_jobs(spark, tiny):
    for name in ["prepare_readings", "monthly_daytime_profile", "humidity_band_summary", "dedup_readings",
                 "rolling_three_hour_ghi", "reading_gaps", "logger_file_comparison", "daily_site_summary"]:
        plan = _plan(getattr(jobs, name)(spark, tiny))
        assert not re.search("Python|InPandas|InArrow", plan), name


def test_top_days_limit_per_site_before_shuffle(spark, tiny):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs.top_sunniest_days(spark, tiny))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


def test_deduplication_moves_each_row_once(spark, tiny):
    plan = _plan(jobs.dedup_readings(spark, tiny))
    assert "struct(" not in plan  # a packed copy of the row beside its columns


def test_logger_comparison_groups_dealt_rows(spark, tiny):
    plan = _plan(jobs.logger_file_comparison(spark, tiny))
    for part in plan.split("Exchange"):  # steps between shuffles
        assert "FileScan" not in part or "Aggregate" not in part.split("FileScan")[0]
