"""Every job that has reference SQL returns the same rows as that SQL, on normal and odd data."""

import pytest

from solarframe.plans import jobs
from solarframe.plans import sql as ref_sql
from tests.compare import assert_same_rows, reference, spark_rows

ORDERED = {"monthly_daytime_profile", "monthly_ghi_ranking", "humidity_band_summary", "humidity_correlation_ranking", "humidity_research_case", "ghi_research_case"}


@pytest.mark.parametrize("name", ref_sql.names())
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    job = getattr(jobs, name)
    actual = spark_rows(job(spark, data_dir))
    expected = reference(data_dir, name)
    assert_same_rows(actual, expected, ordered=name in ORDERED, rel=1e-6)
