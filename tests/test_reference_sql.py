"""Each job with reference SQL returns the same rows as that SQL at sf0.01."""

from __future__ import annotations

import pytest

from carelake.plans import jobs, release_run, streams
from carelake.plans.reference_sql import INPATIENT_STAY_COUNTS, REFERENCE_SQL
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, name, folder_name):
    folder = f"{data_dir}/{folder_name}"
    job = getattr(jobs, name, None) or getattr(release_run, name, None) or getattr(streams, name)
    df = job(spark, folder)
    assert_same_rows(df, folder, REFERENCE_SQL[name])


def test_inpatient_counts_match_reference_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    cols = ["dcn", "service_line_nbr", "recipient_id", "adjudicated_dt"]
    df = (
        jobs.inpatient_service_count(spark, folder)
        .join(jobs.inpatient_procedure_count(spark, folder), cols)
        .join(jobs.inpatient_days(spark, folder), cols)
        .join(jobs.inpatient_emergency(spark, folder), cols)
    )
    assert_same_rows(
        df, folder, INPATIENT_STAY_COUNTS,
        cols + ["service_count", "procedure_count", "visit_inpatient_days", "has_ed"],
    )
