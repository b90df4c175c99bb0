"""Test that jobs that sample, profile, iterate or aggregate handle empty input tables."""

from functools import partial

from subferry.jobs import JOBS
from subferry.session import run_concurrently

EXPECTED_ROW_COUNTS = {
    "migrate_subscribers": 0,
    "migrate_wide": 0,
    "migrate_resume": 0,
    "migrate_bills": 0,
    "migration_rollback": 0,
    "login_access_repair": 0,
    "migration_summary": 3,
    "seeded_plan_load": 1,
    "provision_web_users": 0,
    "initial_password_hashes": 0,
    "contact_audit": 0,
    "contact_quality_rollup": 1,
    "client_column_profile": 26,
    "value_shape_profile": 0,
    "migration_waves": 0,
    "account_history": 0,
    "monthly_billing_by_plan": 0,
    "similar_subscriber_pairs": 0,
    "linked_account_groups": 0,
    "duplicate_match_model": 0,
    "connection_type_imputation": 0,
    "disconnection_risk": 0,
}


def test_jobs_handle_empty_tables(spark, empty_source):
    def count_output_rows(job: str) -> tuple[str, int]:
        return job, len(JOBS[job](spark, empty_source).collect())

    assert (
        dict(
            run_concurrently(
                spark, *(partial(count_output_rows, job) for job in EXPECTED_ROW_COUNTS)
            )
        )
        == EXPECTED_ROW_COUNTS
    )
