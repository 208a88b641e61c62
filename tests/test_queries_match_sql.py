"""Compare each catalog query with its reference SQL definition."""

import pytest

from rollkeeper.catalog import all_queries, sql_definitions
from tests.support import assert_matches_sql

QUERIES = all_queries()
SQL_DEFINITIONS = sql_definitions()

# These results can't be expressed in SQL; the estimate, model and person tests cover them.
QUERIES_WITHOUT_SQL = {
    "approx_changed_members",
    "approx_claim_delay",
    "change_audit_sample",
    "claim_propensity_model",
    "delivery_anomaly_model",
    "person_clusters",
    "termination_risk_model",
}

# These queries run an eager sampling, counting or listing step, so each handles empty input differently.
QUERIES_WITH_EAGER_STEPS = [
    "all_sponsors_status_job",
    "approx_heavy_keys",
    "archive_history",
    "backlog_replay_history",
    "change_preview",
    "eligibility_extract",
    "feed_status_as_of",
    "late_terminations",
    "mass_termination_guard",
    "mended_feed_records",
    "redact_expired_members",
    "rollback_to_time",
    "sorted_status_listing",
    "status_job_concurrent_writers",
    "status_job_from_csv",
    "status_job_in_place",
    "status_job_restart",
    "status_job_undo",
    "status_rollup",
    "status_table_copy",
    "stream_claims_after_termination",
    "stream_feed_routing",
    "stream_upsert_latest",
    "terminate_omitted_members",
    "upsert_current",
]


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_matches_sql_on_sample_data(spark, data_root, name):
    data_dir = f"{data_root}/sf0.001"
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, SQL_DEFINITIONS[name])


@pytest.mark.usefixtures("small_keys_are_hot")
@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_matches_sql_on_edge_cases_with_hot_key(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, SQL_DEFINITIONS[name])


@pytest.mark.parametrize("name", QUERIES_WITH_EAGER_STEPS)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_dir), empty_dir, SQL_DEFINITIONS[name]
    )


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_empty_tables_return_at_most_a_total_row(spark, empty_dir, name):
    rows = QUERIES[name](spark, empty_dir).collect()
    assert len(rows) == (1 if name.startswith("approx") else 0)
