"""Check file scans and shuffle counts in physical plans."""

import re

import pytest

from rollkeeper.catalog import all_queries
from tests.support import session_settings

# Maximum number of shuffles per query when no input is small enough to broadcast.
EXPECTED_SHUFFLES = {
    "load_sponsor_status": 0,
    "load_table_where": 0,
    "upsert_current": 0,
    "changed_status": 1,
    "status_intervals": 1,
    "feed_status_as_of": 1,
    "status_flapping": 1,
    "duplicate_memberships": 1,
    "sponsor_moves": 1,
    "continuous_enrollment": 1,
    "eligible_member_days": 2,
    "payer_order": 2,
    "one_row_per_key": 2,
    "derive_status": 2,
    "monthly_transitions": 2,
    "claim_cohorts": 2,
    "reconcile_current_history": 2,
    "history_rows": 3,
    "status_job_run_counts": 3,
}


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query_name):
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
        with session_settings(spark, settings):
            all_queries()[query_name](spark, f"{data_root}/sf0.001").explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(("name", "most"), EXPECTED_SHUFFLES.items())
def test_plan_limits_shuffles_and_avoids_unscalable_operators(plan_of, name, most):
    plan = plan_of(name)
    assert len(re.findall(r"\bExchange ", plan)) <= most
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|BroadcastExchange|Python", plan
    )


def test_sponsor_filter_is_pushed_down(plan_of):
    assert "EqualTo(sponsor_id,o'brel-02)" in plan_of("load_sponsor_status")


def test_changed_status_prunes_columns_and_avoids_sorting(plan_of):
    plan = plan_of("changed_status")
    assert sorted(re.findall("ReadSchema: struct<(.*)>", plan)) == [
        "platform_id:string,sponsor_id:string,is_terminated:string",
        "platform_id:string,sponsor_id:string,status:string",
    ]
    assert "Sort" not in plan


def test_one_row_per_key_uses_single_scan_and_no_joins(plan_of):
    plan = plan_of("one_row_per_key")
    assert plan.count("FileScan") == 1 and "Join" not in plan
