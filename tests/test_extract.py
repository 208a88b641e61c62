"""Tests for the downstream extract of changes between two snapshots of the current table."""

from rollkeeper.jobs.extract import eligibility_changes
from tests.support import status_row, make_status_df


def get_actions_by_id(spark, *snapshots):
    before_df, after_df = (
        make_status_df(spark, *(status_row(*member) for member in snapshot.items()))
        for snapshot in snapshots
    )
    return dict(
        eligibility_changes(before_df, after_df)
        .select("platform_id", "action")
        .collect()
    )


def test_extract_contains_only_net_eligibility_changes(spark):
    before = {"same": "claimed", "claims": "unclaimed", "leaves": "claimed"}
    before |= {"returns": "terminated", "never eligible": "pending"}
    after = before | {
        "leaves": None,
        "joins": "unclaimed",
        "never eligible": "terminated",
    }
    after |= {"claims": "claimed", "returns": "unclaimed"}
    expected = {
        "claims": "update",
        "leaves": "end",
        "returns": "reinstate",
        "joins": "add",
    }
    assert get_actions_by_id(spark, before, after) == expected
    assert get_actions_by_id(spark, after, after) == {}


def test_deleted_member_emits_end_action_with_last_member_id(spark):
    empty_df = make_status_df(spark)
    member_df = make_status_df(spark, status_row("removed", "claimed", member_id="m1"))
    assert eligibility_changes(empty_df, member_df).first().action == "add"
    [change] = eligibility_changes(member_df, empty_df).collect()
    assert (change.action, change.new_status, change.member_id) == ("end", None, "m1")
