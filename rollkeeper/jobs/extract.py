"""Incremental extract of eligibility changes for carriers and other downstream systems."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, struct, when

from rollkeeper.functions.status import LIVE_STATUSES, TERMINATED
from rollkeeper.schemas import ATTRIBUTE_COLUMNS, KEY_COLUMNS


def eligibility_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two snapshots of the current table and return the downstream ``action`` for each changed member.

    The action is add, reinstate, end or update. Changes reverted between the snapshots are omitted, as are
    members who are eligible in neither snapshot.
    """
    member = struct("status", *ATTRIBUTE_COLUMNS)
    joined = before.select(*KEY_COLUMNS, member.alias("old")).join(
        after.select(*KEY_COLUMNS, member.alias("new")), list(KEY_COLUMNS), "full"
    )
    old, new = col("old"), col("new")

    def is_eligible(state: Column) -> Column:
        return state["status"].isin(*LIVE_STATUSES)

    action = (
        when(is_eligible(old) & is_eligible(new), when(old != new, "update"))
        .when(is_eligible(old), "end")
        .when(
            is_eligible(new),
            when(old["status"] == TERMINATED, "reinstate").otherwise("add"),
        )
    )
    return joined.select(
        *KEY_COLUMNS,
        action.alias("action"),
        old["status"].alias("old_status"),
        new["status"].alias("new_status"),
        *(coalesce(new, old)[name].alias(name) for name in ATTRIBUTE_COLUMNS),
    ).filter(isnotnull("action"))
