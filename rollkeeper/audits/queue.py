"""Audit checks for writes queued by the portal and the support desk."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from rollkeeper.functions.status import KNOWN_STATUSES, TERMINATED, has_key, is_live
from rollkeeper.functions.text import is_filled
from rollkeeper.operators.status import with_stored_status
from rollkeeper.schemas import KEY_COLUMNS


def find_suspicious_writes(writes: DataFrame, current: DataFrame) -> DataFrame:
    """Return queued writes that need review before being applied, with the first failed check in ``problem``.

    Upserts do not validate rows, so a write can create a member that no sponsor has listed, reactivate a
    terminated member, reassign a claimed membership to another account, or overwrite a newer row.
    """
    stored = col("stored")
    account_id = col("cw_user_uuid")
    is_other_account = (
        is_filled("cw_user_uuid")
        & (stored["cw_user_uuid"] != "")
        & (stored["cw_user_uuid"] != account_id)
    )
    problem = (
        when(~has_key(), "null_key")
        .when(isnull("status") | ~col("status").isin(*KNOWN_STATUSES), "unknown_status")
        .when(stored.isNull(), "unknown_member")
        .when(is_live() & (stored["status"] == TERMINATED), "revives_terminated")
        .when(is_other_account, "other_account")
        .when(col("transaction_date") < stored["transaction_date"], "older_than_stored")
    )
    compare_cols = ["cw_user_uuid", "transaction_date"]
    checked_writes = with_stored_status(
        writes.select("write_id", *KEY_COLUMNS, "status", *compare_cols),
        current,
        compare_cols,
    ).select(
        "write_id",
        *KEY_COLUMNS,
        "status",
        stored["status"].alias("stored_status"),
        problem.alias("problem")
    )
    return checked_writes.filter(isnotnull("problem")).distinct()
