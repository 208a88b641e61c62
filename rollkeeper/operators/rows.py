"""Project changed records onto the 12-column schema shared by the current and history tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from rollkeeper.functions.ordering import attributes_asc_nulls_last, status_rank
from rollkeeper.functions.times import timestamp_literal, truncate_to_seconds
from rollkeeper.plans.groups import first_per_key
from rollkeeper.schemas import (
    ACCOUNT_COLUMNS,
    AUDIT_COLUMNS,
    KEY_COLUMNS,
    STATUS_COLUMNS,
    STATUS_SCHEMA,
)

# Value of created_by in rows written by the status job.
JOB_AUTHOR = "process_engine"


@dataclass(frozen=True)
class Stamp:
    """A run's event id and timestamp. Both are columns, so one DataFrame can hold rows from multiple runs."""

    event_id: Column
    run_time: Column

    @classmethod
    def of(cls, event_id: str, run_time: datetime | None = None) -> "Stamp":
        """Create the stamp for a single run. ``run_time`` defaults to the current UTC time."""
        return cls(
            lit(event_id), timestamp_literal(run_time or datetime.now(timezone.utc))
        )

    def authorship(self) -> dict[str, Column]:
        """Return the three audit columns that record who wrote a row and when."""
        transaction_date = truncate_to_seconds(self.run_time)
        return {
            "created_by": lit(JOB_AUTHOR),
            "event_id": self.event_id,
            "transaction_date": transaction_date,
        }

    def audit_values(self) -> dict[str, Column]:
        """Return all seven audit columns for a row written by the status job. An empty string means no account."""
        return self.authorship() | dict.fromkeys(
            (*ACCOUNT_COLUMNS, "solr_query"), lit("")
        )


def current_rows(changed_records: DataFrame, stamp: Stamp) -> DataFrame:
    """Project changed records onto the current table's schema, using the run's audit values."""
    return changed_records.withColumns(stamp.audit_values()).select(*STATUS_COLUMNS)


def history_rows(
    changed_records: DataFrame, stamp: Stamp, keep: Sequence[str] = ()
) -> DataFrame:
    """Project changed records onto the history table's schema, preserving their audit values, including nulls.

    Only audit columns missing from the feed's schema default to the run's values. ``keep`` lists
    additional columns to pass through.
    """
    existing_cols = changed_records.columns
    defaults = {
        name: value
        for name, value in stamp.audit_values().items()
        if name not in existing_cols
    }
    return changed_records.withColumns(defaults).select(
        *(col(field.name).cast(field.dataType) for field in STATUS_SCHEMA), *keep
    )


def select_one_change_per_member(
    changed_records: DataFrame, *run_order: Column
) -> DataFrame:
    """Deduplicate changed records by member, keeping the highest-precedence status and lowest member id and group.

    Every change is paired with every record, so one row meets both criteria. Relying on a database's
    last-write-wins upsert would be nondeterministic. ``run_order`` selects the run when there are several.
    """
    return first_per_key(
        changed_records.drop(*AUDIT_COLUMNS),
        KEY_COLUMNS,
        [*run_order, status_rank(), *attributes_asc_nulls_last()],
    )
