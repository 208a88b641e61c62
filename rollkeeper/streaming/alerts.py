"""Alerts on members who claim an account shortly after their sponsor reported them terminated.

A stream-stream join would produce the Cartesian product of claims and notices for a placeholder ID.
Instead, both streams are appended to one events table, and each batch reruns an as-of join for the members
it contains. The events and alerts tables are partitioned by week, and a batch reads only the weeks in which its
events can match. Alerts are upserted by claim, so a late-arriving notice closer to the claim corrects the alert.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from rollkeeper.functions.status import CLAIMED, has_key, terminates
from rollkeeper.plans.as_of import as_of_join
from rollkeeper.plans.joins import salted_lookup_join
from rollkeeper.schemas import KEY_COLUMNS, LONG, STRING, TIMESTAMP, layout
from rollkeeper.sources.store import Run, Store
from rollkeeper.sources.tables import Table, by_week
from rollkeeper.streaming.sinks import start_idempotent_runs

EVENTS = "events"
ALERTS = "alerts"

# An event with a write_id is a claim; one without is a termination notice.
EVENT_SCHEMA = layout(
    write_id=LONG, platform_id=STRING, sponsor_id=STRING, transaction_date=TIMESTAMP
)
ALERT_SCHEMA = layout(
    write_id=LONG,
    platform_id=STRING,
    sponsor_id=STRING,
    claimed_at=TIMESTAMP,
    notice_at=TIMESTAMP,
)

_WEEKLY_PARTITION = by_week("transaction_date")


def alert_store(spark: SparkSession, folder: str) -> Store:
    """Return the store for ``alerts`` and all ``events`` received so far, matched or not."""
    tables = {
        EVENTS: Table(
            f"{folder}/{EVENTS}", schema=EVENT_SCHEMA, division=_WEEKLY_PARTITION
        ),
        ALERTS: Table(
            f"{folder}/{ALERTS}",
            schema=ALERT_SCHEMA,
            key=("write_id",),
            division=by_week("claimed_at"),
        ),
    }
    return Store(spark, f"{folder}/journal", tables)


def start_claim_alerts(
    writes: DataFrame,
    records: DataFrame,
    store: Store,
    within: timedelta = timedelta(30),
    **trigger: object,
) -> StreamingQuery:
    """Upsert an alert into an ``alert_store`` for each claim dated at most ``within`` after a termination notice."""
    claims = writes.filter(col("status") == CLAIMED).select(*EVENT_SCHEMA.names)
    notices = records.filter(terminates()).select(
        lit(None), *KEY_COLUMNS, "transaction_date"
    )
    events = claims.union(notices).filter(has_key() & isnotnull("transaction_date"))
    window_weeks = math.ceil(within / timedelta(weeks=1))

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        if not run.add(EVENTS, batch_df.distinct()):
            return
        new_events = run.receipt.written_rows(EVENTS)
        stored_events = run.read_near(
            EVENTS, _weeks_around(new_events, -window_weeks, window_weeks)
        )
        # Exclude earlier claims: their notices may be in unread partitions, and this batch can't change their alerts.
        affected_weeks = [
            week
            for (week,) in _weeks_around(new_events, 0, window_weeks)
            .select(_WEEKLY_PARTITION.value())
            .collect()
        ]
        candidate_events = stored_events.filter(
            isnull("write_id") | _WEEKLY_PARTITION.value().isin(affected_weeks)
        )
        affected_events = salted_lookup_join(
            candidate_events,
            new_events.select(*KEY_COLUMNS).distinct(),
            KEY_COLUMNS,
            "left_semi",
        ).union(new_events)
        run.add(
            ALERTS,
            _find_alerts(affected_events, stored_events.union(new_events), within),
        )

    return start_idempotent_runs(events, store, "claim-alerts", process_batch, trigger)


def _weeks_around(events: DataFrame, start_offset: int, end_offset: int) -> DataFrame:
    """Return the Monday of each week from ``start_offset`` to ``end_offset`` weeks after any event's week."""
    week_starts = events.select(
        _WEEKLY_PARTITION.value().cast("date").alias("monday")
    ).distinct()
    dates = sequence(
        date_add("monday", 7 * start_offset),
        date_add("monday", 7 * end_offset),
        expr("INTERVAL 7 DAYS"),
    )
    return week_starts.select(explode(dates).alias("transaction_date")).distinct()


def _find_alerts(
    events: DataFrame, all_events: DataFrame, within: timedelta
) -> DataFrame:
    claims = events.filter(isnotnull("write_id"))
    notices = events.filter(isnull("write_id")).drop("write_id")
    joined_df = as_of_join(
        claims, notices, KEY_COLUMNS, "transaction_date", like=all_events
    )
    claimed_at = col("transaction_date")
    notice_at = col("latest.transaction_date")
    alerts_df = joined_df.filter(claimed_at <= notice_at + lit(within))
    return alerts_df.select(
        "write_id",
        *KEY_COLUMNS,
        claimed_at.alias("claimed_at"),
        notice_at.alias("notice_at"),
    ).distinct()
