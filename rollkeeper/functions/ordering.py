"""Sort orders for breaking ties between rows. All of them rely on Spark's bytewise string comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    isnull,
    struct,
    when,
)

from rollkeeper.functions.status import CLAIMED, TERMINATED, UNCLAIMED
from rollkeeper.schemas import ATTRIBUTE_COLUMNS


def status_rank() -> Column:
    """Return 0 for terminated, 1 for claimed, 2 for unclaimed and 3 for any other status, including null."""
    status = col("status")
    return (
        when(status == TERMINATED, 0)
        .when(status == CLAIMED, 1)
        .when(status == UNCLAIMED, 2)
        .otherwise(3)
    )


def status_precedence() -> Column:
    """Return a ``(rank, status)`` struct that sorts terminated, claimed, unclaimed, others bytewise, then null."""
    return struct(
        when(isnull("status"), 4).otherwise(status_rank()).alias("rank"), "status"
    )


def latest_first() -> list[Column]:
    """Return sort expressions for transaction date descending, nulls last, with ties broken by status precedence."""
    return [
        desc_nulls_last("transaction_date"),
        status_rank(),
        asc_nulls_last("status"),
    ]


def attributes_asc_nulls_last() -> list[Column]:
    """Return sort expressions for member id, then group, both ascending with nulls last."""
    return [asc_nulls_last(name) for name in ATTRIBUTE_COLUMNS]


def attribute_sort_fields() -> list[Column]:
    """Return struct fields, including member id and group, that sort in ``attributes_asc_nulls_last`` order."""
    return [
        field
        for name in ATTRIBUTE_COLUMNS
        for field in (isnull(name).alias(f"no_{name}"), col(name))
    ]


def min_attributes() -> Column:
    """Aggregate to a struct with the member id and group of the first row in ``attributes_asc_nulls_last`` order."""
    return F.min(struct(*attribute_sort_fields()))
