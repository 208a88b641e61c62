"""The eligibility rules as column expressions.

=================  ==========  ==========  ==========  ==========  =============
flag / stored      no row      claimed     unclaimed   terminated  other or null
=================  ==========  ==========  ==========  ==========  =============
'true' or 'TRUE'   terminated  terminated  terminated  terminated  terminated
any other text     unclaimed   claimed     unclaimed   terminated  null
null               null        null        null        null        null
=================  ==========  ==========  ==========  ==========  =============

A feed therefore never reinstates a terminated member and never creates a claim.

``stored`` is a struct with the ``status`` of the member's row in the current table. It is null if
there is no such row, which is not the same as a row whose status is null.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    count_if,
    lit,
    struct,
    when,
)

TERMINATED = "terminated"
CLAIMED = "claimed"
UNCLAIMED = "unclaimed"

# In order of precedence, for resolving conflicting rows.
KNOWN_STATUSES = (TERMINATED, CLAIMED, UNCLAIMED)
LIVE_STATUSES = (CLAIMED, UNCLAIMED)

# Only these exact flag values terminate a membership; 'True' and ' true' don't.
TERMINATING_FLAGS = ("true", "TRUE")

# A record's flag is one of TERMINATING_FLAGS, any other text, or null, respectively.
FLAG_KINDS = ("terminating", "active", "unflagged")


def _is_one_of(value: Column, choices: tuple[str, ...]) -> Column:
    return value.isNotNull() & value.isin(*choices)


def has_key() -> Column:
    """Return whether both member key columns are non-null. An empty string is a valid id."""
    return col("platform_id").isNotNull() & col("sponsor_id").isNotNull()


def terminates() -> Column:
    """Return whether a feed record terminates the membership; never null."""
    return _is_one_of(col("is_terminated"), TERMINATING_FLAGS)


def is_live() -> Column:
    """Return whether a row's ``status`` is eligible (claimed or unclaimed); never null."""
    return _is_one_of(col("status"), LIVE_STATUSES)


def continued_status(stored: Column) -> Column:
    """Return the status of a member whom the feed lists as active."""
    return when(stored.isNull(), UNCLAIMED).when(
        stored["status"].isin(*KNOWN_STATUSES), stored["status"]
    )


def derived_status(stored: Column) -> Column:
    """Derive the new status of a feed record."""
    return when(terminates(), TERMINATED).when(
        col("is_terminated").isNotNull(), continued_status(stored)
    )


def is_change(status: Column, stored: Column) -> Column:
    """Return whether ``status`` differs from the stored one. With no stored row, even null is a change."""
    return stored.isNull() | ~status.eqNullSafe(stored["status"])


def count_flags(among: Column | bool = True) -> Column:
    """Aggregate a member's records into ``terminating``, ``active`` and ``unflagged`` counts.

    The rules distinguish only these three kinds, so the counts determine all of the member's statuses.
    ``among`` filters the records to count when a group also contains other rows.
    """
    has_flag = col("is_terminated").isNotNull()
    kind_conditions = zip(
        FLAG_KINDS, (terminates(), has_flag & ~terminates(), ~has_flag), strict=True
    )
    return struct(
        *(count_if(is_kind & among).alias(kind) for kind, is_kind in kind_conditions)
    )


def sum_flag_counts(flag_counts: Column) -> Column:
    """Aggregate ``count_flags`` structs by summing each field."""
    return struct(*(F.sum(flag_counts[kind]).alias(kind) for kind in FLAG_KINDS))


def flag_bit() -> Column:
    """Encode a record's flag kind as one bit. ``bit_or`` over a member's records gives a bitmask of the kinds present."""
    return when(terminates(), 1).when(col("is_terminated").isNotNull(), 2).otherwise(4)


def merge_flag_bits(bitmasks: Sequence[Column]) -> Column:
    """Return the bitwise OR of flag bitmasks, ignoring nulls. Expression depth doesn't grow with the input count."""
    kind_bits = (1 << position for position in range(len(FLAG_KINDS)))
    return sum(
        array_max(array(lit(0), *(mask.bitwiseAND(bit) for mask in bitmasks)))
        for bit in kind_bits
    )


def flags_from_bits(bitmask: Column) -> Column:
    """Decode a bitmask into a ``count_flags``-style struct whose fields are positive for exactly the kinds present."""
    return struct(
        *(
            bitmask.bitwiseAND(1 << position).alias(kind)
            for position, kind in enumerate(FLAG_KINDS)
        )
    )


def statuses_by_flag(stored: Column) -> dict[str, Column]:
    """Map each flag kind to the new status it produces."""
    statuses = (lit(TERMINATED), continued_status(stored), lit(None).cast("string"))
    return dict(zip(FLAG_KINDS, statuses, strict=True))


def _possible_changes(
    flag_counts: Column, stored: Column
) -> list[tuple[Column, Column]]:
    """Return a (status, change condition) pair for each of the three possible changes, in order of precedence.

    An active record preserves a known status, so it is a change only for a new member (unclaimed) or for one
    with an unknown status (null).
    """
    is_active = flag_counts["active"] > 0
    candidates = [
        (lit(TERMINATED), flag_counts["terminating"] > 0),
        (lit(UNCLAIMED), is_active & stored.isNull()),
        (
            lit(None).cast("string"),
            (flag_counts["unflagged"] > 0)
            | (is_active & continued_status(stored).isNull()),
        ),
    ]
    return [
        (status, is_present & is_change(status, stored))
        for status, is_present in candidates
    ]


def member_changes(flag_counts: Column, stored: Column) -> Column:
    """Return a member's distinct status changes from ``count_flags``, in the order terminated, unclaimed, null."""
    changes = _possible_changes(flag_counts, stored)
    return concat(
        *(
            when(condition, array(status)).otherwise(array())
            for status, condition in changes
        )
    )


def status_after_run(flag_counts: Column, stored: Column) -> Column:
    """Return the ``stored`` struct after a run has applied the member's highest-precedence change, if any."""
    for status, condition in reversed(_possible_changes(flag_counts, stored)):
        stored = when(condition, struct(status.alias("status"))).otherwise(stored)
    return stored
