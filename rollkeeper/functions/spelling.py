"""Normalization of the flags and ids that the status rules match literally. No Unicode case folding is applied."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, lit, ltrim, translate, trim, when

from rollkeeper.functions.status import terminates

# Values that sponsors use for a true or false termination flag, ignoring case and padding.
AFFIRMATIVE_WORDS = ("true", "t", "yes", "y", "1")
NEGATIVE_WORDS = ("false", "f", "no", "n", "0")


def _trim_and_lower(col_name: str) -> Column:
    """Trim spaces and lowercase A-Z. ``translate`` is slow, so it runs only on the few values that need it."""
    trimmed = trim(col_name)
    lowercased = translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    return when(trimmed.rlike("[A-Z]"), lowercased).otherwise(trimmed)


def means_terminated() -> Column:
    """Return whether the normalized flag indicates termination, even if the status rules miss it. Never null."""
    return isnotnull("is_terminated") & _trim_and_lower("is_terminated").isin(
        *AFFIRMATIVE_WORDS
    )


def means_active() -> Column:
    """Return whether the normalized flag explicitly marks the member as active. Never null."""
    return isnotnull("is_terminated") & _trim_and_lower("is_terminated").isin(
        *NEGATIVE_WORDS
    )


def is_missed_termination() -> Column:
    """Return whether the flag indicates termination in a spelling the status rules do not recognize. Never null."""
    return means_terminated() & ~terminates()


def loose_platform_id() -> Column:
    """Return the platform id trimmed, lowercased and stripped of leading zeros."""
    return ltrim(_trim_and_lower("platform_id"), lit("0"))


def normalized_key() -> dict[str, Column]:
    """Return the two normalized join key columns used to match mistyped keys to stored keys.

    Case and leading zeros are ignored only in the platform id, because '01' and '1' are different sponsors.
    """
    return {
        "loose_platform_id": loose_platform_id(),
        "loose_sponsor_id": trim("sponsor_id"),
    }
