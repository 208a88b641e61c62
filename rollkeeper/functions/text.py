"""Predicates and hashes over exact string values."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, sha2, struct, to_json, unhex

from rollkeeper.functions.times import TIMESTAMP_FORMAT_OPTIONS


def is_filled(name: str) -> Column:
    """Return whether a column is neither null nor empty; never null."""
    return col(name).isNotNull() & (col(name) != "")


def fingerprint(column_names: Iterable[str]) -> Column:
    """Return the 32-byte SHA-256 hash of the given columns' full values.

    The values are serialized as one JSON object, so null differs from an empty string and no value can be
    mistaken for a column delimiter.
    """
    return unhex(sha2(to_json(struct(*column_names), TIMESTAMP_FORMAT_OPTIONS), 256))
