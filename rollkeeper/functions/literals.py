"""Helpers for literals that are too large for ``F.lit``, which makes one JVM call per element."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def number_array(values: Iterable[float], element_type: str) -> Column:
    """Build a numeric array expression that the optimizer constant-folds into a single literal."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
