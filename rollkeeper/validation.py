"""Input validation that fails fast with a clear message, before any data is read or written."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def require_arguments(**arguments: str | None) -> None:
    """Raise ValueError if an ID is missing or not a string. Numeric IDs lose leading zeros: '001' becomes 1."""
    if missing := [
        name for name, value in arguments.items() if not isinstance(value, str)
    ]:
        raise ValueError(f"These arguments are required, as text: {', '.join(missing)}")


def require_columns(
    df: DataFrame, required_columns: Sequence[str], input_name: str
) -> None:
    """Raise ValueError listing any required columns missing from ``df``."""
    actual_columns = df.columns
    if missing := [name for name in required_columns if name not in actual_columns]:
        raise ValueError(
            f"Required columns are missing from the {input_name}: {', '.join(missing)}"
        )
