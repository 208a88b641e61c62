"""Helpers for building small synthetic test corpora."""

import random

import duckdb
import pyarrow as pa
import pytest

from tests.support import row_multiset

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names the operators use internally, plus one that needs quoting.
CLASHING_NAMES = "row size count rate copies digest keep_id kept fingerprint words spans content _salt a.b".split()


def make_documents(spark, *rows):
    """Create a DataFrame from (doc_id, text, lang, source) tuples. Trailing fields may be omitted."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def numbered(spark, texts):
    """Create a documents DataFrame using each text's list index as its ``doc_id``."""
    return make_documents(spark, *enumerate(texts))


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'theirs' AS `{name}`" for name in CLASHING_NAMES))


def random_words(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def random_text(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    return " ".join(random_words(seed, num_words, alphabet))


def approx_row(row, tolerance):
    """Return a tuple that compares the row's floating-point values with the given relative tolerance."""
    return tuple(
        pytest.approx(value, rel=tolerance) if isinstance(value, float) else value
        for value in row
    )


def assert_matches_duckdb(actual_df, data_dir, query):
    """Assert that the columns and sorted rows match the result of running ``query`` in DuckDB on ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(query)
        assert actual_df.columns == expected.columns
        assert sorted(row_multiset(actual_df).elements()) == [
            approx_row(row, 1e-9) for row in sorted(expected.fetchall())
        ]
