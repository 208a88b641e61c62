"""Strict parsers for sponsor CSV and JSON Lines files. A malformed line never becomes a record.

Both parsers take a DataFrame with a ``line_text`` column, preserve its other columns, and add ``is_valid``
and the six record fields. The fields are null for invalid lines; ``line_text`` is null for valid ones.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from rollkeeper.schemas import RECORD_SCHEMA, STRING, layout

RECORD_FIELDS = tuple(RECORD_SCHEMA.names)
CSV_HEADER = ",".join(RECORD_FIELDS)

# RFC 4180. The quantifiers are possessive, so a field of any length is matched without backtracking.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_CSV_LINE = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{{len(RECORD_FIELDS) - 1}}}\z"

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the text files in ``folder``, returning ``file_name`` and ``line_text`` for each line."""
    lines = spark.read.schema(layout(line_text=STRING)).text(
        folder, recursiveFileLookup=True
    )
    return lines.select("_metadata.file_name", "line_text")


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse each line independently as six RFC 4180 fields, skipping headers and empty lines.

    Whitespace is preserved, backslashes are literal, and empty fields (quoted or not) become null. Spark's
    CSV reader accepts unclosed or stray quotes, so lines with quotes are validated against the grammar.
    """
    text = col("line_text")
    matched = when(
        text.rlike(_CSV_LINE),
        regexp_extract_all(concat(text, lit(",")), lit(f"({_CSV_FIELD}),")),
    )
    raw_fields = when(text.contains('"'), matched).otherwise(split(text, ","))
    split_df = lines.filter(~text.isin("", CSV_HEADER)).withColumn(
        "_record", raw_fields
    )
    split_df = split_df.withColumn(
        "_record", when(size("_record") == len(RECORD_FIELDS), col("_record"))
    )

    def get_field(name: str) -> Column:
        raw = col("_record")[RECORD_FIELDS.index(name)]
        unquoted = replace(substr(raw, lit(2), length(raw) - 2), lit('""'), lit('"'))
        return (
            when(raw.isin("", '""'), None)
            .when(raw.startswith('"'), unquoted)
            .otherwise(raw)
        )

    return _extract_typed_fields(split_df, get_field)


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line as one JSON object. Booleans and numbers are read as strings.

    ``from_json`` ignores trailing content after the first value. To detect it, each line is wrapped in an array
    with a sentinel derived from its hash. The line is one complete object only if the sentinel comes second.
    """
    text = col("line_text")
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"platform_id":"'), sentinel, lit('"}]'))
    json_schema = ArrayType(layout(**dict.fromkeys(RECORD_FIELDS, STRING)))
    parsed_df = lines.filter(text != "").withColumn(
        "_items", from_json(wrapped, json_schema, _STRICT_JSON_OPTIONS)
    )
    is_single_object = get("_items", 1)["platform_id"] == sentinel
    records_df = parsed_df.withColumn(
        "_record", when(is_single_object, get("_items", 0))
    ).drop("_items")
    return _extract_typed_fields(records_df, lambda name: col("_record")[name])


def _extract_typed_fields(
    lines: DataFrame, get_field: Callable[[str], Column]
) -> DataFrame:
    """Replace ``_record`` (null for malformed lines) with ``is_valid`` and the typed fields."""
    raw_ts = get_field("transaction_date")
    parsed_df = lines.withColumn(
        "_time",
        when(raw_ts.rlike(_TIMESTAMP_PATTERN), raw_ts.try_cast("timestamp_ntz")),
    )
    is_valid = col("_record").isNotNull() & (raw_ts.isNull() | col("_time").isNotNull())
    fields = {name: get_field(name) for name in RECORD_FIELDS} | {
        "transaction_date": col("_time")
    }
    validated_df = parsed_df.withColumn("is_valid", is_valid)
    typed_df = validated_df.withColumns(
        {name: when(col("is_valid"), field) for name, field in fields.items()}
    )
    return typed_df.withColumn(
        "line_text", when(~col("is_valid"), col("line_text"))
    ).drop("_record", "_time")


LINE_PARSERS = {"csv": parse_csv_lines, "json": parse_json_lines}
