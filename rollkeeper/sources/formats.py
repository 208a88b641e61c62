"""Spark file formats and the options each needs to round-trip values unchanged."""

from rollkeeper.functions.times import TIMESTAMP_FORMAT_OPTIONS
from rollkeeper.schemas import ACCOUNT_COLUMNS

# These columns have high cardinality, so Parquet would build a dictionary only to fall back to plain encoding.
# Disabling dictionary encoding cuts write time by about 20%.
_ID_COLUMNS = (
    "platform_id",
    "member_id",
    *ACCOUNT_COLUMNS,
    "write_id",
    "line_id",
    "fingerprint",
)

# No reader uses these columns for data skipping, so their min/max statistics are disabled.
_NO_STATISTICS_COLUMNS = (
    *ACCOUNT_COLUMNS,
    "created_by",
    "solr_query",
    "remarks",
    "line_text",
    "fingerprint",
)

PARQUET_OPTIONS = {
    **{f"parquet.enable.dictionary#{name}": "false" for name in _ID_COLUMNS},
    **{
        f"parquet.column.statistics.enabled#{name}": "false"
        for name in _NO_STATISTICS_COLUMNS
    },
}

FILE_FORMATS = {
    "parquet": PARQUET_OPTIONS,
    "orc": {},
    "avro": {},
    "json": TIMESTAMP_FORMAT_OPTIONS,
    "xml": {
        **TIMESTAMP_FORMAT_OPTIONS,
        "rowTag": "row",
        "ignoreSurroundingSpaces": "false",
    },
    "csv": {
        **TIMESTAMP_FORMAT_OPTIONS,
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

SELF_DESCRIBING_FORMATS = ("parquet", "orc", "avro")
