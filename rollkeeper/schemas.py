"""Table schemas and column names shared across the library."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

# Composite key for a member: one person under one sponsor. Both columns are compared as exact strings.
KEY_COLUMNS = ("platform_id", "sponsor_id")

# Sponsor-provided attributes: the sponsor's own member id and the member's group.
ATTRIBUTE_COLUMNS = ("member_id", "sub_client")

# The user account that has claimed the membership; empty if unclaimed.
ACCOUNT_COLUMNS = ("cw_user_id", "cw_user_identity_id", "cw_user_uuid")

AUDIT_COLUMNS = (
    "created_by",
    *ACCOUNT_COLUMNS,
    "event_id",
    "solr_query",
    "transaction_date",
)
REQUIRED_FEED_COLUMNS = (*KEY_COLUMNS, "is_terminated", *ATTRIBUTE_COLUMNS)


def layout(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``schemas``, followed by ``columns``."""
    fields = [field for schema in schemas for field in schema.fields]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The current and history tables share these twelve columns.
STATUS_SCHEMA = layout(
    platform_id=STRING,
    sponsor_id=STRING,
    created_by=STRING,
    cw_user_id=STRING,
    cw_user_identity_id=STRING,
    cw_user_uuid=STRING,
    event_id=STRING,
    member_id=STRING,
    solr_query=STRING,
    status=STRING,
    sub_client=STRING,
    transaction_date=TIMESTAMP,
)
STATUS_COLUMNS = tuple(STATUS_SCHEMA.names)

# A raw record from a sponsor's CSV or JSON file.
RECORD_SCHEMA = layout(
    platform_id=STRING,
    sponsor_id=STRING,
    is_terminated=STRING,
    member_id=STRING,
    sub_client=STRING,
    transaction_date=TIMESTAMP,
)

# A record produced by the loader, with audit columns and the sponsor that delivered it.
FEED_SCHEMA = layout(
    platform_id=STRING,
    sponsor_id=STRING,
    is_terminated=STRING,
    member_id=STRING,
    sub_client=STRING,
    created_by=STRING,
    cw_user_id=STRING,
    cw_user_identity_id=STRING,
    cw_user_uuid=STRING,
    event_id=STRING,
    solr_query=STRING,
    transaction_date=TIMESTAMP,
    relationship=STRING,
    plan_code=STRING,
    birth_date=DATE,
    remarks=STRING,
    delivered_by=STRING,
)
BACKLOG_SCHEMA = layout(FEED_SCHEMA, batch_date=DATE)

# A status row queued by the portal or the support desk; write_id increases in queue order.
WRITE_SCHEMA = layout(layout(write_id=LONG), STATUS_SCHEMA)

RUN_ARGUMENTS_SCHEMA = layout(sponsor_id=STRING, event_id=STRING, started_at=TIMESTAMP)
LINE_SCHEMA = layout(line_id=LONG, file_name=STRING, line_text=STRING)
