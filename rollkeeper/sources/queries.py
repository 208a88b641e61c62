"""Load and copy the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession

from rollkeeper.plans.scratch import new_scratch_path
from rollkeeper.sources.tables import BY_SPONSOR, Table, copy_and_verify

# History from 2023 onward, excluding member portal changes other than terminations.
RECENT_CHANGES = "transaction_date >= TIMESTAMP_NTZ '2023-01-01' AND (status = 'terminated' OR created_by != 'member_portal')"


def _current_table(data_dir: str) -> Table:
    return Table(f"{data_dir}/status_current.parquet", format="parquet")


def load_sponsor_status(
    spark: SparkSession, data_dir: str, sponsor_id: str | None = "o'brel-02"
) -> DataFrame:
    """Load one sponsor's rows from the current table, or all rows if ``sponsor_id`` is None."""
    return _current_table(data_dir).read(spark, sponsor_id)


def load_table_where(
    spark: SparkSession,
    data_dir: str,
    table: Table | None = None,
    condition: Column | str | None = RECENT_CHANGES,
) -> DataFrame:
    """Load ``table`` (the history table by default) filtered by ``condition``, or unfiltered if that is None."""
    return (table or Table(f"{data_dir}/status_history.parquet", schema=None)).read(
        spark, where=condition
    )


def status_table_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the current table to scratch space, partitioned by sponsor, then verify and return the copy."""
    target = Table(new_scratch_path(spark, "status-by-sponsor"), division=BY_SPONSOR)
    return copy_and_verify(_current_table(data_dir).read(spark), target)
