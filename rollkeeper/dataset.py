"""Readers for a data folder, which holds each input table of the built-in queries as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollkeeper import schemas
from rollkeeper.operators.feed import conform_feed
from rollkeeper.sources.tables import Table


@dataclass(frozen=True)
class Dataset:
    """Read-only access to a data folder."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return Table(self.location(name), schema=schema).read(self.spark)

    @property
    def feed(self) -> DataFrame:
        """Pending deliveries. No explicit schema is applied, because it would silently read missing columns as null."""
        return conform_feed(self.spark.read.parquet(self.location("member_feed")))

    @property
    def backlog(self) -> DataFrame:
        """Later deliveries, each with the ``batch_date`` on which it arrived."""
        return self._read("feed_backlog", schemas.BACKLOG_SCHEMA)

    @property
    def current(self) -> DataFrame:
        """Each member's current status, one row per key."""
        return self._read("status_current", schemas.STATUS_SCHEMA)

    @property
    def history(self) -> DataFrame:
        """The full history of status changes."""
        return self._read("status_history", schemas.STATUS_SCHEMA)

    @property
    def writes(self) -> DataFrame:
        """Status rows queued by the portal and the support desk, with at-least-once delivery."""
        return self._read("status_writes", schemas.WRITE_SCHEMA)

    @property
    def runs(self) -> DataFrame:
        """The arguments of each sponsor's run."""
        return self._read("sponsor_runs", schemas.RUN_ARGUMENTS_SCHEMA)

    @property
    def csv_lines(self) -> DataFrame:
        """A delivery as unparsed CSV lines."""
        return self._read("feed_csv_lines", schemas.LINE_SCHEMA)

    @property
    def json_lines(self) -> DataFrame:
        """A delivery as unparsed JSON lines."""
        return self._read("feed_json_lines", schemas.LINE_SCHEMA)
