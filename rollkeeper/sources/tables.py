"""Plain tables, identified by catalog name or by format, options and location."""

import hashlib
import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import StructType

from rollkeeper.plans.scratch import observe_metrics
from rollkeeper.schemas import STATUS_SCHEMA
from rollkeeper.sources.folders import Folder, partition_name
from rollkeeper.sources.formats import (
    FILE_FORMATS,
    PARQUET_OPTIONS,
    SELF_DESCRIBING_FORMATS,
)

# Upsert modes: rewrite the table's files, use MERGE INTO, or append to a sink that overwrites by key.
REWRITE, MERGE, KEYED_APPEND = UPSERT_MODES = ("rewrite", "merge", "keyed_append")


class TableError(ValueError):
    """Raised when a table can't be loaded or can't accept the write that a job requires."""


@dataclass(frozen=True)
class PartitionSpec:
    """A partition column and the SQL expression that computes it. Each key must map to a single partition."""

    name: str
    expression: str

    def value(self) -> Column:
        return expr(self.expression).cast("string")


# Partitioning by the raw ID would turn '' into null and, on some file systems, merge IDs that differ only in case.
BY_SPONSOR = PartitionSpec("sponsor", "sha2(sponsor_id, 256)")


def by_week(time_column: str) -> PartitionSpec:
    """Return a weekly partition spec for a date or timestamp column, identifying each week by its Monday."""
    return PartitionSpec("week", f"trunc(cast({time_column} AS date), 'week')")


@dataclass(frozen=True)
class Table:
    """A table's location and storage settings.

    ``format`` is a file format or the name of any other Spark data source, configured through ``options``.
    Without a ``schema``, the table is read with its existing columns. With a ``key``, writes are upserts:
    file-based tables are rewritten, and any other table needs an explicit ``upsert`` mode. A new file-based
    table is partitioned by the spec in ``division``, whereas an existing one keeps its current ``partitions``.
    """

    location: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    schema: StructType | None = field(default_factory=lambda: STATUS_SCHEMA)
    key: Sequence[str] = ()
    upsert: str | None = None
    division: PartitionSpec | None = None
    partitions: Sequence[str] | None = None
    name: str | None = None

    @classmethod
    def named(cls, namespace: str, name: str, **settings: object) -> "Table":
        """Return a reference to a catalog table. The namespace may start with a catalog, as in ``lake.members``."""
        parts = (
            part.replace("`", "``") for part in [*namespace.split("."), name] if part
        )
        return cls(name=".".join(f"`{part}`" for part in parts), **settings)

    def __post_init__(self) -> None:
        if self.is_files and not (self.location or self.name):
            raise TableError(f"A {self.format} table needs a location or a name")
        if self.upsert == MERGE and not self.name:
            raise TableError("MERGE INTO needs the table's name in a catalog")

    def __str__(self) -> str:
        return self.name or self.location or f"the {self.format} table"

    @property
    def is_files(self) -> bool:
        return self.format.lower() in FILE_FORMATS

    def inspected(self, spark: SparkSession) -> "Table":
        """Return this table with its format, location and partitions resolved from the catalog or file system."""
        if self.partitions is not None:
            return self
        if self.name:
            return self._as_catalogued(spark)
        if not self.is_files:
            return replace(self, partitions=())
        folder = Folder(spark, self.location)
        partitions = folder.partition_columns()
        is_new = self.division and not (
            partitions or folder.names() or folder.any_file()
        )
        return self._laid_out(
            [self.division.name] if is_new else partitions, location=folder.address
        )

    def _as_catalogued(self, spark: SparkSession) -> "Table":
        self.read(spark)
        try:
            metadata = json.loads(
                spark.sql(f"DESCRIBE TABLE EXTENDED {self.name} AS JSON").first()[0]
            )
        except AnalysisException:
            # Only the session catalog supports this query. Tables in other catalogs are written via their connector.
            metadata = {}
        if (
            metadata.get("provider", "").lower() not in FILE_FORMATS
            or "num_buckets" in metadata
        ):
            return replace(self, format="catalog", partitions=())
        overrides = {
            "format": metadata["provider"],
            "options": metadata.get("storage_properties", {}),
        }
        return self._laid_out(
            metadata.get("partition_columns", []),
            location=metadata["location"],
            **overrides,
        )

    def _laid_out(self, partitions: Sequence[str], **overrides: object) -> "Table":
        candidate_specs = [
            self.division,
            BY_SPONSOR,
            *(PartitionSpec(name, name) for name in self.key),
        ]
        partition_spec = next(
            (
                spec
                for spec in candidate_specs
                if spec and [spec.name] == partitions[:1]
            ),
            None,
        )
        return replace(
            self, partitions=tuple(partitions), division=partition_spec, **overrides
        )

    def read(
        self,
        spark: SparkSession,
        sponsor_id: str | None = None,
        where: Column | str | None = None,
    ) -> DataFrame:
        """Read the table, optionally filtered by sponsor and by a predicate. Both are pushed down to the scan.

        The sponsor ID is matched literally.
        """
        try:
            if self.name:
                df = self.conform(spark.table(self.name))
            elif (
                sponsor_id is not None
                and self.is_files
                and self.inspected(spark).division == BY_SPONSOR
            ):
                df = self.read_partitions(
                    spark, [hashlib.sha256(sponsor_id.encode()).hexdigest()]
                )
            else:
                df = self._load(spark, self.location)
            df = (
                df if sponsor_id is None else df.filter(col("sponsor_id") == sponsor_id)
            )
            return df if where is None else df.filter(where)
        except AnalysisException as exc:
            raise TableError(f"Could not load {self}: {exc.getMessage()}") from exc

    def read_partitions(
        self, spark: SparkSession, values: Iterable[str | None]
    ) -> DataFrame:
        """Read the partitions with the given values, without listing files in any other partition."""
        folder = Folder(spark, self.location)
        name = self.inspected(spark).division.name
        return self.read_entries(
            spark,
            filter(
                folder.holds, {partition_name(spark, name, value) for value in values}
            ),
        )

    def read_entries(self, spark: SparkSession, names: Iterable[str]) -> DataFrame:
        """Read the given files or directories, relative to the table location."""
        if paths := [f"{self.location}/{name}" for name in sorted(names)]:
            return self._load(
                spark, paths, **({"basePath": self.location} if self.partitions else {})
            )
        null_columns = (
            lit(None).cast(column.dataType).alias(column.name) for column in self.schema
        )
        return spark.range(0).limit(0).select(*null_columns)

    def _load(
        self, spark: SparkSession, paths: str | list[str] | None, **options: str
    ) -> DataFrame:
        reader = spark.read.format(self.format).options(
            **self._all_options(), **options
        )
        return self.conform(
            (
                reader.schema(self.schema) if self.schema and self.is_files else reader
            ).load(paths)
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, reorder and cast the columns of ``df`` to match the declared schema."""
        if not self.schema or _column_types(df.schema) == _column_types(self.schema):
            return df
        return df.select(
            *(col(column.name).cast(column.dataType) for column in self.schema)
        )

    def require_writable(self, spark: SparkSession) -> None:
        """Raise TableError if a write could duplicate a key, drop a column or change a column's type."""
        table = self.inspected(spark)
        if self.key and self.upsert not in (
            (None, REWRITE) if table.is_files else (MERGE, KEYED_APPEND)
        ):
            raise TableError(
                f"{self} can't be upserted by key. Unbucketed files take the mode '{REWRITE}'; "
                f"any other table must be declared '{MERGE}' or '{KEYED_APPEND}'"
            )
        if self.key and self.upsert == MERGE:
            try:
                table._merge(table.read_entries(spark, []))
            except PySparkException as exc:
                raise TableError(
                    f"{self} can't be upserted by key: it doesn't support MERGE INTO"
                ) from exc
        if table.is_files and (actual_schema := table._own_schema(spark)):
            schema_diff = {*_column_types(actual_schema)} ^ {
                *_column_types(self.schema)
            }
            if mismatched_columns := {name for name, _ in schema_diff} - {
                *table.partitions
            }:
                raise TableError(
                    f"{self} differs from its declared layout in: {', '.join(sorted(mismatched_columns))}"
                )

    def _own_schema(self, spark: SparkSession) -> StructType | None:
        if self.name:
            return spark.table(self.name).schema
        if self.format.lower() in SELF_DESCRIBING_FORMATS and (
            file := Folder(spark, self.location).any_file()
        ):
            return replace(self, schema=None)._load(spark, file).schema
        return None

    def create(self, df: DataFrame) -> int:
        """Write ``df`` as a new file-based table and return the row count. Never overwrites existing data."""
        table = self.inspected(df.sparkSession)
        df = self.conform(df)
        if table.division and table.division.name not in df.columns:
            df = df.withColumn(table.division.name, table.division.value())
        if table.partitions:
            # Rebalancing splits large partitions and writes each small one as a single file.
            df = df.hint("rebalance", *table.partitions)
        df, observation = observe_metrics(df, rows=count("*"))
        df.write.format(self.format).options(**self._all_options()).save(
            self.location, partitionBy=table.partitions
        )
        return observation.get["rows"]

    def send(self, df: DataFrame) -> None:
        """Write ``df`` through the table's connector, using MERGE INTO in merge mode and appending otherwise."""
        if self.key and self.upsert == MERGE:
            self._merge(df)
        elif self.name:
            df.select(*df.sparkSession.table(self.name).columns).write.insertInto(
                self.name
            )
        else:
            df.write.format(self.format).options(**self.options).mode("append").save(
                self.location
            )

    def _merge(self, df: DataFrame) -> None:
        merge_condition = reduce(
            and_,
            (col(f"{self.name}.{name}") == col(f"news.{name}") for name in self.key),
        )
        df.alias("news").mergeInto(
            self.name, merge_condition
        ).whenMatched().updateAll().whenNotMatched().insertAll().merge()

    def _all_options(self) -> dict[str, str]:
        """Add the format's default options, except for catalog tables, whose other readers see only catalog options."""
        return {
            **({} if self.name else FILE_FORMATS.get(self.format.lower(), {})),
            **self.options,
        }


def _column_types(schema: StructType) -> list[tuple]:
    return [(column.name, column.dataType) for column in schema]


def write_partitioned(df: DataFrame, partition_column: str, location: str) -> DataFrame:
    """Write ``df`` to ``<location>/<partition_column>=<value>`` directories in one pass and read it back."""
    df.write.options(**PARQUET_OPTIONS).partitionBy(partition_column).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location).select(*df.columns)


def copy_and_verify(source_df: DataFrame, target: Table) -> DataFrame:
    """Create ``target`` from ``source_df``, reconcile row counts per sponsor, and return the copy as read back."""
    target.create(source_df)
    target_df = target.read(source_df.sparkSession)
    signed_df = source_df.select("sponsor_id", lit(1).alias("sign")).union(
        target_df.select("sponsor_id", lit(-1))
    )
    count_diff_df = signed_df.groupBy("sponsor_id").agg(F.sum("sign").alias("missing"))
    if mismatch := count_diff_df.filter(col("missing") != 0).first():
        raise OSError(
            f"The copy at {target.location} is off by {mismatch.missing} rows for {mismatch.sponsor_id!r}"
        )
    return target_df
