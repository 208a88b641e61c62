"""Exactly-once writes across multiple plain tables, using runs that can be interrupted and restarted.

A run checkpoints each completed step in the journal, and a restart skips those steps. For file-based tables, the
steps only stage new files. A single marker then commits the run, and a few renames publish the files; if the run
is interrupted while renaming, the next user of the store completes the renames. Any other table is written
immediately, from a staged copy.

Plain files provide no isolation between writers. Use a store from one process at a time; its threads may run
concurrently on different partitions. A run that detects a concurrent change to a partition fails instead of
overwriting it.
"""

import hashlib
import logging
import threading
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, collect_set, lit
from pyspark.sql.types import StructType

from rollkeeper.plans.scratch import observe_metrics
from rollkeeper.plans.threads import run_concurrently
from rollkeeper.sources import switch
from rollkeeper.sources.folders import Folder
from rollkeeper.sources.switch import StagedWrite
from rollkeeper.sources.tables import Table, TableError

log = logging.getLogger(__name__)

# Journal subdirectories.
RUNS = "runs"
STAGED = "staged"
KEPT = "kept"
COMMITTED = "committed"
LABELS = "labels"

# Blocks readers and runs in this process while table files are being renamed.
_rename_lock = threading.RLock()


@dataclass(frozen=True)
class SavedRows:
    """Rows that a run saved as Parquet outside the tables, with their observed metrics in ``figures``."""

    location: str
    is_kept: bool
    count: int
    schema: dict
    figures: dict

    def read(self, spark: SparkSession) -> DataFrame:
        table = Table(self.location, schema=StructType.fromJson(self.schema))
        return table.read_entries(spark, switch.WHOLE_TABLE if self.count else [])


@dataclass
class Receipt:
    """The result of a run. ``report`` holds ``<table>_rows`` for each table written, plus the job's own metrics.

    Rows that were only staged remain readable until ``Store.discard_staged`` is called or the writing process exits.
    """

    store: "Store"
    report: dict = field(default_factory=dict)
    labels: list[str] = field(default_factory=list)
    saved: dict[str, SavedRows] = field(default_factory=dict)
    switches: dict[str, StagedWrite] = field(default_factory=dict)
    is_repeat: bool = False

    def written_rows(self, name: str) -> DataFrame:
        """Return the rows that the run appended or upserted to a table."""
        spark = self.store.spark
        table = self.store.tables[name]
        if name in self.saved:
            return self.saved_rows(name)
        if name in self.switches:
            return self.switches[name].written_rows(spark, table.inspected(spark))
        return table.read_entries(spark, [])

    def saved_rows(self, name: str) -> DataFrame:
        """Return the staged rows or side output saved under ``name``."""
        return self.saved[name].read(self.store.spark)

    def kept_folders(self) -> dict[str, str]:
        """Return the Parquet directory of each side output. Empty outputs have no directory."""
        return {
            name: saved.location
            for name, saved in self.saved.items()
            if saved.is_kept and saved.count
        }

    def as_record(self) -> dict:
        saved, staged_writes = (
            {name: asdict(item) for name, item in mapping.items()}
            for mapping in (self.saved, self.switches)
        )
        return {
            "report": self.report,
            "labels": self.labels,
            "saved": saved,
            "switches": staged_writes,
        }

    @classmethod
    def from_record(cls, store: "Store", record: dict) -> "Receipt":
        saved = {name: SavedRows(**fields) for name, fields in record["saved"].items()}
        staged_writes = {
            name: StagedWrite(**fields) for name, fields in record["switches"].items()
        }
        return cls(
            store,
            record["report"],
            record["labels"],
            saved,
            staged_writes,
            is_repeat=True,
        )


class Run:
    """A job's read and write context. Each table may be written once; on restart, completed steps return saved results."""

    def __init__(self, store: "Store", records: Folder | None):
        self.store, self.receipt = store, Receipt(store)
        self.made_folders: list[str] = []
        self.made_switches: list[StagedWrite] = []
        self._records = records
        self._steps: set[str] = set()
        self._files_seen: dict[str, list[str]] = {}

    def read(self, name: str, sponsor_id: str | None = None) -> DataFrame:
        """Read a table, optionally filtered to one sponsor. This run's staged writes are not visible."""
        return self.store.read(name, sponsor_id)

    def read_near(self, name: str, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` belong to, or the whole table if it has no partition spec."""
        table = self._table(name)
        if not (table.is_files and table.division):
            return self.read(name)
        partition_values = rows.select(table.division.value()).distinct().collect()
        return table.read_partitions(
            self.store.spark, (value for (value,) in partition_values)
        )

    def read_to_replace(self, name: str) -> DataFrame:
        """Read a whole file-based table. ``replace`` fails if the table changes afterwards, even across a restart."""
        table = self._table(name)
        if not table.is_files:
            raise TableError(
                f"{table} isn't a table of plain files and can't be replaced safely"
            )
        listing = self._once(
            f"list-{name}",
            lambda: {"files": switch.list_table_files(self.store.spark, table)},
        )
        self._files_seen[name] = listing["files"]
        return self.read(name)

    def add(self, name: str, rows: DataFrame) -> int:
        """Append ``rows`` and return the row count. Keyed tables are upserted and expect one row per key."""
        table = self._table(name)
        if not table.is_files:
            count = self._send(name, table, table.conform(rows))
        elif table.key:
            count = self._upsert(name, table, table.conform(rows))
        else:
            count = self._stage_once(name, partial(switch.stage_append, table, rows))
        self.report(**{f"{name}_rows": count})
        return count

    def add_all(self, rows_by_table: Mapping[str, DataFrame]) -> None:
        """Call ``add`` for several tables concurrently."""
        run_concurrently(
            self.store.spark,
            [partial(self.add, name, rows) for name, rows in rows_by_table.items()],
        )

    def replace(self, name: str, rows: DataFrame) -> int:
        """Overwrite a whole table with ``rows``. If they derive from that table, read it with ``read_to_replace``."""
        if name not in self._files_seen:
            self.read_to_replace(name)
        stage_fn = partial(
            switch.stage_replacement, self._table(name), rows, self._files_seen[name]
        )
        count = self._stage_once(name, stage_fn)
        self.report(**{f"{name}_rows": count})
        return count

    def stage(
        self, name: str, rows: DataFrame, get_metrics: Callable[[], dict] = dict
    ) -> DataFrame:
        """Materialize an intermediate result for reuse by later steps.

        ``get_metrics`` is called after the rows are written, typically to read an observation. It may raise to
        reject the rows; the metrics it returns are reported, including after a restart.
        """
        self.report(**self._save(name, rows, STAGED, get_metrics).figures)
        return self.receipt.saved_rows(name)

    def keep(self, name: str, rows: DataFrame) -> int:
        """Permanently save a side output, such as quarantined rows or a report, and return its row count."""
        # Rebalance to avoid writing one small file per input file.
        count = self._save(name, rows.hint("rebalance"), KEPT).count
        self.report(**{name: count})
        return count

    def report(self, **metrics: object) -> None:
        """Add to the metrics that the run logs and returns."""
        self.receipt.report.update(metrics)

    def label(self, *labels: str) -> None:
        """Publish labels together with the data. Later runs can read them from ``Store.labels``."""
        self.receipt.labels.extend(labels)

    def _table(self, name: str) -> Table:
        with _rename_lock:
            return self.store.tables[name].inspected(self.store.spark)

    def _send(self, name: str, table: Table, rows: DataFrame) -> int:
        saved = self._save(name, rows, STAGED)
        if saved.count:
            self._once(
                f"send-{name}",
                lambda: table.send(saved.read(self.store.spark))
                or {"rows": saved.count},
            )
        return saved.count

    def _upsert(self, name: str, table: Table, rows: DataFrame) -> int:
        """Stage an upsert. The merge is not checkpointed, so a restart reruns it against the current table."""
        partition_value = (
            coalesce(table.division.value(), lit("")) if table.division else lit("")
        )
        rows, observation = observe_metrics(
            rows, partitions=collect_set(partition_value)
        )
        saved = self._save(
            name,
            rows,
            STAGED,
            lambda: {"partitions": list(observation.get["partitions"])},
        )
        if saved.count:
            staged_write = switch.stage_upsert(
                table, saved.read(self.store.spark), saved.figures["partitions"]
            )
            self.made_switches.append(staged_write)
            self.receipt.switches[name] = staged_write
        return saved.count

    def _stage_once(self, name: str, stage_fn: Callable[[], StagedWrite]) -> int:
        def run_staging_step() -> dict:
            self.made_switches.append(staged_write := stage_fn())
            return asdict(staged_write)

        self.receipt.switches[name] = StagedWrite(
            **self._once(f"write-{name}", run_staging_step)
        )
        return self.receipt.switches[name].rows

    def _save(
        self,
        name: str,
        rows: DataFrame,
        subdir: str,
        get_metrics: Callable[[], dict] = dict,
    ) -> SavedRows:
        def save() -> dict:
            journal = self.store.journal_folder
            folder = f"{subdir}/{name}/rows-{uuid.uuid4().hex}"
            table = Table(
                f"{journal.address}/{folder}", schema=rows.schema, partitions=()
            )
            if not (count := table.create(rows)):
                journal.discard(folder)
            elif subdir == STAGED:
                self.made_folders.append(folder)
            else:
                switch.register_written_files(self.store.spark, table)
            return asdict(
                SavedRows(
                    journal / folder,
                    subdir == KEPT,
                    count,
                    rows.schema.jsonValue(),
                    get_metrics(),
                )
            )

        self.receipt.saved[name] = SavedRows(**self._once(f"save-{name}", save))
        return self.receipt.saved[name]

    def _once(self, step: str, action: Callable[[], dict]) -> dict:
        """Return the step's result from a previous attempt, or run ``action`` and checkpoint its result."""
        if step in self._steps:
            raise ValueError(f"A run can take the step '{step}' only once")
        self._steps.add(step)
        if self._records is None:
            return action()
        return self._records.read_record(step) or self._records.claim_record(
            step, action()
        )


class Store:
    """A set of named tables and the ``journal`` directory that records runs against them."""

    def __init__(self, spark: SparkSession, journal: str, tables: Mapping[str, Table]):
        self.spark = spark
        self.journal = journal.rstrip("/")
        self.tables = dict(tables)
        self.journal_folder = Folder(spark, journal)
        self._committed = Folder(spark, self.journal_folder / COMMITTED)
        self._spent_folders: list[str] = []
        self._is_checked = False

    def side_output(self, name: str) -> str:
        """Return the base directory where all runs save the side output ``name``."""
        return self.journal_folder / f"{KEPT}/{name}"

    def labels(self) -> list[str]:
        """Return the labels that runs have published, in order."""
        self._finish_committed()
        return Folder(self.spark, self.journal_folder / LABELS).names()

    def read(self, name: str, sponsor_id: str | None = None) -> DataFrame:
        """Read a table, optionally filtered to one sponsor. A table whose location doesn't exist yet is empty.

        As with any file-based read, the result is valid only until a run replaces the underlying files.
        """
        table = self.tables[name]
        with _rename_lock:
            self._finish_committed()
            if (
                table.is_files
                and not table.name
                and not Folder(self.spark, table.location).holds("")
            ):
                return table.read_entries(self.spark, [])
            return table.read(self.spark, sponsor_id)

    def apply(self, run_id: str | None, job_fn: Callable[[Run], object]) -> Receipt:
        """Call ``job_fn`` and commit its writes, unless a run with this ID has already committed.

        To resume an interrupted run, call this again with the same input. A run without an ID is not checkpointed
        and is never skipped as a duplicate. All tables are validated as writable before anything is written.
        """
        self._finish_committed()
        self._check_tables()
        run_key = (
            hashlib.sha256(run_id.encode()).hexdigest() if run_id else uuid.uuid4().hex
        )
        records = Folder(self.spark, self.journal_folder / f"{RUNS}/{run_key}")
        if commit_record := records.read_record(run_key):
            log.info("Run %s had finished: %s", run_id, commit_record["report"])
            return Receipt.from_record(self, commit_record)

        run = Run(self, records if run_id else None)
        job_fn(run)
        if run_id or run.receipt.switches:
            self._publish(run_key, run)
        for folder in run.made_folders:
            self.journal_folder.discard_at_exit(folder)
            self._spent_folders.append(folder)
        log.info("Run %s finished: %s", run_id, run.receipt.report)
        return run.receipt

    def discard_staged(self) -> None:
        """Delete the staged data of runs completed by this instance, without waiting for process exit."""
        while self._spent_folders:
            self.journal_folder.discard(self._spent_folders.pop())

    def _check_tables(self) -> None:
        with _rename_lock:
            if not self._is_checked:
                for table in self.tables.values():
                    table.require_writable(self.spark)
                    if f"{self.journal_folder.address}/".startswith(
                        f"{table.inspected(self.spark).location}/"
                    ):
                        raise TableError(f"The journal must lie outside {table}")
                self._is_checked = True

    def _publish(self, run_key: str, run: Run) -> None:
        with _rename_lock:
            for staged_write in run.receipt.switches.values():
                staged_write.require_unchanged(self.spark)
            self._committed.claim_record(run_key, run.receipt.as_record())
            self._finish_committed()
        for staged_write in run.made_switches:
            staged_write.tidy(self.spark)

    def _finish_committed(self) -> None:
        """Complete each committed run's renames, then move its commit marker to the run directory as its result."""
        with _rename_lock:
            for run_key in self._committed.names():
                receipt = Receipt.from_record(
                    self, self._committed.read_record(run_key)
                )
                for name, staged_write in receipt.switches.items():
                    staged_write.complete(self.spark)
                    self._tell_catalog(name, is_partitioned=staged_write.depth > 0)
                for label in receipt.labels:
                    Folder(
                        self.spark, self.journal_folder / f"{LABELS}/{label}"
                    ).create()
                self._committed.move(
                    run_key,
                    Folder(self.spark, self.journal_folder / f"{RUNS}/{run_key}"),
                )

    def _tell_catalog(self, name: str, is_partitioned: bool) -> None:
        if catalog_name := name in self.tables and self.tables[name].name:
            if is_partitioned:
                self.spark.sql(f"REPAIR TABLE {catalog_name} SYNC PARTITIONS")
            self.spark.catalog.refreshTable(catalog_name)
