"""Scratch space for intermediate data on the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rollkeeper.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_PROCESS_FOLDER = f"rollkeeper-{uuid.uuid4().hex}"
_scoped_folder: ContextVar[Folder | None] = ContextVar("block_folder", default=None)


def get_scratch_folder(spark: SparkSession) -> Folder:
    """A folder that this process makes below ``spark.checkpoint.dir``, and that goes when the process ends."""
    if folder := _scoped_folder.get():
        return folder
    checkpoint_folder = Folder(spark, _get_checkpoint_dir(spark))
    checkpoint_folder.create_until_exit(_PROCESS_FOLDER)
    return Folder(spark, checkpoint_folder / _PROCESS_FOLDER)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete on exit any scratch data this thread writes in the block, so long-running services don't fill the disk."""
    scratch = get_scratch_folder(spark)
    name = f"block-{uuid.uuid4().hex}"
    token = _scoped_folder.set(Folder(spark, scratch / name))
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        scratch.discard(name)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode, which needs no shared storage, defaults to the temp dir."""
    context = spark.sparkContext
    if (
        location := spark.conf.get(CHECKPOINT_SETTING, None)
        or context.getCheckpointDir()
    ):
        return location
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path that all executors can access."""
    return get_scratch_folder(spark) / f"{purpose}-{uuid.uuid4().hex}"


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation to ``rows`` and return both. Its ``get`` holds the metrics once the rows are written."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        ),
        observation,
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once by writing them to scratch space and reading them back.

    Unlike caching, this survives executor loss, truncates the lineage and gives the optimizer the
    actual size, so the result is broadcast exactly when it is small enough.
    """
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the data on exit. The result must not be read after the block ends."""
    scratch = get_scratch_folder(rows.sparkSession)
    name = f"{purpose}-{uuid.uuid4().hex}"
    try:
        yield _write_and_read_back(rows, scratch / name)
    finally:
        scratch.discard(name)


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
