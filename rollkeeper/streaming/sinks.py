"""Helpers for starting streaming queries and writing their micro-batches to a store exactly once."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rollkeeper.plans.scratch import new_scratch_path, short_lived_scratch
from rollkeeper.sources.store import Run, Store
from rollkeeper.sources.tables import Table


def start_foreach_batch(
    writer: DataStreamWriter,
    store: Store,
    name: str,
    handler: Callable[[DataFrame, int], object],
    trigger: Mapping[str, object],
) -> StreamingQuery:
    """Start or resume a stream that passes each micro-batch and its batch ID to ``handler``.

    Staged data is cleaned up after each batch. The checkpoint is stored in the store's journal, so the two
    can only be reset together.
    """

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(store.spark):
            handler(batch_df, batch_id)
        store.discard_staged()

    writer = writer.foreachBatch(process_and_clean_up).option(
        "checkpointLocation", f"{store.journal}/streams/{name}"
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def start_idempotent_runs(
    stream_df: DataFrame,
    store: Store,
    name: str,
    handler: Callable[[Run, DataFrame], object],
    trigger: Mapping[str, object],
) -> StreamingQuery:
    """Apply each micro-batch as one idempotent run, so a batch replayed after a restart is a no-op."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.apply(f"{name} {batch_id}", lambda run: handler(run, batch_df))

    return start_foreach_batch(
        stream_df.writeStream, store, name, process_batch, trigger
    )


def start_update_runs(
    aggregated_df: DataFrame,
    store: Store,
    name: str,
    handler: Callable[[Run, DataFrame], object],
    trigger: Mapping[str, object],
) -> StreamingQuery:
    """Like ``start_idempotent_runs``, but for a streaming aggregation: ``handler`` receives each batch's updated groups."""

    def process_batch(updated_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch advances the aggregation state. This must happen exactly once,
        # even if the run has already been applied.
        staging_table = Table(
            new_scratch_path(store.spark, "micro-batch"), schema=updated_df.schema
        )
        staging_table.create(updated_df)
        store.apply(
            f"{name} {batch_id}",
            lambda run: handler(run, staging_table.read(store.spark)),
        )

    return start_foreach_batch(
        aggregated_df.writeStream.outputMode("update"),
        store,
        name,
        process_batch,
        trigger,
    )
