"""Stream files from landing directories, and replay stored tables through them."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rollkeeper.plans.scratch import new_scratch_path
from rollkeeper.sources.folders import Folder
from rollkeeper.sources.formats import PARQUET_OPTIONS

# Maximum micro-batch size for services that don't depend on the order or grouping of their input.
MAX_BATCH_BYTES = 64 << 30


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    *,
    max_bytes: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Read the Parquet files that arrive under ``folder`` as a stream.

    Move each delivery in as one complete subdirectory. A micro-batch then contains whole deliveries regardless of
    file count, and services that need whole deliveries split it into bounded runs themselves. For other services,
    ``max_bytes`` limits the micro-batch size.

    An aggregation's state partition count is fixed to the shuffle partition count at first start, for the lifetime
    of its checkpoint. ``state_partitions`` sets it for this stream only, using a separate session.
    """
    if state_partitions:
        spark = _clone_session(spark)
        spark.conf.set("spark.sql.shuffle.partitions", state_partitions)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader
    ).parquet(folder)


def _clone_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.get(name, None) != value:
            session.conf.set(name, value)
    return session


class Replay:
    """Replays a stored table as a file stream, partitioned by ``arrival`` and delivered in that order.

    ``options`` are passed to ``read_file_stream``.
    """

    def __init__(self, rows: DataFrame, arrival: Column, **options: int | None):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._options = options
        root = new_scratch_path(self._spark, "replay")
        self._waiting, self._inbox = Folder(self._spark, f"{root}/waiting"), Folder(
            self._spark, f"{root}/inbox"
        )
        writer = rows.withColumn("arrival", arrival).write.options(**PARQUET_OPTIONS)
        writer.partitionBy("arrival").parquet(self._waiting.location)
        self._inbox.create()

    def stream(self) -> DataFrame:
        return read_file_stream(
            self._spark, self._inbox.location, self._schema, **self._options
        )

    def deliver(self, fraction: float) -> None:
        """Move the first ``fraction`` of the pending partitions into the landing directory."""
        pending_partitions = self._waiting.names()
        for name in pending_partitions[: math.ceil(len(pending_partitions) * fraction)]:
            self._waiting.move(name, self._inbox)


def run_replays(
    start_query: Callable[..., StreamingQuery], *replays: Replay, num_rounds: int = 2
) -> None:
    """Feed the replays to a service in ``num_rounds`` rounds, stopping and restarting its query between rounds."""
    for remaining_rounds in range(num_rounds, 0, -1):
        for replay in replays:
            replay.deliver(1 / remaining_rounds)
        start_query(
            *(replay.stream() for replay in replays), availableNow=True
        ).awaitTermination()
