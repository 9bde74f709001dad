"""Write streams to output tables with exactly-once semantics.

Spark replays an interrupted micro-batch with the same batch ID and rows. Each write is labeled
with that ID, and tables skip labels that are already committed, which makes replays idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hydrostar.session import SHUFFLE_PARTITIONS, overriding, get_shuffle_partitions
from hydrostar.sources.inputs import Inputs
from hydrostar.sources.scratch import scratch_scope
from hydrostar.sources.store import Store, Table

# Late data must never be dropped, so state is unbounded. RocksDB keeps it on disk and off the heap,
# and changelog checkpointing uploads only each batch's changes.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STATE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Streaming query options. By default, the query processes all available data and stops.

    ``files_per_batch`` limits the micro-batch size. ``every`` (such as "1 minute") sets a trigger
    interval to poll for new files until stopped. ``state_partitions`` fixes the state store
    partition count on the first run; on a cluster it defaults to the session's shuffle partitions.
    """

    files_per_batch: int | None = None
    every: str | None = None
    state_partitions: int | None = None

    def read(self, tables: Inputs, name: str) -> DataFrame:
        """Read an input table as a stream."""
        return tables.stream(name, self.files_per_batch)


CATCH_UP = Pace()


def run_stream(
    rows: DataFrame,
    store: Store,
    name: str,
    pace: Pace,
    process_batch: Callable[[DataFrame, str], None],
) -> None:
    """Pass each micro-batch and its label to ``process_batch``. Aggregations emit changed groups.

    The checkpoint is kept inside the store, so the two must be moved or deleted together.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            process_batch(batch, f"{name}_{batch_id}")

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        rows.writeStream.foreachBatch(on_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{store.path}/checkpoints/{name}")
        .trigger(**trigger)
    )
    with overriding(
        store.spark, _get_state_store_settings(store.spark, pace.state_partitions)
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _get_state_store_settings(
    spark: SparkSession, num_partitions: int | None
) -> dict[str, str]:
    """Return the state store and partition settings a query captures from the session at startup.

    Each state store commits files on every batch, so local mode caps the default at the core count.
    """
    shuffle_partitions = get_shuffle_partitions(spark)
    sc = spark.sparkContext
    if num_partitions is None:
        is_local = sc.master.startswith("local")
        num_partitions = (
            min(shuffle_partitions, sc.defaultParallelism)
            if is_local
            else shuffle_partitions
        )
    settings = {
        name: spark.conf.get(name, default) for name, default in STATE_DEFAULTS.items()
    }
    return {**settings, SHUFFLE_PARTITIONS: str(num_partitions)}


def merge_stateful(
    table: Table, rows: DataFrame, label: str, delete_where: str = "false"
) -> None:
    """Merge a stateful micro-batch. Replays are still evaluated so that the state advances."""
    if table.has(label):
        rows.write.format("noop").mode("append").save()
    else:
        table.merge(rows, label, delete_where)
