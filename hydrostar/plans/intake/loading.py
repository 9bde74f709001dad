"""Load raw uploads and fault reports end to end into the star schema."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.functions.calendar import to_micros
from hydrostar.operators.joins import union_all
from hydrostar.operators.keys import StagedRows, next_id, number_in_order
from hydrostar.operators.pruning import semi_join
from hydrostar.plans import transform
from hydrostar.plans.intake import ingest
from hydrostar.plans.star import StoredStar
from hydrostar.plans.warehouse import load
from hydrostar.session import run_concurrently
from hydrostar.sources import schema
from hydrostar.sources.inputs import Inputs, Source, open_inputs
from hydrostar.sources.schema import ID, TableSpec
from hydrostar.sources.scratch import materialize, scratch_scope
from hydrostar.sources.store import Store, Table, Target, open_store


class _FeedSpec(NamedTuple):
    """A raw feed, its ingestion job, and the target fact table for its accepted messages."""

    raw: TableSpec
    ingest: Callable[..., DataFrame]
    accepted: TableSpec
    kind: load.FactLoadSpec
    amount: str

    def keys(self, warehouse: Store) -> Table:
        """Return the table mapping each message to its ``source_id``.

        The ids continue the source table's sequence, so a full reload starts a new mapping.
        """
        table_name = (
            f"{self.raw.name}_key_{warehouse[self.kind.spec].writes()[0].number}"
        )
        return warehouse[
            TableSpec(table_name, {"message_id": ID, "source_id": ID}, ("message_id",))
        ]


_FEEDS = (
    _FeedSpec(
        schema.READING_UPLOAD,
        ingest.ingest_reading_uploads,
        ingest.UPLOADED_READING,
        load.CONSUMPTION,
        "consumption",
    ),
    _FeedSpec(
        schema.FAULT_REPORT,
        ingest.ingest_fault_reports,
        ingest.REPORTED_FAULT,
        load.FAULTS,
        "duration_hours",
    ),
)


def load_intake_to_warehouse(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Ingest and load uploads and fault reports; return the load outcome of each accepted message.

    An empty target first gets an initial load from the source tables. New messages are assigned ids
    as a batch before any facts are written, so reruns and restarts neither lose nor duplicate rows.
    """
    tables = open_inputs(spark, source)
    warehouse = open_store(spark, target)
    tables.open_all((*schema.OPERATIONAL_TABLES, *(feed.raw for feed in _FEEDS)))
    load.load_star_once(tables, warehouse)
    with scratch_scope(spark):
        feed_batches = run_concurrently(
            spark,
            *[partial(_stage_batches, tables, warehouse, feed) for feed in _FEEDS],
        )
        pending_batches = [
            (feed.kind, *batch)
            for feed, batches in zip(_FEEDS, feed_batches)
            for batch in batches.items()
        ]
        date_dfs = [
            transform.select_dates(df, load_spec.day)
            for load_spec, _, staged in pending_batches
            for df in staged
        ]
        if date_dfs:
            load.store_dates(warehouse, union_all(date_dfs))
        for load_spec, label, staged in pending_batches:
            first_id = next_id(warehouse[load_spec.spec].read_written(), "fact_id")
            load.append_facts(warehouse, load_spec, staged, first_id, label)
    return union_all(_get_load_outcomes(warehouse, feed) for feed in _FEEDS)


def _prepare_shuffle_join_keys(keys_df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so each task holds only its partition of keys and can spill to disk.

    Sequential ids compress so well on disk that Spark would otherwise broadcast millions of them.
    """
    return keys_df.hint("merge")


def _stage_batches(
    tables: Inputs, warehouse: Store, feed: _FeedSpec
) -> dict[str, StagedRows]:
    """Ingest and assign ids to new messages, then validate and stage batches not yet loaded."""
    feed.ingest(tables.spark, tables, warehouse)
    key_table = feed.keys(warehouse)
    load_spec = feed.kind
    (message_id_col,), (source_id_col,) = feed.raw.key, load_spec.source.key
    messages_df = (
        tables[feed.raw.name]
        .select(F.col(message_id_col).alias("message_id"), "sent_at")
        .distinct()
    )
    unmapped_df = messages_df.join(key_table.read(), "message_id", "anti")
    new_messages_df = materialize(unmapped_df.withColumn("sent", to_micros("sent_at")))
    if not new_messages_df.isEmpty():
        written_dfs = [
            warehouse[spec].read_written()
            for spec in (load_spec.spec, load_spec.quarantine)
        ]
        written_dfs.append(key_table.read().toDF(message_id_col, source_id_col))
        first_id = next_id(union_all(written_dfs), source_id_col)
        new_keys_df = number_in_order(
            new_messages_df, "source_id", ["sent", "message_id"], first_id
        )
        key_table.append(new_keys_df, f"intake_{len(key_table.writes()) + 1}")

    def stage_batch(label: str) -> StagedRows:
        batch_keys_df = key_table.read_written(label).toDF(
            message_id_col, source_id_col
        )
        accepted_df = semi_join(
            warehouse.read(feed.accepted), batch_keys_df, message_id_col
        )
        batch_df = materialize(
            load_spec.source.select(
                accepted_df.join(
                    _prepare_shuffle_join_keys(batch_keys_df), message_id_col
                )
            )
        )
        return load.stage_facts(
            load_spec, load_spec.screen_stored(tables, warehouse, batch_df)
        )

    return {
        write.label: stage_batch(write.label)
        for write in key_table.writes()
        if not all(
            warehouse[spec].has(write.label)
            for spec in (load_spec.spec, load_spec.quarantine)
        )
    }


def _get_load_outcomes(warehouse: Store, feed: _FeedSpec) -> DataFrame:
    load_spec, (source_id_col,) = feed.kind, feed.kind.source.key
    keys_df = feed.keys(warehouse).read().toDF("message_id", source_id_col)
    stored_dfs = map(warehouse.read, (load_spec.spec, load_spec.quarantine))
    loaded_df, quarantined_df = (
        semi_join(df, keys_df, source_id_col) for df in stored_dfs
    )
    loaded_df = StoredStar(warehouse.read).described(loaded_df, ["read_on"])
    quarantined_df = transform.with_date_key(
        quarantined_df, warehouse.read(schema.DIM_DATE), load_spec.day
    )
    subscriber_expr = (
        "subscriber_id" if "subscriber_id" in load_spec.spec.columns else "bigint(null)"
    )
    return (
        union_all(
            [loaded_df, quarantined_df.withColumn("read_on", F.expr(load_spec.day))]
        )
        .join(_prepare_shuffle_join_keys(keys_df), source_id_col)
        .selectExpr(
            f"'{feed.raw.name}' as feed",
            "message_id",
            f"{source_id_col} as source_id",
            "read_on as date",
            "date_id",
            f"{subscriber_expr} as subscriber_id",
            "neighborhood_id",
            f"{feed.amount} as amount",
            "coalesce(reason, 'loaded') as outcome",
        )
    )
