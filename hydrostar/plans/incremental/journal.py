"""A write-ahead journal of the changes ingested into the warehouse.

Change logs can deliver rows late, out of order and more than once. Each journal batch stores only
the changes, including deletes, that are newer than any already recorded for their key. A batch is
recorded before any table is modified, and each table tracks the batches it has applied. As a
result, replays are idempotent, a stale change never overwrites a newer one, and an interrupted job
resumes where it stopped.

A journal is scoped to one full load of one table. The next full load already includes all prior
changes, so it starts a new journal and the old one is never replayed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrostar.operators.changes import IS_DELETE, apply_changes, latest_per_key
from hydrostar.operators.pruning import semi_join
from hydrostar.sources.schema import TableSpec
from hydrostar.sources.scratch import materialize, scratch_scope
from hydrostar.sources.store import Table


class ChangeBatch(NamedTuple):
    """The latest change per key, and all ``earlier`` journal entries (None for the first batch)."""

    label: str
    key: str
    changes: DataFrame
    earlier: DataFrame | None

    def new_rows(self, snapshot: DataFrame) -> DataFrame:
        """Return the rows this batch upserts, with the source table's columns."""
        return self.changes.filter(f"not {IS_DELETE}").select(*snapshot.columns)

    def old_rows(self, snapshot: DataFrame) -> DataFrame:
        """Return the rows this batch replaces or deletes, given the snapshot before any batch."""
        affected_rows = semi_join(snapshot, self.changes, self.key)
        if self.earlier is None:
            return affected_rows
        prior_changes = latest_per_key(
            semi_join(self.earlier, self.changes, self.key), [self.key]
        )
        return apply_changes(affected_rows, prior_changes, [self.key])

    def with_earlier(self) -> ChangeBatch:
        """Compact this batch and all earlier ones into a single batch."""
        if self.earlier is None:
            return self
        latest_changes = materialize(
            latest_per_key(self.earlier.union(self.changes), [self.key])
        )
        return ChangeBatch(self.label, self.key, latest_changes, None)


class ChangeJournal:
    """The journal of one change log for a target table, since that table's last full load.

    If the table is loaded only ``once``, the journal can be opened while that load is running.
    """

    def __init__(self, target_table: Table, log_spec: TableSpec, once: bool = False):
        (self.key,) = log_spec.key
        self.name = (
            log_spec.name
            if once
            else f"{log_spec.name}.{target_table.writes()[0].number}"
        )
        self.table = Table(
            target_table.spark, f"{target_table.path}_journal/{self.name}", log_spec
        )

    def current_rows(self, snapshot: DataFrame, keys: DataFrame) -> DataFrame:
        """Return the rows matching the materialized ``keys``, with all recorded changes applied."""
        return ChangeBatch("", self.key, keys, self.table.read()).old_rows(snapshot)

    def record(self, changes: DataFrame) -> None:
        """Append any new ``changes`` as the next batch, skipping stale and duplicate ones."""
        latest_changes = latest_per_key(changes, [self.key])
        batch_count = len(self.table.writes())
        label = f"{self.name}_{batch_count + 1}"
        if not batch_count:
            self.table.append(latest_changes, label)
            return
        with scratch_scope(self.table.spark):
            latest_changes = materialize(latest_changes)
            prior_changes = semi_join(self.table.read(), latest_changes, self.key)
            seen = prior_changes.selectExpr(f"{self.key} as _key", "change_id as _seen")
            new_changes = latest_changes.join(
                seen, F.expr(f"{self.key} = _key and change_id <= _seen"), "anti"
            )
            self.table.append_if_any(materialize(new_changes), label)

    def pending(self, *target_tables: Table) -> Iterator[ChangeBatch]:
        """Yield the batches that at least one target table has not applied, oldest first."""
        applied_labels = [
            {write.label for write in table.writes()} for table in target_tables
        ]
        for index, write in enumerate(self.table.writes()):
            if not all(write.label in labels for labels in applied_labels):
                earlier = self.table.read(before=write) if index else None
                yield ChangeBatch(
                    write.label, self.key, self.table.read_written(write.label), earlier
                )
