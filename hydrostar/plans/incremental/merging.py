"""Merge validated changes into a fact table and its quarantine. Only changed rows are written."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from hydrostar.operators.changes import IS_DELETE
from hydrostar.operators.joins import flag_existing_keys
from hydrostar.operators.keys import next_id, stage_for_numbering
from hydrostar.operators.pruning import semi_join
from hydrostar.plans import transform
from hydrostar.plans.warehouse import load
from hydrostar.session import run_concurrently
from hydrostar.sources import schema
from hydrostar.sources.scratch import scratch_scope
from hydrostar.sources.store import Store, Table

# A row is removed from the target table when its change is a delete or fails validation.
DELETE_CONDITION = f"{IS_DELETE} or {load.REJECTED}"


def merge_quarantine(quarantine: Table, screened: DataFrame, label: str = "") -> None:
    """Quarantine the changes that failed validation, and remove rows now valid or deleted."""
    (key,) = quarantine.spec.key
    release_condition = f"({IS_DELETE} or {load.ACCEPTED})"
    flagged = flag_existing_keys(screened, quarantine.read(), key, "_held")
    quarantine.merge(
        flagged.filter(f"_held or not {release_condition}"),
        label,
        delete_where=release_condition,
    )


def merge_facts(
    warehouse: Store, kind: load.FactLoadSpec, screened: DataFrame, label: str = ""
) -> None:
    """Merge materialized, validated changes into a fact table.

    A fact's surrogate key is stable, even if it is deleted and restored. New facts get keys above
    any previously assigned, and their dates are added to the date dimension first.
    """
    facts, (key,) = warehouse[kind.spec], kind.spec.key
    upsert_condition = f"not ({DELETE_CONDITION})"
    existing_ids = semi_join(
        facts.read_written().select(key, "fact_id"), screened, key
    ).distinct()
    changes_with_ids = screened.join(existing_ids, key, "left")
    dates = transform.select_dates(screened.filter(upsert_condition), kind.day)
    with scratch_scope(warehouse.spark):
        staged, first_id, _ = run_concurrently(
            warehouse.spark,
            partial(
                stage_for_numbering,
                changes_with_ids,
                where=f"fact_id is null and {upsert_condition}",
            ),
            partial(next_id, facts.read_written(), "fact_id"),
            partial(load.store_dates, warehouse, dates),
        )
        matched_changes = staged.others.filter("fact_id is not null")
        changes = staged.numbered("fact_id", first_id).unionByName(matched_changes)
        merge_source = transform.with_date_key(
            changes, warehouse[schema.DIM_DATE].read(), kind.day
        )
        facts.merge(merge_source, label, delete_where=DELETE_CONDITION)


def merge_validated_changes(
    warehouse: Store, kind: load.FactLoadSpec, screened: DataFrame, label: str
) -> None:
    """Merge materialized, validated changes into a fact table and its quarantine table."""
    run_concurrently(
        warehouse.spark,
        partial(merge_facts, warehouse, kind, screened, label),
        partial(merge_quarantine, warehouse[kind.quarantine], screened, label),
    )
