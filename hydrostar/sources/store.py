"""Crash-safe output tables with idempotent writes.

Overwriting Parquet in place loses the table when a job fails midway, and appending in place
duplicates rows on retry. Every write therefore goes to a new numbered directory, such as
``fact_consumption/000002-merge-reading_change_1``, and is committed by a ``_SUCCESS`` marker.
Files are never modified or deleted, and a merge writes only the affected rows. The current snapshot
is a single SQL query over those directories, which can also be registered as a catalog view.
Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import takewhile
from os import PathLike
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.operators import bitmaps
from hydrostar.operators.integrity import apply_defaults
from hydrostar.operators.joins import fits_broadcast
from hydrostar.operators.keys import ROW_BITS, count_in_task
from hydrostar.sources.schema import ID, TableSpec
from hydrostar.sources.scratch import resolve_hadoop_path, new_session_path

# Tombstone flag, set only by merges: true for a deleted key, false for an upserted row.
DELETED = "_deleted"
WRITES_PER_COMPACTION = 16
# Every table version stays on disk, so use strong compression unless the session sets a codec.
DEFAULT_CODEC = "zstd"

_FULL_LOADS = ("replace", "numbered")
_FOLDER = re.compile(
    r"(\d+)-(replace|numbered|append|merge|partition|compact)-([\w.-]*)"
)
_OFFSETS = "_task bigint, _offset bigint"
_VIEW_MARK = "_view-"

# Maps a Parquet directory and its schema to a relation for a SQL FROM clause.
Relation = Callable[[str, str], str]


class Write(NamedTuple):
    """A single write directory of a table. ``label`` identifies its batch, run or partition.

    For a compaction, the label is the number of the first write it covers.
    """

    number: int
    kind: str
    label: str

    @property
    def folder(self) -> str:
        return f"{self.number:06d}-{self.kind}-{self.label}"

    @property
    def since(self) -> int:
        return int(self.label) if self.kind == "compact" else self.number


class Table:
    """A Parquet table with a declared schema. Reads return no rows until the first commit."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec

    def writes(self) -> list[Write]:
        """List committed writes from the last full load on, oldest first, excluding compactions."""
        return [write for write in self._history() if write.kind != "compact"]

    def live(self) -> list[Write]:
        """List the active writes that make up the current snapshot."""
        return _get_active_writes(self._history())

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.writes())

    def has(self, label: str) -> bool:
        """Return whether a write with this label is committed, so that a retry can skip it."""
        return any(write.label == label for write in self.writes())

    def read(self, before: Write | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the given write."""
        history = [
            write for write in self._history() if before is None or write < before
        ]
        return self._resolve(history).drop(DELETED)

    def read_before(self, label: str) -> DataFrame:
        """Read the snapshot preceding the labeled write, or the current one if not committed."""
        return self.read(
            next((write for write in self.writes() if write.label == label), None)
        )

    def read_with_history(self) -> DataFrame:
        """Read the current snapshot, with ``was_merged`` flagging rows written by a merge."""
        rows = self._resolve(self._history())
        return rows.withColumn("was_merged", F.isnotnull(DELETED)).drop(DELETED)

    def read_loaded(self) -> DataFrame:
        """Read the last full load, ignoring later appends and merges."""
        return self._resolve(self.writes()[:1], versions=True).drop(DELETED)

    def read_written(self, label: str | None = None) -> DataFrame:
        """Read the rows written under a label, or else at least one version of each written key."""
        history = [write for write in self.writes() if write.label == label]
        return self._resolve(history if label else self._history(), versions=True).drop(
            DELETED
        )

    def holds(self, rows: DataFrame) -> bool:
        """Return whether the table matches ``rows`` by row count and checksum of shared columns."""
        shared_cols = ", ".join(
            f"`{name}`" for name in self.spec.columns if name in rows.columns
        )
        digest = ("count(*)", f"bit_xor(xxhash64(string(struct({shared_cols}))))")
        return self.exists() and (
            self.read().selectExpr(*digest).first() == rows.selectExpr(*digest).first()
        )

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self.clear()

    def clear(self) -> None:
        """Truncate the table, leaving earlier write directories on disk."""
        self.replace(self.spec.empty(self.spark))

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``rows``."""
        self._commit(
            self._write("replace", label, self._typed(rows), self.spec.partition_by)
        )

    def replace_numbered(self, rows: DataFrame, label: str, where: str) -> DataFrame:
        """Overwrite the table with the rows matching ``where`` and return the rejected rows.

        The first column gets consecutive IDs from 1 in a single write with no shuffle: each task
        numbers its own rows, and per-task offsets are stored separately once all tasks finish.
        """
        id_col = next(iter(self.spec.columns))
        flagged = rows.withColumn("_aside", F.expr(f"if({where}, 0, 1)"))
        extra_cols = [name for name in flagged.columns if name not in self.spec.columns]
        typed = self._typed(
            flagged.withColumn(id_col, count_in_task("_aside = 0")), *extra_cols
        )
        # Accepted and rejected rows share files; partitioning them would add a sort to every task.
        folder = self._write("numbered", label, typed)
        written = self.spark.read.schema(typed.schema).parquet(folder)
        task = F.shiftright(id_col, ROW_BITS).alias("_task")
        offset_expr = "1 + sum(count) over (order by _task) - count as _offset"
        offsets = (
            written.filter("_aside = 0")
            .groupBy(task)
            .count()
            .selectExpr("_task", offset_expr)
        )
        offsets.write.parquet(_get_offsets_path(folder))
        self._commit(folder)
        return written.filter("_aside = 1").drop("_aside", id_col)

    def replace_partition(self, rows: DataFrame, partition_values: Sequence) -> None:
        """Overwrite the given partition with ``rows``, leaving other partitions unchanged."""
        label = ".".join(map(str, partition_values))
        self._commit(
            self._write("partition", label, self._typed(rows), self.spec.partition_by)
        )

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append rows, matching columns by name. No-op if the label is already committed."""
        self._add("append", label, self._typed(rows))

    def append_if_any(self, rows: DataFrame, label: str = "") -> None:
        """Like ``append``, but skip the write if ``rows`` is empty."""
        if not rows.isEmpty():
            self.append(rows, label)

    def merge(
        self, rows: DataFrame, label: str = "", delete_where: str = "false"
    ) -> None:
        """Upsert rows by key, and delete the keys of rows matching ``delete_where``.

        ``rows`` must be unique by key. No-op if the label is already committed.
        """
        self._add("merge", label, self._typed(rows, f"({delete_where}) as {DELETED}"))

    def register(self, namespace: str) -> None:
        """Register the table as a view in a catalog namespace, refreshed after every write."""
        filesystem, marker = resolve_hadoop_path(
            self.spark, f"{self.path}/{_VIEW_MARK}{namespace}"
        )
        filesystem.mkdirs(marker)
        self._refresh_views()

    def folder(self, write: Write) -> str:
        """Return the directory path of a write."""
        return f"{self.path}/{write.folder}"

    def superseded(self) -> list[str]:
        """List the directories that a retention policy may expire.

        These are all writes before the last full load, plus superseded compactions and partitions.
        """
        history = self._history()
        earlier = [write for write in self._list("*") if history and write < history[0]]
        replaced = {w for w in history if w.kind in ("compact", "partition")} - set(
            _get_active_writes(history)
        )
        return [self.folder(write) for write in (*earlier, *sorted(replaced))]

    def _history(self) -> list[Write]:
        writes = self._list("*/_SUCCESS")
        full_load_indices = [
            i for i, write in enumerate(writes) if write.kind in _FULL_LOADS
        ]
        return writes[max(full_load_indices, default=0) :]

    def _resolve(self, history: Sequence[Write], **options: bool) -> DataFrame:
        """Run ``_query`` on scans with explicit schemas to avoid schema inference."""
        if not history:
            return self.spec.empty(self.spark).withColumn(DELETED, F.lit(False))
        is_append_only = all(
            write.kind in ("replace", "append", "compact") for write in history
        )
        if is_append_only and not self.spec.partition_by:
            reader = self.spark.read.schema(f"{self.spec.ddl}, {DELETED} boolean")
            return reader.parquet(*map(self.folder, _get_active_writes(history)))
        scans: dict[str, DataFrame] = {}

        def register_scan(folder: str, schema: str) -> str:
            scans[name := f"scan{len(scans)}"] = self.spark.read.schema(schema).parquet(
                folder
            )
            return f"{{{name}}}"

        return self.spark.sql(self._query(history, register_scan, **options), **scans)

    def _query(
        self,
        history: Sequence[Write],
        relation: Relation,
        versions=False,
        removals=False,
    ) -> str:
        """Build snapshot SQL, optionally keeping all ``versions`` or tombstones (``removals``)."""
        active = _get_active_writes(history)
        merges = [
            write.number for write in history if write.kind == "merge" and not versions
        ]
        base_writes = list(
            takewhile(lambda write: not merges or write.number < merges[0], active)
        )
        columns = self.spec.names
        key = ", ".join(self.spec.key)

        def union_sql(writes: Sequence[Write]) -> str:
            return " union all ".join(
                self._select(write, active, relation) for write in writes
            )

        parts = (
            [f"select {columns}, {DELETED} from ({union_sql(base_writes)})"]
            if base_writes
            else []
        )
        if delta_writes := active[len(base_writes) :]:
            changes = union_sql(delta_writes)
            use_bitmap = self._suit_bitmap(delta_writes)
            latest = (
                _latest_versions_sql(changes, key, use_bitmap)
                if len(delta_writes) > 1
                else changes
            )
            tombstone_filter = "true" if removals else f"{DELETED} is not true"
            parts = [
                _unchanged_rows_sql(part, changes, key, use_bitmap) for part in parts
            ]
            parts.append(
                f"select {columns}, {DELETED} from ({latest}) where {tombstone_filter}"
            )
        return " union all ".join(parts)

    def _suit_bitmap(self, writes: Sequence[Write]) -> bool:
        """Return whether the writes are too large to broadcast but a bitmap of their IDs fits."""
        key = ", ".join(self.spec.key)
        if self.spec.columns.get(key) != ID:
            return False
        ids = self.spark.read.schema(f"{key} {ID}").parquet(*map(self.folder, writes))
        return not fits_broadcast(ids, ids) and _keys_fit_bitmap(
            self.spark, key, *ids.inputFiles()
        )

    def _select(self, write: Write, active: Sequence[Write], relation: Relation) -> str:
        folder = self.folder(write)
        exprs = {name: f"`{name}`" for name in self.spec.columns}
        hint = ""
        schema = f"{self.spec.ddl}, {DELETED} boolean"
        if write.kind == "numbered":
            # One offset per task. Grouping lets Spark eliminate the join if the ID is not selected.
            id_col = next(iter(exprs))
            offsets = relation(_get_offsets_path(folder), _OFFSETS)
            exprs[id_col] = f"_offset + (`{id_col}` & {2**ROW_BITS - 1})"
            hint = "/*+ broadcast(offsets) */"
            rows = (
                f"{relation(folder, f'{schema}, _aside int')} left join"
                f" (select _task, min(_offset) as _offset from {offsets} group by _task) offsets"
                f" on shiftright(`{id_col}`, {ROW_BITS}) = _task where _aside = 0"
            )
        else:
            rows = relation(folder, schema)
        if overwritten := [
            f"'{w.label}'" for w in active if w.kind == "partition" and w > write
        ]:
            partition = f"concat_ws('.', {', '.join(self.spec.partition_by)})"
            rows += f" where {partition} not in ({', '.join(overwritten)})"
        casts = [
            f"cast({exprs[n]} as {dtype}) as `{n}`"
            for n, dtype in self.spec.columns.items()
        ]
        deleted = (
            DELETED
            if write.kind in ("merge", "compact")
            else f"boolean(null) as {DELETED}"
        )
        return f"select {hint} {', '.join(casts)}, {deleted}, {write.number} as _at from {rows}"

    def _refresh_views(self) -> None:
        def relation_from_path(folder: str, schema: str) -> str:
            if self.spark.read.schema(schema).parquet(folder).inputFiles():
                filesystem, hadoop_path = resolve_hadoop_path(self.spark, folder)
                return f"parquet.`{filesystem.makeQualified(hadoop_path).toString()}`"
            return f"(select inline(cast(array() as array<struct<{schema}>>)))"

        for marker in self._names(f"{_VIEW_MARK}*"):
            view = f"{marker.removeprefix(_VIEW_MARK)}.{self.spec.name}"
            query = f"select {self.spec.names} from ({self._query(self._history(), relation_from_path)})"
            self.spark.sql(f"create or replace view {view} as {query}")

    def _typed(self, rows: DataFrame, *extra_exprs: str) -> DataFrame:
        return self.spec.select(apply_defaults(rows, self.spec), *extra_exprs)

    def _names(self, pattern: str) -> list[str]:
        filesystem, glob = resolve_hadoop_path(self.spark, f"{self.path}/{pattern}")
        paths = [
            status.getPath().toString() for status in filesystem.globStatus(glob) or ()
        ]
        return [path.removesuffix("/_SUCCESS").split("/")[-1] for path in paths]

    def _list(self, pattern: str) -> list[Write]:
        matches = map(_FOLDER.fullmatch, self._names(pattern))
        return sorted(
            Write(int(match[1]), match[2], match[3]) for match in matches if match
        )

    def _add(self, kind: str, label: str, rows: DataFrame) -> None:
        if not (label and self.has(label)):
            self._commit(self._write(kind, label, rows))
            self._compact()

    def _compact(self) -> None:
        """Compact the newest directories once enough of them cover the same number of writes.

        This tiered scheme keeps write amplification logarithmic and never rewrites a full load.
        Rows are sorted by key so that later batches can skip irrelevant files.
        """
        history = self._history()
        newest = [w for w in _get_active_writes(history) if w.kind not in _FULL_LOADS][
            -WRITES_PER_COMPACTION:
        ]
        batches = [write.number for write in history if write.kind != "compact"]
        sizes = [
            bisect(batches, w.number) - bisect(batches, w.since - 1) for w in newest
        ]
        if (
            len(newest) == WRITES_PER_COMPACTION
            and sizes[0] < WRITES_PER_COMPACTION * sizes[-1]
        ):
            rows = self._resolve(
                [w for w in history if w.since >= newest[0].since], removals=True
            )
            compacted = (
                rows.orderBy(*self.spec.key)
                if self.spec.key
                else rows.hint("rebalance")
            )
            self._commit(self._write("compact", str(newest[0].since), compacted))
            self._compact()

    def _write(
        self, kind: str, label: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        # Uncommitted directories keep their sequence number, so a retry needs no cleanup.
        write = Write(
            max((write.number for write in self._list("*")), default=0) + 1, kind, label
        )
        if not _FOLDER.fullmatch(write.folder):
            raise ValueError(
                f"a label may hold letters, digits, '_', '.' and '-': {label!r}"
            )
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        codec = self.spark.conf.get(
            "spark.sql.parquet.compression.codec", DEFAULT_CODEC
        )
        writer.parquet(
            self.folder(write), partitionBy=list(partition_by), compression=codec
        )
        return self.folder(write)

    def _commit(self, folder: str) -> None:
        filesystem, marker = resolve_hadoop_path(self.spark, f"{folder}/_SUCCESS")
        filesystem.create(marker).close()
        self._refresh_views()


def _unchanged_rows_sql(rows: str, changes: str, key: str, use_bitmap: bool) -> str:
    """Build SQL for rows whose key is not in ``changes``. A bitmap filter avoids shuffling them."""
    if use_bitmap:
        return bitmaps.filter_by_bitmap_sql(
            rows, bitmaps.bitmap_sql(changes, key), key, "anti"
        )
    return f"{rows} anti join ({changes}) using ({key})"


def _latest_versions_sql(versions: str, key: str, use_bitmap: bool) -> str:
    """Build SQL for the latest version per key. With a bitmap, only duplicate keys are shuffled."""
    if use_bitmap:
        key_expr = f"coalesce({key}, 0L)"
        duplicate_keys = bitmaps.duplicate_keys_sql(versions, key_expr, "_at")
        single_version = bitmaps.filter_by_bitmap_sql(
            versions, duplicate_keys, key_expr, "anti"
        )
        multi_version = bitmaps.filter_by_bitmap_sql(
            versions, duplicate_keys, key_expr, "semi"
        )
        return f"{single_version} union all {_latest_versions_sql(multi_version, key, False)}"
    rank = f"row_number() over (partition by {key} order by _at desc) as _age"
    return f"select * except (_age) from (select *, {rank} from ({versions})) where _age = 1"


@lru_cache(maxsize=32)
def _keys_fit_bitmap(spark: SparkSession, key: str, *files: str) -> bool:
    """Return whether the key bitmap can be broadcast. Safe to cache, as the files are immutable."""
    return bool(files) and bitmaps.can_broadcast(
        spark.read.schema(f"{key} {ID}").parquet(*files), key
    )


def _get_offsets_path(folder: str) -> str:
    table_path, _, name = folder.rpartition("/")
    return f"{table_path}/offsets/{name}"


def _get_active_writes(history: Sequence[Write]) -> list[Write]:
    active: list[Write] = []
    for write in history:
        while active and active[-1].since >= write.since:
            active.pop()
        if write.kind == "partition":
            active = [other for other in active if other[1:] != write[1:]]
        active.append(write)
    return active


class Store:
    """A directory of output tables, such as a warehouse or a landing zone."""

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.path}/{spec.name}", spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current snapshot of a table."""
        return self[spec].read()

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a result table using the schema of ``rows``, and read it back."""
        table = self[TableSpec(name, dict(rows.dtypes))]
        table.replace(rows)
        return table.read()

    def published(self, name: str) -> DataFrame:
        """Read a table written by ``publish``."""
        table = self[TableSpec(name, {})]
        if not table.exists():
            raise FileNotFoundError(f"nothing has been published at {table.path}")
        return self.spark.read.parquet(table.folder(table.writes()[0]))


Target = str | PathLike | Store | None


def open_store(spark: SparkSession, target: Target) -> Store:
    """Open the store at ``target``, or a temporary application-scoped store if it is None."""
    if isinstance(target, Store):
        return target
    return Store(spark, new_session_path(spark) if target is None else target)
