"""A common star schema interface for all reports, with or without a loaded warehouse.

A fact is a reading with non-null consumption and a matching meter, subscriber and neighborhood.
Only the dimension attributes that the caller requests are joined:

* subscriber: ``subscriber_id``, ``full_name``, ``tariff``, ``subscription_year``
* neighborhood: ``neighborhood_id``, ``neighborhood_name``, ``district``
* date: ``date_id``, ``read_on``, ``year``, ``month_index``, ``season_index``
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.functions.amounts import to_hundredths
from hydrostar.functions.calendar import month_index, season_index
from hydrostar.operators import zscore
from hydrostar.operators.groups import reduce_small_groups
from hydrostar.operators.joins import (
    SAMPLE_WEIGHT,
    SaltSpec,
    fits_broadcast,
    hash_lookup,
    lookup,
    sample_for_skew,
)
from hydrostar.operators.keys import stage_for_numbering
from hydrostar.operators.zscore import DEFAULT_THRESHOLD
from hydrostar.plans import transform
from hydrostar.sources import schema
from hydrostar.sources.inputs import Inputs, Source, open_inputs
from hydrostar.sources.jdbc import Database
from hydrostar.sources.schema import TableSpec
from hydrostar.sources.scratch import materialize
from hydrostar.sources.store import Store

_SUBSCRIBER_COLUMNS = ("full_name", "tariff", "subscription_year")
_NEIGHBORHOOD_COLUMNS = ("neighborhood_name", "district")
_OWNER_COLUMNS = (
    "subscriber_id",
    "neighborhood_id",
    *_SUBSCRIBER_COLUMNS,
    *_NEIGHBORHOOD_COLUMNS,
)
_OWNER_TABLES = (schema.METER, schema.SUBSCRIBER, schema.NEIGHBORHOOD)
_PERIOD_FUNCTIONS = {
    "year": F.year,
    "month_index": month_index,
    "season_index": season_index,
}
_DATE_COLUMNS = ("read_on", *_PERIOD_FUNCTIONS)


def _filter_attributes(
    attributes: Sequence[str], allowed: Collection[str]
) -> list[str]:
    return [name for name in allowed if name in attributes]


def _with_periods(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    period_exprs = {
        name: _PERIOD_FUNCTIONS[name]("read_on")
        for name in _filter_attributes(attributes, _PERIOD_FUNCTIONS)
    }
    return df.withColumns(period_exprs) if period_exprs else df


def _with_neighborhood(
    df: DataFrame,
    neighborhood: DataFrame,
    attributes: Sequence[str],
    salt: SaltSpec | None,
) -> DataFrame:
    lookup_df = neighborhood.select(
        "neighborhood_id", *_filter_attributes(attributes, _NEIGHBORHOOD_COLUMNS)
    )
    return lookup(df, lookup_df, "neighborhood_id", salt=salt)


def _with_subscriber(
    df: DataFrame,
    dim_subscriber: DataFrame,
    attributes: Sequence[str],
    salt: SaltSpec | None,
) -> DataFrame:
    lookup_df = dim_subscriber.select(
        "subscriber_id", *_filter_attributes(attributes, _SUBSCRIBER_COLUMNS)
    )
    return hash_lookup(df, lookup_df, "subscriber_id", salt=salt)


class Star(ABC):
    """Interface for reading facts and anomalies with their dimension attributes."""

    @abstractmethod
    def subscribers(self, *attributes: str) -> DataFrame:
        """Return subscribers that have a matching neighborhood."""

    @abstractmethod
    def facts(self, *attributes: str) -> DataFrame:
        """Return facts with ``reading_id``, ``consumption`` and its value in ``hundredths``."""

    @abstractmethod
    def totals(self, *group_cols: str) -> DataFrame:
        """Return each group's fact count ``n``, plus ``total`` and ``squares`` in hundredths."""

    @abstractmethod
    def facts_with(self, subscriber_lookup: DataFrame, *attributes: str) -> DataFrame:
        """Join facts to a lookup table that has at most one row per subscriber."""

    @abstractmethod
    def anomalies(self, *attributes: str) -> DataFrame:
        """Return one run's anomalies with rounded measures. ``anomaly_id`` can be requested too."""

    @abstractmethod
    def faults(self, *attributes: str) -> DataFrame:
        """Return faults that have a matching neighborhood, with ``duration_hours``.

        Date attributes are derived from the fault's start time.
        """

    @abstractmethod
    def salt(self, *attributes: str) -> SaltSpec:
        """Return a sample-based salting spec for joining facts on these attributes."""

    @abstractmethod
    def size(self) -> int:
        """Return an upper bound on the fact count that is cheap to compute."""

    def per_subscriber(
        self,
        facts: DataFrame,
        group_cols: Sequence[str],
        aggregations: Mapping[str, str],
    ) -> DataFrame:
        """Aggregate facts per subscriber and day or month, keeping task size bounded."""
        keys = list(dict.fromkeys(("subscriber_id", *group_cols)))
        return reduce_small_groups(
            facts, keys, aggregations, self.size(), self.salt("subscriber_id")
        )

    def _summed(self, moment_terms: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        if "subscriber_id" in group_cols and _filter_attributes(
            group_cols, ("date_id", "read_on", "month_index")
        ):
            moments = self.per_subscriber(
                moment_terms, group_cols, dict.fromkeys(zscore.MOMENT_COLUMNS, "sum")
            )
            return moments.select(*group_cols, *zscore.MOMENT_COLUMNS)
        return zscore.sum_moments(moment_terms, group_cols)

    def subscriber_totals(self) -> DataFrame:
        """Return each subscriber's moments over all facts from all of their meters."""
        return self.totals("subscriber_id")

    def baselines(self, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
        """Return one z-score baseline per subscriber."""
        return zscore.add_baseline_columns(self.subscriber_totals(), threshold).drop(
            "total", "squares"
        )

    def scored(
        self, *attributes: str, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Join each fact to its subscriber's baseline."""
        return self.facts_with(self.baselines(threshold), *attributes)

    def suspects(
        self, *attributes: str, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Like ``scored``, but may filter out facts that cannot be outliers."""
        return self.scored(*attributes, threshold=threshold)


class LiveStar(Star):
    """A star schema computed on the fly from the operational tables.

    ``reading`` and ``meter`` override those tables, for jobs that process changed readings or a
    subset of meters. ``dim_date`` supplies the stored date keys. Facts also include ``meter_id``.
    """

    def __init__(
        self,
        tables: Inputs,
        reading: DataFrame | None = None,
        meter: DataFrame | None = None,
        dim_date: DataFrame | None = None,
    ):
        self.tables = tables
        self._reading = reading
        self._meter = meter
        self._dim_date = dim_date

    def subscribers(self, *attributes: str) -> DataFrame:
        dim_subscriber = transform.build_subscriber_dimension(self.tables["subscriber"])
        salt = SaltSpec(dim_subscriber, "subscriber_id")
        enriched_df = _with_neighborhood(
            dim_subscriber, self.tables["neighborhood"], attributes, salt
        )
        return enriched_df.select(
            *_filter_attributes(("subscriber_id", *attributes), _OWNER_COLUMNS)
        )

    def owners(self, *attributes: str) -> DataFrame:
        """Return meters that have a matching subscriber and neighborhood.

        ``meter_type`` can also be requested as an attribute.
        """
        self.tables.open_all(_OWNER_TABLES)
        meter = self.tables["meter"] if self._meter is None else self._meter
        subscribers = transform.build_subscriber_dimension(
            self.tables["subscriber"]
        ).select(
            "subscriber_id",
            "neighborhood_id",
            *_filter_attributes(attributes, _SUBSCRIBER_COLUMNS),
        )
        joined_df = self._by_subscriber(meter, subscribers)
        salt = SaltSpec(subscribers, "meter_id")
        enriched_df = _with_neighborhood(
            joined_df, self.tables["neighborhood"], attributes, salt
        )
        return enriched_df.select(
            "meter_id", *_filter_attributes(attributes, (*_OWNER_COLUMNS, "meter_type"))
        )

    def facts(self, *attributes: str) -> DataFrame:
        return self._by_meter(self._measured(attributes), self.owners(*attributes))

    def totals(self, *group_cols: str, weight: str = "1L") -> DataFrame:
        """See ``Star.totals``. Each reading counts ``weight`` times; -1 subtracts it."""
        moment_terms = self._measured(group_cols).withColumns(
            zscore.moment_terms(weight)
        )
        meter_owners = self.owners(*group_cols)
        period_cols = _filter_attributes(group_cols, ("date_id", *_DATE_COLUMNS))
        # Meters have many readings per year or season, so pre-aggregate to shrink a shuffle join.
        is_coarse_grain = set(period_cols) <= {"year", "season_index"}
        if is_coarse_grain and not fits_broadcast(meter_owners, self.tables["meter"]):
            joined_df = zscore.sum_moments(
                moment_terms, ["meter_id", *period_cols]
            ).join(meter_owners, "meter_id")
        else:
            joined_df = self._by_meter(moment_terms, meter_owners)
        return self._summed(joined_df, group_cols)

    def size(self) -> int:
        return (
            self.tables["reading"] if self._reading is None else self._reading
        ).count()

    def facts_with(self, subscriber_lookup: DataFrame, *attributes: str) -> DataFrame:
        # Join the lookup table to the meters first, so the readings are joined only once.
        meter_owners = self._by_subscriber(
            self.owners("subscriber_id", *attributes), subscriber_lookup
        )
        return self._by_meter(self._measured(attributes), meter_owners)

    def anomalies(self, *attributes: str) -> DataFrame:
        # Join only the keys to the full set of readings. Look up other attributes for outliers only.
        neighborhood_cols = _filter_attributes(
            attributes, ("neighborhood_id", *_NEIGHBORHOOD_COLUMNS)
        )
        join_keys = (
            ["subscriber_id", "neighborhood_id"]
            if neighborhood_cols
            else ["subscriber_id"]
        )
        df = transform.flag_anomalies(self.scored(*join_keys)).drop(
            *zscore.BASELINE_COLUMNS
        )
        salt = self.salt(*join_keys)
        if "anomaly_id" in attributes:
            staged = stage_for_numbering(df)
            df = staged.numbered("anomaly_id")
            salt = SaltSpec(staged.chosen, "reading_id")
        if "date_id" in attributes:
            df = transform.with_date_key(df, self.dates(), transform.READING_DAY)
        if _filter_attributes(attributes, _NEIGHBORHOOD_COLUMNS):
            df = _with_neighborhood(df, self.tables["neighborhood"], attributes, salt)
        if _filter_attributes(attributes, _SUBSCRIBER_COLUMNS):
            dim_subscriber = transform.build_subscriber_dimension(
                self.tables["subscriber"]
            )
            df = _with_subscriber(df, dim_subscriber, attributes, salt)
        return _with_periods(df, attributes)

    def salt(self, *attributes: str) -> SaltSpec:
        def get_sampled_facts() -> DataFrame:
            return LiveStar(self.tables, sample_for_skew(self.tables["reading"])).facts(
                *attributes
            )

        return SaltSpec(get_sampled_facts, "reading_id", SAMPLE_WEIGHT)

    def faults(self, *attributes: str) -> DataFrame:
        faults = transform.with_duration(self.tables["fault"])
        faults_with_dates = _with_periods(
            faults.withColumn("read_on", F.expr(transform.FAULT_DAY)), attributes
        )
        return _with_neighborhood(
            faults_with_dates,
            self.tables["neighborhood"],
            attributes,
            SaltSpec(faults, "fault_id"),
        )

    def dates(self) -> DataFrame:
        """Return the supplied date dimension, or build the one an initial load would write."""
        if self._dim_date is not None:
            return self._dim_date
        event_dates = transform.get_event_dates(
            self.tables["reading"], self.tables["fault"]
        )
        return transform.build_date_dimension(event_dates)

    def _measured(self, attributes: Sequence[str]) -> DataFrame:
        if (reading := self._reading) is None:
            self.tables.open_all((schema.READING, *_OWNER_TABLES))
            reading = self.tables["reading"]
        df = reading.filter("consumption is not null").drop("register_value")
        if "date_id" in attributes:
            df = transform.with_date_key(df, self.dates(), transform.READING_DAY)
        return _with_periods(df, attributes).withColumn(
            "hundredths", to_hundredths("consumption")
        )

    def _by_meter(self, readings: DataFrame, table: DataFrame) -> DataFrame:
        salt = SaltSpec(self.tables["reading"], "reading_id")
        return hash_lookup(
            readings, table, "meter_id", row_bound=self.tables["meter"], salt=salt
        )

    def _by_subscriber(self, meters: DataFrame, table: DataFrame) -> DataFrame:
        row_bound = self.tables["subscriber"]
        salt = SaltSpec(self.tables["meter"], "meter_id")
        return lookup(meters, table, "subscriber_id", row_bound=row_bound, salt=salt)


class StoredStar(Star):
    """A star schema backed by warehouse tables.

    ``read`` loads a table, and ``read_run`` loads the anomalies of one detector run. If
    ``read_run`` is omitted, the run is identified by the latest ``detected_at`` timestamp.
    """

    def __init__(
        self,
        read: Callable[[TableSpec], DataFrame],
        read_run: Callable[[], DataFrame] | None = None,
    ):
        self.read = cache(read)
        self.read_run = read_run or self._last_detected
        self._subscriber_totals: DataFrame | None = None

    def subscribers(self, *attributes: str) -> DataFrame:
        dim_subscriber = self.read(schema.DIM_SUBSCRIBER)
        return self.described(
            dim_subscriber, _filter_attributes(attributes, _NEIGHBORHOOD_COLUMNS)
        )

    def facts(self, *attributes: str) -> DataFrame:
        return self.described(self._facts, attributes)

    def totals(self, *group_cols: str) -> DataFrame:
        moment_terms = self._facts.withColumns(zscore.moment_terms())
        columns_by_key = {
            "subscriber_id": _SUBSCRIBER_COLUMNS,
            "neighborhood_id": _NEIGHBORHOOD_COLUMNS,
            "date_id": _DATE_COLUMNS,
        }
        join_keys = [
            key
            for key, columns in columns_by_key.items()
            if _filter_attributes(group_cols, (key, *columns))
        ]
        if len(join_keys) == 1:
            moment_terms = zscore.sum_moments(moment_terms, join_keys)
        return self._summed(self.described(moment_terms, group_cols), group_cols)

    def size(self) -> int:
        return self._facts.count()

    def facts_with(self, subscriber_lookup: DataFrame, *attributes: str) -> DataFrame:
        return self._by_subscriber(self.facts(*attributes), subscriber_lookup)

    def suspects(
        self, *attributes: str, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        facts = self.facts(*attributes)
        baselines = self.baselines(threshold)
        if not fits_broadcast(baselines, self.read(schema.DIM_SUBSCRIBER)):
            facts = zscore.suspects(facts, baselines, "subscriber_id")
        return self._by_subscriber(facts, baselines)

    def _by_subscriber(
        self, facts: DataFrame, subscriber_lookup: DataFrame
    ) -> DataFrame:
        salt = self.salt("subscriber_id")
        if self._subscriber_totals is not None:
            salt = SaltSpec(self._subscriber_totals, "reading_id", weight="n")
        row_bound = self.read(schema.DIM_SUBSCRIBER)
        return hash_lookup(
            facts, subscriber_lookup, "subscriber_id", row_bound=row_bound, salt=salt
        )

    def subscriber_totals(self) -> DataFrame:
        """Materialize subscriber totals once, to reuse across thresholds and to detect hot keys."""
        if self._subscriber_totals is None:
            self._subscriber_totals = materialize(super().subscriber_totals())
        return self._subscriber_totals

    def salt(self, *attributes: str) -> SaltSpec:
        get_sampled_facts = partial(
            self.described, sample_for_skew(self._facts), attributes
        )
        return SaltSpec(get_sampled_facts, "reading_id", SAMPLE_WEIGHT)

    def anomalies(self, *attributes: str) -> DataFrame:
        return self.described(self.read_run(), attributes)

    def _last_detected(self) -> DataFrame:
        anomalies = self.read(schema.ANOMALY)
        return anomalies.filter(
            F.col("detected_at") == anomalies.selectExpr("max(detected_at)").scalar()
        )

    def faults(self, *attributes: str) -> DataFrame:
        return self.described(self.read(schema.FACT_FAULT), attributes)

    @cached_property
    def _facts(self) -> DataFrame:
        facts = self.read(schema.FACT_CONSUMPTION)
        return facts.withColumn("hundredths", to_hundredths("consumption"))

    def described(self, df: DataFrame, attributes: Sequence[str]) -> DataFrame:
        """Enrich warehouse rows with the requested dimension attributes."""
        salt = SaltSpec(df, "reading_id") if "reading_id" in df.columns else None
        if _filter_attributes(attributes, _DATE_COLUMNS):
            # Small enough to broadcast: at most one row per calendar day.
            dim_date = self.read(schema.DIM_DATE).selectExpr(
                "date_id", "date as read_on"
            )
            df = _with_periods(df.join(F.broadcast(dim_date), "date_id"), attributes)
        # The subscriber join is the most likely to shuffle, so run it while rows are still narrow.
        if _filter_attributes(attributes, _SUBSCRIBER_COLUMNS):
            df = _with_subscriber(
                df, self.read(schema.DIM_SUBSCRIBER), attributes, salt
            )
        if _filter_attributes(attributes, _NEIGHBORHOOD_COLUMNS):
            df = _with_neighborhood(
                df, self.read(schema.DIM_NEIGHBORHOOD), attributes, salt
            )
        return df


def run_label(run_number: int | None) -> str:
    """Return the write label for a detector run. An unnumbered run replaces all earlier runs."""
    return "run" if run_number is None else f"run_{run_number:d}"


def _read_warehouse_anomalies(warehouse: Store, run_number: int | None) -> DataFrame:
    """Read a completed run's anomalies, excluding subscribers that have since been deleted."""
    anomaly_table = warehouse[schema.ANOMALY]
    subscriber_table = warehouse[schema.DIM_SUBSCRIBER]
    completed_labels = [
        write.label for write in warehouse[schema.DETECTOR_RUN].writes()
    ]
    if run_number is not None and run_label(run_number) not in completed_labels:
        raise ValueError(
            f"detector run {run_number} has not finished in {warehouse.path}"
        )
    label = (
        completed_labels[-1]
        if completed_labels and run_number is None
        else run_label(run_number)
    )
    if label == run_label(None):
        anomalies = anomaly_table.read(
            next(
                (write for write in anomaly_table.writes() if write.kind == "append"),
                None,
            )
        )
    else:
        anomalies = anomaly_table.read_written(label)
    if not subscriber_table.exists():
        return anomalies
    subscriber_ids = subscriber_table.read().select("subscriber_id")
    return lookup(
        anomalies,
        subscriber_ids,
        "subscriber_id",
        "semi",
        salt=SaltSpec(anomalies, "reading_id"),
    )


def _read_database_anomalies(
    spark: SparkSession, database: Database, run_number: int | None
) -> DataFrame:
    """Read a completed run's anomalies, pushing its ID range filter down to the database."""
    runs = database.read(spark, schema.NUMBERED_RUN)
    matching_runs = (
        runs if run_number is None else runs.filter(F.col("run_number") == run_number)
    )
    run = matching_runs.orderBy(F.desc("run_number")).first()
    if run is None and run_number is not None:
        raise ValueError(f"detector run {run_number} has not finished in the database")
    if run is None or not run.rows_appended:
        return schema.ANOMALY.empty(spark)
    in_id_range = F.col("anomaly_id").between(run.first_anomaly_id, run.last_anomaly_id)
    return database.read(spark, schema.ANOMALY).filter(in_id_range)


def open_star(
    spark: SparkSession, source: Source, run_number: int | None = None
) -> Star:
    """Return a ``StoredStar`` if ``source`` is a loaded warehouse, otherwise a ``LiveStar``.

    Anomalies come from ``run_number``, or from the latest completed run by default.
    """
    if isinstance(source, Store) and source[schema.DIM_DATE].exists():
        return StoredStar(
            source.read, partial(_read_warehouse_anomalies, source, run_number)
        )
    if isinstance(source, Database) and source.has(spark, schema.NUMBERED_RUN):
        read_run = partial(_read_database_anomalies, spark, source, run_number)
        return StoredStar(partial(source.read, spark), read_run)
    if run_number is not None:
        raise ValueError("the source keeps no numbered detector runs")
    if isinstance(source, Database) and source.has(spark, schema.DIM_DATE):
        return StoredStar(partial(source.read, spark))
    return LiveStar(open_inputs(spark, source))
