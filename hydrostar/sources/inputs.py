"""Readers that load the input tables with their declared schemas from any supported source."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from functools import partial
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from hydrostar.session import run_concurrently
from hydrostar.sources.jdbc import Database
from hydrostar.sources.schema import INPUTS, TableSpec
from hydrostar.sources.store import Store


class Inputs(ABC):
    """Input tables accessed by name, as in ``tables["reading"]``.

    Each table is opened once, so every step of a job sees the same files. A missing column or
    type mismatch raises when the table is opened, before the job can write anything.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened.setdefault(name, self._open(INPUTS[name]))
        return self._opened[name]

    def open_all(self, specs: Iterable[TableSpec]) -> None:
        """Open the given tables concurrently."""
        if pending := [spec.name for spec in specs if spec.name not in self._opened]:
            run_concurrently(
                self.spark, *[partial(self.__getitem__, name) for name in pending]
            )

    @abstractmethod
    def _open(self, spec: TableSpec) -> DataFrame:
        """Read a table with its declared columns and types."""

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        raise TypeError("only a folder of Parquet tables can be read as a stream")


class ParquetInputs(Inputs):
    """Input tables stored under ``folder``, each as a ``<table>.parquet`` file or directory."""

    def __init__(self, spark: SparkSession, folder: str | PathLike):
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")

    def _open(self, spec: TableSpec) -> DataFrame:
        # Infer the schema: with an explicit one, a missing column would silently read as nulls.
        df = self.spark.read.parquet(f"{self.folder}/{spec.name}.parquet")
        spec.verify(df)
        return df if df.columns == list(spec.columns) else df.select(*spec.columns)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        batch_df = self.spark.read.schema(INPUTS[name].ddl).parquet(
            f"{self.folder}/{name}.parquet"
        )
        # Opening the table validates its schema, which requires at least one file.
        schema_df = self[name] if batch_df.inputFiles() else batch_df
        reader = self.spark.readStream.schema(schema_df.schema)
        # By default Spark skips files more than a week older than the newest one it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob so that the path can match either a single file or a directory.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")


class LandedInputs(Inputs):
    """Input tables that ``extract_snapshot`` has copied into a store."""

    def __init__(self, store: Store):
        super().__init__(store.spark)
        self.store = store

    def _open(self, spec: TableSpec) -> DataFrame:
        table = self.store[spec]
        if not table.exists():
            raise FileNotFoundError(
                f"no finished copy of {spec.name} in {self.store.path}"
            )
        return table.read()


class DatabaseInputs(Inputs):
    """Input tables read from a relational database over JDBC."""

    def __init__(self, spark: SparkSession, database: Database):
        super().__init__(spark)
        self.database = database

    def _open(self, spec: TableSpec) -> DataFrame:
        return self.database.read(self.spark, spec)


class FrameInputs(Inputs):
    """Caller-supplied DataFrames, read from a catalog or any other format."""

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame]):
        super().__init__(spark)
        self.frames = frames

    def _open(self, spec: TableSpec) -> DataFrame:
        return spec.select(self.frames[spec.name])


Source = str | PathLike | Store | Database | Mapping[str, DataFrame] | Inputs


def open_inputs(spark: SparkSession, source: Source) -> Inputs:
    """Return the ``Inputs`` reader for any supported source type."""
    if isinstance(source, Inputs):
        return source
    if isinstance(source, Store):
        return LandedInputs(source)
    if isinstance(source, Database):
        return DatabaseInputs(spark, source)
    if isinstance(source, Mapping):
        return FrameInputs(spark, source)
    return ParquetInputs(spark, source)
