"""Parallel JDBC reads and writes for tables in a relational database."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from hydrostar.sources.schema import TIME, TableSpec


@dataclass(frozen=True)
class Database:
    """A JDBC database with its connection settings, identifier mapping and concurrency limit.

    ``options`` are passed to Spark's JDBC source (user, password and so on) and never printed.
    ``names`` maps declared table and column names to their physical names, where they differ.
    ``connections`` caps the concurrent read or write tasks per table. ``text_type`` overrides
    the SQL type of string columns for databases that need a type other than VARCHAR or TEXT.
    Creating tables without ``foreign_keys`` speeds up bulk inserts.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    names: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    text_type: str | None = None
    foreign_keys: bool = True

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Read a table with its declared column names and types, partitioned by key range."""
        key = spec.key[0]
        low, high = self._ask(
            spark, spec, f"MIN({self._quoted(key)})", f"MAX({self._quoted(key)})"
        )
        if low is None:
            return spec.empty(spark)
        df = spark.read.jdbc(
            self.url,
            self._own(spec.name),
            column=self._own(key),
            lowerBound=low,
            upperBound=high,
            numPartitions=self.connections,
            properties={
                "fetchsize": "10000",
                "preferTimestampNTZ": "true",
                **self.options,
            },
        )
        return spec.select(df.select(*map(self._own, spec.columns)).toDF(*spec.columns))

    def count(self, spark: SparkSession, spec: TableSpec) -> int:
        """Return a table's row count, computed in the database."""
        return self._ask(spark, spec, "COUNT(*)")[0]

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        """Insert rows in batches, using one transaction per task."""
        options = {
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self.options,
        }
        renamed_df = spec.select(df).toDF(*map(self._own, spec.columns))
        renamed_df.write.jdbc(self.url, self._own(spec.name), "append", options)

    def has(self, spark: SparkSession, spec: TableSpec) -> bool:
        """Return whether the table exists."""
        with self._statement(spark) as statement:
            try:
                statement.execute(f"SELECT 1 FROM {self._own(spec.name)} WHERE 1 = 0")
            except Py4JJavaError:
                return False
        return True

    def create(self, spark: SparkSession, spec: TableSpec) -> None:
        """Create a table with its declared constraints if it does not exist."""
        if not self.has(spark, spec):
            with self._statement(spark) as statement:
                statement.execute(self.create_statement(spec))

    def create_statement(self, spec: TableSpec) -> str:
        """Build the CREATE TABLE statement in standard SQL."""
        clauses = [self._column_definition(spec, name) for name in spec.columns]
        clauses.append(f"PRIMARY KEY ({', '.join(map(self._quoted, spec.key))})")
        clauses += [f"UNIQUE ({self._quoted(name)})" for name in spec.unique]
        clauses += [
            f"FOREIGN KEY ({self._quoted(name)}) REFERENCES {self._own(parent)}"
            for name, parent in spec.references.items()
            if self.foreign_keys
        ]
        return f"CREATE TABLE {self._own(spec.name)} ({', '.join(clauses)})"

    def _own(self, name: str) -> str:
        return self.names.get(name, name)

    def _quoted(self, column: str) -> str:
        return f'"{self._own(column)}"'

    def _column_definition(self, spec: TableSpec, name: str) -> str:
        dtype = spec.columns[name]
        length = spec.max_length.get(name)
        text_type = self.text_type or (f"VARCHAR({length})" if length else "TEXT")
        type_mapping = {
            "string": text_type,
            "double": "DOUBLE PRECISION",
            TIME: "TIMESTAMP",
        }
        sql_type = type_mapping.get(dtype, dtype.upper())
        return f"{self._quoted(name)} {sql_type}{' NOT NULL' if name in spec.required else ''}"

    def _ask(
        self, spark: SparkSession, spec: TableSpec, *aggregates: str
    ) -> list[int | None]:
        query = f"SELECT {', '.join(aggregates)} FROM {self._own(spec.name)}"
        with self._statement(spark) as statement:
            result = statement.executeQuery(query)
            result.next()
            values = [result.getObject(index + 1) for index in range(len(aggregates))]
        return [None if value is None else int(value) for value in values]

    @contextmanager
    def _statement(self, spark: SparkSession) -> Iterator[JavaObject]:
        # Use Spark's connection factory so that JDBC drivers added with --jars are found.
        sql = spark._jvm.org.apache.spark.sql
        scala_options = spark._jvm.PythonUtils.toScalaMap(dict(self.options))
        options = sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", scala_options
        )
        connection = (
            sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )
        try:
            yield connection.createStatement()
        finally:
            connection.close()
