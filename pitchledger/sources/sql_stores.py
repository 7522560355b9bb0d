"""SQL table stores backed by the Spark catalog or a JDBC database."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass
from typing import Protocol

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when
from pyspark.sql.types import StringType, StructType

from pitchledger.runtime import resolve_run_folder
from pitchledger.sources import paths
from pitchledger.sources.tables import write_table

SETTINGS_PREFIX = "spark.pitchledger.store."
DEFAULT_DATABASE = "football_db"
# Bounded because keys include text columns and databases limit the length of indexed text.
JDBC_TEXT = "VARCHAR(512)"


@dataclass(frozen=True)
class TableDefinition:
    """A table's schema and constraints. The first column is the primary key.

    ``references`` maps each foreign key column to its parent table and that table's id column.
    """

    name: str
    schema: StructType
    natural_key: Sequence[str]
    references: Mapping[str, tuple[str, str]]

    def constraints(self, quote=str) -> list[str]:
        """Return the primary key, unique and foreign key constraints as standard SQL."""
        return [
            f"PRIMARY KEY ({quote(self.schema.names[0])})",
            f"UNIQUE ({', '.join(map(quote, self.natural_key))})",
            *(
                f"FOREIGN KEY ({quote(column)}) REFERENCES {quote(parent)} ({quote(parent_key)})"
                for column, (parent, parent_key) in self.references.items()
            ),
        ]


class SqlStore(Protocol):
    """A store of named SQL tables. Input DataFrames must have the id as their first column."""

    def has_table(self, name: str) -> bool:
        """Return whether the table exists."""

    def read(self, name: str) -> DataFrame:
        """Read the table as a DataFrame."""

    def create(self, table: TableDefinition) -> None:
        """Create an empty table with whichever constraints the store supports."""

    def replace(self, name: str, rows: DataFrame) -> None:
        """Create or replace the table with the schema and data of ``rows``."""

    def insert(self, name: str, rows: DataFrame) -> None:
        """Append rows, which may omit some of the table's columns."""

    def update(self, name: str, rows: DataFrame, ids_to_delete: DataFrame) -> None:
        """Update existing rows by id from ``rows``, and delete those in ``ids_to_delete``."""

    def recover(self, name: str) -> None:
        """Complete a table update left unfinished by an interrupted run."""


@dataclass(frozen=True)
class CatalogStore:
    """A Spark catalog database that writes its tables as Parquet under ``location``.

    Constraints are not enforced, so they are recorded in the table comment. An update rewrites the
    table's files.
    """

    spark: SparkSession
    database: str
    location: str

    def _table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def _new_table_path(self, name: str) -> str:
        location = paths.qualify_path(self.spark, self.location)
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :location",
            {"database": self.database, "location": location},
        )
        return f"{location}/{name}"

    def has_table(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._table(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self._table(name))

    def create(self, table: TableDefinition) -> None:
        path = self._new_table_path(table.name)
        comment = ", ".join(table.constraints())
        self.spark.catalog.createTable(
            self._table(table.name), path, "parquet", table.schema, comment
        )

    def replace(self, name: str, rows: DataFrame) -> None:
        path = self._new_table_path(name)
        rows.write.saveAsTable(self._table(name), "parquet", "overwrite", path=path)

    def insert(self, name: str, rows: DataFrame) -> None:
        rows.to(self.read(name).schema).write.insertInto(self._table(name))

    def _updates(self, name: str) -> tuple[str, int]:
        """Return the table's staging path prefix and the number of the last update started."""
        folder = f"{self.spark.catalog.getDatabase(self.database).locationUri}/staged-updates"
        update_numbers = paths.list_folder_numbers(self.spark, folder, f"{name}-")
        return f"{folder}/{name}-", max(update_numbers, default=0)

    def update(self, name: str, rows: DataFrame, ids_to_delete: DataFrame) -> None:
        target_df, (id_column, *columns) = self.read(name), rows.columns
        new_row = F.col("_new")
        assignments = {
            col: when(new_row.isNull(), F.col(col)).otherwise(new_row[col])
            for col in columns
        }
        merged_df = target_df.join(ids_to_delete, id_column, "left_anti").join(
            rows.select(id_column, struct(*columns).alias("_new")), id_column, "left"
        )
        prefix, last_update = self._updates(name)
        staging_path = f"{prefix}{last_update + 1}/rows"
        write_table(
            merged_df.withColumns(assignments).select(*target_df.columns), staging_path
        )
        paths.commit(self.spark, staging_path)
        self.recover(name)
        paths.remove(self.spark, staging_path)

    def recover(self, name: str) -> None:
        prefix, last_update = self._updates(name)
        update_path = f"{prefix}{last_update}"
        staging_path = f"{prefix}{last_update}/rows"
        if paths.is_committed(self.spark, staging_path) and not paths.is_committed(
            self.spark, update_path
        ):
            self.spark.read.parquet(staging_path).write.insertInto(
                self._table(name), overwrite=True
            )
            paths.commit(self.spark, update_path)


@dataclass(frozen=True)
class JdbcStore:
    """A database accessed with Spark's JDBC ``options``, using up to ``connections`` at a time.

    Changes are written in parallel to a staging table, then applied in a single transaction.
    """

    spark: SparkSession
    options: Mapping[str, str]
    connections: int = 8

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        )

    def _quoted(self, name: str) -> str:
        return self._dialect().quoteIdentifier(name)

    def _reader(self, name: str):
        return self.spark.read.format("jdbc").options(
            **self.options, dbtable=self._quoted(name)
        )

    def _transact(self, *statements: str) -> None:
        jvm = self.spark._jvm
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap({**self.options, "dbtable": "unused"})
        )
        with closing(
            self._dialect().createConnectionFactory(options).apply(-1)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    @contextmanager
    def _scratch_table(self, rows: DataFrame) -> Iterator[str]:
        name = f"scratch_{uuid.uuid4().hex}"
        self.replace(name, rows)
        table = self._quoted(name)
        id_column = self._quoted(rows.columns[0])
        try:
            self._transact(f"CREATE INDEX {name}_id ON {table} ({id_column})")
            yield table
        finally:
            self._transact(f"DROP TABLE {table}")

    def _says_not_found(self, error: JavaObject | None) -> bool:
        """Return whether the SQLException, which Spark may have wrapped, means a missing table."""
        sql_exception_class = self.spark._jvm.Class.forName("java.sql.SQLException")
        while error is not None and not sql_exception_class.isInstance(error):
            error = error.getCause()
        return error is not None and self._dialect().isObjectNotFoundException(error)

    def has_table(self, name: str) -> bool:
        try:
            self._reader(name).load()
        except Py4JJavaError as error:
            if self._says_not_found(error.java_exception):
                return False
            raise
        return True

    def read(self, name: str) -> DataFrame:
        """Read the table in parallel, range-partitioned on its first column (the id)."""
        unpartitioned_df = self._reader(name).load()
        id_column = unpartitioned_df.columns[0]
        table = self._quoted(name)
        column = self._quoted(id_column)
        bounds_query = (
            f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {table}"
        )
        reader = self.spark.read.format("jdbc").options(
            **self.options, query=bounds_query
        )
        min_id, max_id = reader.load().first()
        if min_id is None:
            return unpartitioned_df
        return self._reader(name).load(
            partitionColumn=id_column,
            lowerBound=min_id,
            upperBound=max_id,
            numPartitions=self.connections,
        )

    def _column_types(self, schema: StructType) -> dict[str, str]:
        return {
            self._quoted(field.name): (
                JDBC_TEXT
                if field.dataType == StringType()
                else field.dataType.simpleString()
            )
            for field in schema
        }

    def create(self, table: TableDefinition) -> None:
        columns = map(" ".join, self._column_types(table.schema).items())
        definitions = ", ".join([*columns, *table.constraints(self._quoted)])
        self._transact(f"CREATE TABLE {self._quoted(table.name)} ({definitions})")

    def replace(self, name: str, rows: DataFrame) -> None:
        writer = rows.write.format("jdbc").mode("overwrite").options(**self.options)
        writer.save(dbtable=self._quoted(name), numPartitions=self.connections)

    def insert(self, name: str, rows: DataFrame) -> None:
        columns = ", ".join(map(self._quoted, rows.columns))
        with self._scratch_table(rows) as staging:
            self._transact(
                f"INSERT INTO {self._quoted(name)} ({columns}) SELECT {columns} FROM {staging}"
            )

    def update(self, name: str, rows: DataFrame, ids_to_delete: DataFrame) -> None:
        table, key, *columns = map(self._quoted, (name, *rows.columns))
        with ExitStack() as stack:
            updates, deletes = (
                stack.enter_context(self._scratch_table(df))
                for df in (rows, ids_to_delete)
            )
            assignments = ", ".join(
                f"{column} = (SELECT n.{column} FROM {updates} n WHERE n.{key} = {table}.{key})"
                for column in columns
            )
            self._transact(
                f"DELETE FROM {table} WHERE {key} IN (SELECT {key} FROM {deletes})",
                f"UPDATE {table} SET {assignments} WHERE {key} IN (SELECT {key} FROM {updates})",
            )

    def recover(self, name: str) -> None:
        """Do nothing, since the database rolls back incomplete updates."""


def get_configured_store(
    spark: SparkSession, location: str | None = None, database: str = DEFAULT_DATABASE
) -> SqlStore:
    """Return the store configured by the session's ``spark.pitchledger.store.*`` settings.

    If ``jdbc.url`` is set, use that database and pass every ``jdbc.*`` setting as a JDBC option.
    Otherwise use the Spark catalog, which needs no server, with the configured database name or
    ``database`` as the fallback.
    """
    settings = _get_settings_with_prefix(spark.conf.getAll, SETTINGS_PREFIX)
    jdbc_options = _get_settings_with_prefix(settings, "jdbc.")
    if "url" in jdbc_options:
        return JdbcStore(spark, jdbc_options)
    database = settings.get("database", database)
    folder = resolve_run_folder(spark, database, location or settings.get("location"))
    return CatalogStore(spark, database, folder)


def _get_settings_with_prefix(
    settings: Mapping[str, str], prefix: str
) -> dict[str, str]:
    return {
        key[len(prefix) :]: value
        for key, value in settings.items()
        if key.startswith(prefix)
    }
