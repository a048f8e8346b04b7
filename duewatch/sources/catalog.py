"""Spark catalog operations for existing data files. Only metadata is modified."""

from collections.abc import Iterable
from dataclasses import dataclass
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import SparkSession

from duewatch.sources import storage

# Tables are written concurrently, and schema creation in the catalog is not atomic.
_SCHEMA_LOCK = Lock()


class SchemaLocationConflictError(ValueError):
    """Raised when a schema with the same name already exists at a different location."""


def ensure_schema(spark: SparkSession, schema: str, path: str) -> None:
    """Create the schema if it is missing, and raise if it exists at a different location."""
    with _SCHEMA_LOCK:
        if not spark.catalog.databaseExists(schema):
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {quote_sql_string(path)}"
            )
    location = spark.catalog.getDatabase(schema).locationUri
    if unquote(storage.qualify_path(spark, location)) != unquote(
        storage.qualify_path(spark, path)
    ):
        raise SchemaLocationConflictError(
            f"{schema} lies in {location}; use another prefix for {path}"
        )


def quote_sql_string(value: object) -> str:
    """Return the value as an escaped SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class CatalogEntry:
    """A catalog name that refers to an external table or a view, or is not yet registered."""

    spark: SparkSession
    name: str
    partition_by: str | None = None

    def exists(self) -> bool:
        """Return whether a table or view with this name exists."""
        return self.spark.catalog.tableExists(self.name)

    def is_view(self) -> bool:
        """Return whether the entry is a view."""
        return (
            self.exists() and self.spark.catalog.getTable(self.name).tableType == "VIEW"
        )

    def forget(self) -> None:
        """Drop the table or view from the catalog if it exists."""
        if self.exists():
            self.spark.sql(f"DROP {'VIEW' if self.is_view() else 'TABLE'} {self.name}")

    def become_table(self, schema_ddl: str, file_format: str, path: str) -> None:
        """Create an external table at ``path``. The name must not already be registered."""
        partition_clause = (
            f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} ({schema_ddl}) USING {file_format} {partition_clause} "
            f"LOCATION {quote_sql_string(path)}"
        )

    def become_view(self, query: str) -> None:
        """Create a view from ``query``, replacing any table or view with this name."""
        self.forget()
        self.spark.sql(f"CREATE VIEW {self.name} AS {query}")

    def partition(self, value: object) -> str:
        """Return the SQL partition spec for a partition value."""
        return f"PARTITION ({self.partition_by} = {quote_sql_string(value)})"

    def add_partitions(self, values: Iterable[object]) -> None:
        """Register the partitions, making their current files visible to readers."""
        partition_specs = " ".join(map(self.partition, values))
        self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_specs}")

    def hide_partitions(self, values: Iterable[object]) -> None:
        """Drop the partitions from the catalog without deleting their files."""
        partition_specs = ", ".join(map(self.partition, values))
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition_specs}")
