"""Bronze, Silver and Gold tables stored under one root and registered in the Spark catalog.

Plain files have no transactions, so consistency relies on three rules. Data is read only if it has
a ``_SUCCESS`` marker. Full loads alternate between two directories, so the last successful load
stays active until the next is complete. Merges never rewrite a table: they add a partition of
changed rows, and the table is registered as a merge-on-read view over the last full load.
The cost of a merge therefore scales with the size of the changes, not the size of the table.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit
from pyspark.sql.types import StructType

from duewatch.sources import storage
from duewatch.sources.catalog import CatalogEntry, ensure_schema
from duewatch.sources.merged_view import (
    Relation,
    get_latest_sequences,
    build_merged_rows_sql,
    drop_superseded_changes,
    build_deduplicated_changes_sql,
)
from duewatch.sources.scratch import materialize, get_scratch_dir
from duewatch.sources.tables import ALL_TABLES, BATCH, Table

# Completeness checks depend on these options, so they override the session defaults.
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}

# A partitioned table is eligible for compaction if its average file size is below this.
SMALL_FILE_BYTES = 8 * 2**20


class IncompleteTableError(LookupError):
    """Raised when a table was never written or its last write did not finish."""


@dataclass
class Warehouse:
    """Tables stored at ``<root>/<layer>/<name>`` and named ``<schema_prefix>_<layer>.<name>``.

    Each root needs its own prefix, and each table supports one writer at a time. The files are the
    source of truth: a table missing from the session's catalog is registered on first use.
    """

    spark: SparkSession
    root: str
    schema_prefix: str = "logistics"
    file_format: str = "parquet"
    _claimed_layers: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        # The catalog has no working directory, so it would resolve a relative root incorrectly.
        self.root = storage.qualify_path(self.spark, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory for the session's lifetime."""
        root = storage.create_temp_dir(spark, get_scratch_dir(spark))
        return cls(spark, root, f"scratch_{uuid4().hex[:12]}")

    def name(self, table: Table) -> str:
        """Return the table's qualified name in the catalog."""
        return f"{self.schema_prefix}_{table.layer}.{table.name}"

    def path(self, table: Table) -> str:
        """Return the directory of the table's active version."""
        return self._folder(table, self._version(table)[0])

    def written_by(self, table: Table) -> str:
        """Return the writer name recorded with the table's last full load, if any."""
        return self._version(table)[1]

    def batches(self, table: Table) -> list[int]:
        """Return the active, committed batch numbers; -n is the compaction of batches up to n."""
        markers = storage.glob_paths(
            self.spark, f"{self.path(table)}/{BATCH}=*/_SUCCESS"
        )
        batch_numbers = sorted(
            int(re.search(r"=(-?\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )
        return batch_numbers[:1] + [
            number for number in batch_numbers[1:] if number > -batch_numbers[0]
        ]

    def exists(self, table: Table) -> bool:
        """Return whether the table has a committed write and can be read."""
        if table.partition_by == BATCH:
            return bool(self.batches(table))
        return self._is_loaded(table) or self._is_merged(table)

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows, with all merged changes applied."""
        if not self.exists(table):
            raise IncompleteTableError(
                f"{self.name(table)} has not been written completely"
            )
        self._register(table)
        return self.spark.table(self.name(table))

    def read_or_load(
        self, table: Table, build_df: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read the table, first creating it from ``build_df()`` if it does not exist."""
        return (
            self.read(table)
            if self.exists(table)
            else self.overwrite(table, build_df())
        )

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query after registering all existing tables in the catalog."""
        for table in filter(self.exists, ALL_TABLES):
            self._register(table)
        return self.spark.sql(query)

    def overwrite(self, table: Table, df: DataFrame, written_by: str = "") -> DataFrame:
        """Overwrite the table's data and schema, and return the new table.

        The previous version stays readable during the write and after a failure, so ``df`` may be
        derived from it.
        """
        return self._load(table, df, written_by)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows, creating the table if needed, and return the full table."""
        if self.exists(table):
            self._register(table)
        writer = df.write.options(**_WRITE_OPTIONS, path=self.path(table))
        writer.saveAsTable(
            self._entry(table).name, self.file_format, "append", table.partition_by
        )
        return self.read(table)

    def replace_partition(
        self, table: Table, partition_value: object, df: DataFrame
    ) -> DataFrame:
        """Overwrite one partition, even if ``df`` is empty, leaving other partitions untouched.

        The new files are staged and then swapped in, so a failed job leaves the old ones in place.
        """
        entry = self._entry(table)
        partition_column = table.partition_by
        df = materialize(df.select(*self.read(table).drop(partition_column).columns))
        if df.isEmpty():
            target = f"{entry.name} {entry.partition(partition_value)}"
            self.spark.sql(f"INSERT OVERWRITE {target} SELECT * FROM {{rows}}", rows=df)
        else:
            writer = df.withColumn(
                partition_column, lit(partition_value)
            ).write.partitionBy(partition_column)
            writer = writer.option("partitionOverwriteMode", "dynamic")
            writer.save(self.path(table), self.file_format, "overwrite")
            entry.add_partitions([partition_value])
        return self.read(table)

    def write_batch(self, table: Table, df: DataFrame, batch_no: int) -> None:
        """Write a batch partition, overwriting any existing batch with the same number."""
        batch_path = f"{self.path(table)}/{BATCH}={batch_no}"
        df.write.options(**_WRITE_OPTIONS).save(
            batch_path, self.file_format, "overwrite"
        )
        if self._entry(table).exists():
            self._entry(table).add_partitions([batch_no])
        else:
            self._register_files(table, df.schema)

    def merge(
        self, table: Table, changes_df: DataFrame, batch_no: int | None = None
    ) -> None:
        """Upsert rows using the table's merge rule; an optional is_deleted column marks deletes.

        All merges into a table must have the same columns. Streaming jobs pass their batch number
        so that replays are idempotent.
        """
        if batch_no is None:
            batch_no = max(self.batches(table.changes), default=-1) + 1
        if (rule := table.merge_rule).sequence and self.exists(table.folded):
            changes_df = drop_superseded_changes(
                rule, changes_df, self.read(table.folded)
            )
        self.write_batch(table.changes, changes_df, batch_no)
        self._register(table)

    def merged_keys(self, table: Table) -> DataFrame | None:
        """Return the keys and sequence values merged since the last overwrite, or None."""
        rule = table.merge_rule
        aux_tables = filter(self.exists, (table.changes, table.folded))
        key_dfs = [
            self.read(aux_table).select(*rule.key, *rule.sequence)
            for aux_table in aux_tables
        ]
        return reduce(DataFrame.union, key_dfs) if key_dfs else None

    def compact(self, table: Table) -> None:
        """Compact a table's changes, batches or small files to keep reads efficient.

        A base table is rewritten with its changes applied, so reads no longer need a join. The
        compacted keys, including deletes, are recorded so stale changes cannot undo newer ones.

        A streaming table's changes or appended rows are compacted into one batch. The latest batch
        is excluded because the stream may still replay it. Cleanup of the old batch files is left
        to the storage retention policy.

        A partitioned table with too many small files is rewritten into larger files.
        """
        if not self.exists(table):
            return
        if self._is_merged(table) and self._is_loaded(table):
            compacted_keys_df = get_latest_sequences(
                table.merge_rule, self.merged_keys(table)
            )
            self._load(
                table, self.read(table), self.written_by(table), compacted_keys_df
            )
        elif table.merge_rule or table.partition_by == BATCH:
            self._fold_batches(table)
        elif table.partition_by and self._is_scattered(table):
            rebalanced_df = self.read(table).hint("rebalance", col(table.partition_by))
            self._load(table, rebalanced_df, self.written_by(table))

    def _fold_batches(self, table: Table) -> None:
        batch_table = table.changes if table.merge_rule else table
        batches_to_compact = self.batches(batch_table)[:-1]
        if len(batches_to_compact) < 2:
            return
        self._register(table)
        source_sql = f"(SELECT * FROM {self.name(batch_table)} WHERE {BATCH} <= {batches_to_compact[-1]})"
        if table.merge_rule:
            compacted_df = self.spark.sql(
                build_deduplicated_changes_sql(table.merge_rule, source_sql)
            ).select("won.*")
        else:
            # Streams look up rows by the leading ID column, so sorting on it enables data skipping.
            compacted_df = self.spark.sql(f"SELECT * FROM {source_sql} ORDER BY 1")
        self.write_batch(batch_table, compacted_df.drop(BATCH), -batches_to_compact[-1])
        self._entry(batch_table).hide_partitions(batches_to_compact)

    def _is_scattered(self, table: Table) -> bool:
        partition_column = table.partition_by
        files_df = self.read(table).select(
            partition_column, "_metadata.file_path", "_metadata.file_size"
        )
        excess_files = count("*") - ceil(F.sum("file_size") / SMALL_FILE_BYTES)
        partition_stats_df = (
            files_df.distinct()
            .groupBy(partition_column)
            .agg(excess_files.alias("surplus"))
        )
        return (partition_stats_df.agg(F.sum("surplus")).first()[0] or 0) > 0

    def _load(
        self,
        table: Table,
        df: DataFrame,
        written_by: str,
        compacted_keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Write the next table version and commit it by creating a single marker file."""
        version = self._version(table)[0] + 1
        for target, source_df in ((table, df), (table.folded, compacted_keys_df)):
            if source_df is not None:
                writer = source_df.write.options(**_WRITE_OPTIONS).mode("overwrite")
                writer.save(
                    self._folder(target, version),
                    self.file_format,
                    None,
                    target.partition_by,
                )
        storage.touch(
            self.spark,
            f"{self._folder(table, version)}/_version/{version}-{written_by}",
        )
        aux_tables = (
            (table.loaded, table.changes, table.folded) if table.merge_rule else ()
        )
        for target in (table, *aux_tables):
            self._entry(target).forget()
        self._register_files(table, df.schema)
        return self.spark.table(self.name(table))

    def _version(self, table: Table) -> tuple[int, str]:
        """Return the version and writer name of the last committed load, or version 0 if none."""
        pattern = f"{self.root}/{table.layer}/{table.owner or table.name}/*/_version/*"
        markers = (
            path.rpartition("/")[2] for path in storage.glob_paths(self.spark, pattern)
        )
        versions = (marker.split("-", 1) for marker in markers)
        return max(
            ((int(version), written_by) for version, written_by in versions),
            default=(0, ""),
        )

    def _folder(self, table: Table, version: int) -> str:
        slot = "odd" if version % 2 else "even"
        return f"{self.root}/{table.layer}/{table.owner or table.name}/{slot}{table.subfolder}"

    def _is_loaded(self, table: Table) -> bool:
        return storage.exists(self.spark, f"{self.path(table)}/_SUCCESS")

    def _is_merged(self, table: Table) -> bool:
        return table.merge_rule is not None and self.exists(table.changes)

    def _entry(self, table: Table) -> CatalogEntry:
        layer = table.layer
        if layer not in self._claimed_layers:
            ensure_schema(
                self.spark, f"{self.schema_prefix}_{layer}", f"{self.root}/{layer}"
            )
            self._claimed_layers.add(layer)
        return CatalogEntry(self.spark, self.name(table), table.partition_by)

    def _register(self, table: Table) -> None:
        """Register the table as an external table, or as a view if it has merged changes."""
        entry = self._entry(table)
        if self._is_merged(table) and not entry.is_view():
            base = self._relation(table.loaded) if self._is_loaded(table) else None
            changes = self._relation(table.changes)
            entry.become_view(build_merged_rows_sql(table.merge_rule, changes, base))
        elif not entry.exists():
            self._register_files(table)

    def _register_files(self, table: Table, schema: StructType | None = None) -> None:
        """Register existing files as an external table, excluding uncommitted batches."""
        entry, path = self._entry(table), self.path(table)
        batches = self.batches(table) if table.partition_by == BATCH else None
        if schema is None:
            committed_path = f"{path}/{BATCH}={batches[0]}" if batches else path
            schema = self.spark.read.load(committed_path, self.file_format).schema
        schema_ddl = schema.toNullable().toDDL() + (
            f", {BATCH} BIGINT" if batches else ""
        )
        entry.become_table(schema_ddl, self.file_format, path)
        if batches:
            entry.add_partitions(batches)
        elif table.partition_by:
            self.spark.catalog.recoverPartitions(entry.name)

    def _relation(self, table: Table) -> Relation:
        return Relation(self.name(table), self.read(table).columns)
