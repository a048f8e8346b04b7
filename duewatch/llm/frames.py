"""DataFrame and column helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct

from duewatch.sources.scratch import get_scratch_dir
from duewatch.sources.storage import create_temp_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Catalyst may inline a named column into a lambda, which then recomputes it for every element.
    """
    return F.transform(array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap the value in a generator so downstream filters cannot inline and recompute it."""
    return explode(array(value))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary").alias("text")


def select_text_bytes(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and binary ``text``, the input format that Python tasks expect."""
    return docs.select(col("doc_id").cast("bigint").alias("doc_id"), text_bytes())


def total(rows: DataFrame, expr: Column) -> int:
    """Sum an expression over all rows, returning 0 for empty input."""
    return rows.agg(F.sum(expr)).first()[0] or 0


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().int}"


def annotate(
    rows: DataFrame,
    join_key: Column,
    annotations: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add ``build_columns(match)``, where ``match`` is the row's annotation struct or null.

    The first column of ``annotations`` must be unique and is joined to ``join_key``. This is a
    plain left join, so adaptive query execution can split skewed keys if ``annotations`` is staged.
    """
    key_col, *value_cols = annotations.columns
    left_key = key_col + temp_column_name()
    right_key = temp_column_name()
    match_col = temp_column_name()
    annotations = annotations.select(
        col(key_col).alias(right_key), struct(*value_cols).alias(match_col)
    )
    return (
        rows.withColumn(left_key, join_key)
        .join(annotations, col(left_key) == col(right_key), "left")
        .withColumns(dict(build_columns(col(match_col))))
        .drop(left_key, right_key, match_col)
    )


def apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that filters documents or edits their text, preserving other columns.

    Only ``doc_id`` and ``text`` are exposed, so columns it adds cannot overwrite the caller's.
    """
    row_col = temp_column_name()
    without_text = struct("*").withField("text", lit(""))
    transformed = transform(docs.select("doc_id", "text", without_text.alias(row_col)))
    with_new_text = col(row_col).withField("text", col("text"))
    return transformed.select(with_new_text.alias(row_col)).select(f"{row_col}.*")


def stage(rows: DataFrame) -> DataFrame:
    """Materialize the rows as Parquet in the shared scratch directory and read them back.

    The result survives executor loss, and upstream shuffle files are cleaned up immediately. Stage
    an aggregate before joining on its grouping key; otherwise Spark cannot split skewed join keys.
    """
    spark = rows.sparkSession
    path = f"{create_temp_dir(spark, get_scratch_dir(spark))}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)
