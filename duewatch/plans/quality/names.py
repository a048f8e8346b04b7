"""Standardize the spelling of city, state, carrier, mode and status values."""

import unicodedata
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    trim,
    when,
)

from duewatch.operators.skew import Lookup
from duewatch.plans.in_service import InputResolver
from duewatch.sources import tables
from duewatch.sources.inputs import LANE, ROUTE
from duewatch.sources.scratch import materialize
from duewatch.sources.warehouse import Warehouse

# The kind of name each column holds. Spelling counts are pooled across columns of the same kind.
NAME_KINDS = {
    **dict.fromkeys(ROUTE, "city"),
    **dict.fromkeys(LANE, "state"),
    "carrier": "carrier",
    "shipping_mode": "mode",
    "delivery_status": "status",
}


def find_misspellings(shipments: DataFrame) -> DataFrame:
    """Map each non-canonical ``spelling`` of a ``kind`` to its most frequent form, ``repaired``.

    Spellings match if they differ only in surrounding spaces, Unicode form and case. Ties are
    broken by ascending code point order, and blank strings map to null.
    """
    name_structs = (
        struct(lit(kind).alias("kind"), col(column).alias("spelling"))
        for column, kind in NAME_KINDS.items()
    )
    counts = (
        shipments.select(inline(array(*name_structs)))
        .groupBy("kind", "spelling")
        .count()
    )
    spellings = materialize(
        counts.dropna().withColumn("name", _folded(trim("spelling")))
    )
    most_frequent = min_by("spelling", struct(-col("count"), "spelling")).alias(
        "repaired"
    )
    canonical = (
        spellings.filter(col("name") != "").groupBy("kind", "name").agg(most_frequent)
    )
    return (
        spellings.join(canonical, ["kind", "name"], "left")
        .filter(~col("spelling").eqNullSafe(col("repaired")))
        .select("kind", "spelling", "repaired")
    )


def repair_names(shipments: DataFrame) -> DataFrame:
    """Deduplicate rows, standardize names and count each row's changes in ``repaired_values``."""
    df = materialize(shipments.distinct()).withColumn("repaired_values", lit(0))
    repairs = Lookup.derived(find_misspellings(df), ["spelling"])
    is_misspelt = isnotnull("kind")
    for column, kind in NAME_KINDS.items():
        mapping = repairs.rows.filter(col("kind") == kind).withColumnRenamed(
            "spelling", column
        )
        updates = {
            column: when(is_misspelt, col("repaired")).otherwise(col(column)),
            "repaired_values": col("repaired_values") + is_misspelt.cast("int"),
        }
        joined = replace(repairs, rows=mapping, key=(column,)).attach_to(df)
        df = joined.withColumns(updates).drop("kind", "repaired")
    return df.select(*shipments.columns, "repaired_values")


def _folded(spelling: Column) -> Column:
    """NFC-normalize and lowercase distinct spellings. Needs a UDF as Spark has no NFC support."""

    @arrow_udf("string")
    def normalize_text(texts: pa.Array) -> pa.Array:
        normalized = [
            unicodedata.normalize("NFC", text or "").lower()
            for text in texts.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    return normalize_text(spelling)


def shipment_name_repair(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write shipments with standardized names to Silver, leaving Bronze unchanged."""
    repaired = repair_names(
        InputResolver(spark, data_dir, warehouse).read("shipments_raw")
    )
    return (warehouse or Warehouse.scratch(spark)).overwrite(
        tables.REPAIRED_SHIPMENTS, repaired
    )
