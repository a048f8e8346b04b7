"""Change deduplication and SQL generation for merge-on-read views."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from duewatch.sources.tables import BATCH, DELETED, MergeRule


class Relation(NamedTuple):
    """A catalog table and its columns."""

    name: str
    columns: list[str]


def get_latest_sequences(rule: MergeRule, changes_df: DataFrame) -> DataFrame:
    """Return each key with its latest sequence values, or its earliest if ``keep_first`` is set."""
    agg_func = F.min if rule.keep_first else F.max
    agg_expr = agg_func(struct(*rule.key, *rule.sequence)).alias("won")
    return changes_df.groupBy(*rule.key).agg(agg_expr).select("won.*")


def drop_superseded_changes(
    rule: MergeRule, changes_df: DataFrame, compacted_keys_df: DataFrame
) -> DataFrame:
    """Drop changes that are superseded by a change already compacted into the table."""
    key = struct(*rule.key)
    sequence = struct(*rule.sequence)
    previous_df = compacted_keys_df.select(key.alias("_key"), sequence.alias("_rank"))
    is_superseded = (
        sequence >= col("_rank") if rule.keep_first else sequence < col("_rank")
    )
    return changes_df.join(
        previous_df, (key == col("_key")) & is_superseded, "left_anti"
    )


def build_deduplicated_changes_sql(rule: MergeRule, source_sql: str) -> str:
    """Build SQL that selects one change per key by the merge rule, as the struct column ``won``."""
    agg_func = "min_by" if rule.keep_first else "max_by"
    order_columns = ", ".join((*rule.sequence, BATCH))
    key_columns = ", ".join(rule.key)
    return f"SELECT {agg_func}(struct(*), struct({order_columns})) AS won FROM {source_sql} GROUP BY {key_columns}"


def build_merged_rows_sql(
    rule: MergeRule, changes: Relation, base: Relation | None
) -> str:
    """Build SQL that deduplicates the changes and applies them to the base table, if any.

    Only the changes are aggregated; base rows are just joined against them. A column missing from
    one side is null in that side's rows.
    """
    deduplicated_sql = build_deduplicated_changes_sql(rule, changes.name)
    if rule.in_place:
        # Joining on a field of the aggregated struct forces a separate shuffle on that side,
        # which Spark needs in order to split a skewed partition.
        select_list = ", ".join(
            f"IF(won IS NULL, kept.{name}, won.{name}) AS {name}"
            for name in base.columns
        )
        join_condition = " AND ".join(f"kept.{name} = won.{name}" for name in rule.key)
        return f"SELECT {select_list} FROM {base.name} AS kept LEFT JOIN ({deduplicated_sql}) ON {join_condition}"

    all_columns = dict.fromkeys((base.columns if base else []) + changes.columns)
    output_columns = [name for name in all_columns if name not in (BATCH, DELETED)]

    def build_select_list(relation: Relation, prefix: str) -> str:
        exprs = (
            prefix + name if name in relation.columns else "NULL"
            for name in output_columns
        )
        return ", ".join(
            f"{expr} AS {name}" for expr, name in zip(exprs, output_columns)
        )

    query = f"SELECT {build_select_list(changes, 'won.')} FROM ({deduplicated_sql})"
    if DELETED in changes.columns:
        query += f" WHERE NOT won.{DELETED}"
    if base:
        query += (
            f" UNION ALL SELECT {build_select_list(base, '')} FROM {base.name}"
            f" LEFT ANTI JOIN {changes.name} USING ({', '.join(rule.key)})"
        )
    return query
