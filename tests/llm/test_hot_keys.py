"""Every shuffle join on a potentially skewed key is eligible for AQE skew join optimization.

AQE splits a skewed partition only if both sides of the join come directly from a shuffle.
Small tables hide ineligible joins, because Spark broadcasts one side instead.
"""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import concat, lit

from tests.llm.corpus import documents, generate_prose
from tests.llm.test_any_table import ANNOTATING_OPERATORS, NEW_TABLE_OPERATORS

OPERATORS = ANNOTATING_OPERATORS | NEW_TABLE_OPERATORS

# Join keys that identify a single document: its ID and the row ID assigned by the language model.
UNIQUE_ID_COLUMNS = ("doc_id", "row#")


def children(node) -> list:
    return [node.children().apply(i) for i in range(node.children().size())]


def find_unsplittable_keys(node) -> Iterator[str]:
    if node.nodeName() == "AdaptiveSparkPlan":
        node = node.initialPlan()
    if node.nodeName() in ("SortMergeJoin", "ShuffledHashJoin"):
        sides = (
            side.child() if side.nodeName() == "Sort" else side
            for side in children(node)
        )
        if any(side.nodeName() != "Exchange" for side in sides):
            yield node.leftKeys().mkString(", ")
    for child in children(node):
        yield from find_unsplittable_keys(child)


@pytest.mark.parametrize("name", sorted(OPERATORS.keys() - {"packing", "files"}))
def test_joins_on_non_unique_keys_support_skew_splitting(
    spark, set_conf, monkeypatch, name
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    unsplittable_keys = []
    original_write = DataFrameWriter.parquet

    def inspect_plan(df: DataFrame) -> None:
        unsplittable_keys.extend(
            find_unsplittable_keys(df._jdf.queryExecution().executedPlan())
        )

    def inspect_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        inspect_plan(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", inspect_and_write)
    text = f"{generate_prose(1, 60)}\nReleased under the MIT License."
    docs_df = documents(spark, [(1, text), (2, f"{text} more"), (3, None)]).withColumns(
        {
            "path": concat(lit("a/"), "doc_id"),
            "url": concat(lit("x://a.test/"), "doc_id"),
        }
    )
    inspect_plan(OPERATORS[name](docs_df))
    assert [
        key for key in unsplittable_keys if not key.startswith(UNIQUE_ID_COLUMNS)
    ] == []
