"""Test that every operator handles empty input and column name collisions."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from duewatch.llm.decontamination import flag_contamination
from duewatch.llm.language_model import SuffixTreeConfig, LanguageModel
from duewatch.llm.licenses import scan_licenses
from duewatch.llm.line_dedup import remove_repeated_runs
from duewatch.llm.near_duplicates import near_duplicate_classes
from duewatch.llm.packing import pack_documents
from duewatch.llm.quality import judge_quality
from duewatch.llm.substring_dedup import remove_repeated_substrings
from duewatch.llm.token_files import read_token_files, write_token_files
from duewatch.llm.tokenizing import Vocabulary
from duewatch.llm.url_filter import classify_urls
from duewatch.sources.literals import create_literal_df
from duewatch.sources.scratch import get_scratch_dir
from duewatch.sources.storage import create_temp_dir
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    CLASHING_NAMES,
    documents,
    generate_prose,
    with_clashing_columns,
)


def urls_judged(docs: DataFrame) -> DataFrame:
    schema = "host string, path string, verdict string"
    return classify_urls(
        docs, create_literal_df(docs.sparkSession, schema, [("test", "/1", "block")])
    )


def through_files(docs: DataFrame) -> DataFrame:
    output_dir = create_temp_dir(docs.sparkSession, get_scratch_dir(docs.sparkSession))
    write_token_files(docs, output_dir, Vocabulary.load(1))
    return read_token_files(docs.sparkSession, output_dir)


def leaks_flagged(docs: DataFrame) -> DataFrame:
    return flag_contamination(
        docs, docs.filter("doc_id = 1").withColumn("item_id", lit(1))
    )


ANNOTATING_OPERATORS = {
    "licenses": scan_licenses,
    "urls": urls_judged,
    "substrings": remove_repeated_substrings,
    "lines": remove_repeated_runs,
    "quality": judge_quality,
    "leaks": leaks_flagged,
}
NEW_TABLE_OPERATORS = {
    "packing": lambda docs: pack_documents(docs, Vocabulary.load(2)),
    "classes": near_duplicate_classes,
    "files": through_files,
    "scores": lambda docs: LanguageModel.fit(docs, SuffixTreeConfig(depth=1)).score(
        docs
    ),
}


@pytest.mark.parametrize("name", ANNOTATING_OPERATORS | NEW_TABLE_OPERATORS)
def test_handles_empty_input_and_column_name_collisions(spark, name):
    operator = (ANNOTATING_OPERATORS | NEW_TABLE_OPERATORS)[name]
    text = f"{generate_prose(1, 60)}\nReleased under the MIT License."
    docs = documents(spark, [(1, text), (2, f"{text} more"), (3, None)], 1).withColumns(
        {
            "path": concat(lit("a/"), "doc_id"),
            "url": concat(lit("x://a.test/"), "doc_id"),
        }
    )
    baseline_df = operator(docs)
    clashing_df = operator(with_clashing_columns(docs))
    assert_same_rows(clashing_df.select(baseline_df.columns), baseline_df)
    if name in ANNOTATING_OPERATORS:
        passthrough_cols = sorted(set(CLASHING_NAMES) - set(baseline_df.columns))
        assert {
            tuple(row[n] for n in passthrough_cols) for row in clashing_df.collect()
        } == {tuple(passthrough_cols)}

    empty_df = operator(docs.limit(0))
    assert (empty_df.dtypes, empty_df.collect()) == (baseline_df.dtypes, [])
