"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. Every stage except the last preserves its input
columns, regardless of their names. All stages return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, octet_length, when

from duewatch.llm.decontamination import flag_contamination
from duewatch.llm.frames import apply_text_transform, temp_column_name, stage
from duewatch.llm.line_dedup import remove_repeated_runs
from duewatch.llm.near_duplicates import drop_near_duplicates
from duewatch.llm.packing import pack_documents
from duewatch.llm.quality import WORD_PATTERN, judge_quality
from duewatch.llm.queries import PACKED_END_ID, read_table
from duewatch.llm.tokenizing import Vocabulary


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, including null and empty texts. IDs are ignored."""
    return apply_text_transform(docs, lambda texts: judge_quality(texts).filter("kept"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines, and drop documents left with no words as a result.

    Null or empty texts and rows with a null ID pass through unchanged. Duplicate rows get the
    same edits. If an ``n_chars`` column exists, it is recomputed for modified texts.
    """
    is_emptied = (F.size("removed_lines") > 0) & ~coalesce(
        col("text").rlike(WORD_PATTERN), lit(True)
    )
    original_size_col = temp_column_name()
    size = octet_length("text")
    with_size = docs.withColumn(original_size_col, size)
    deduped = apply_text_transform(
        with_size, lambda texts: remove_repeated_runs(texts).filter(~is_emptied)
    )
    if "n_chars" in docs.columns:
        new_length = when(size < col(original_size_col), length("text"))
        n_chars = coalesce(new_length.cast(docs.schema["n_chars"].dataType), "n_chars")
        deduped = deduped.withColumn("n_chars", n_chars)
    return deduped.drop(original_size_col)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster, and one copy of each duplicate row.

    Null or empty texts and rows with a null ID are not clustered and are retained.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a benchmark passage. Null and empty texts are kept; IDs are ignored."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    is_clean = ~col("contaminated")
    return apply_text_transform(
        docs, lambda texts: flag_contamination(texts, benchmark).filter(is_clean)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4,096-token sequences. A null or empty text yields only the end token."""
    packed = pack_documents(docs, Vocabulary.load(PACKED_END_ID))
    return packed.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
