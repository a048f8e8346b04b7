"""Jobs that run the corpus operators on a directory of tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from duewatch.llm.decontamination import flag_contamination
from duewatch.llm.language_model import LanguageModel
from duewatch.llm.line_dedup import remove_repeated_runs
from duewatch.llm.minhash import Similarity
from duewatch.llm.near_duplicates import near_duplicate_classes
from duewatch.llm.packing import pack_documents
from duewatch.llm.quality import BASE_RULES, judge_quality
from duewatch.llm.substring_dedup import remove_repeated_substrings
from duewatch.llm.token_files import read_token_files, write_token_files
from duewatch.llm.tokenizing import Vocabulary
from duewatch.sources.scratch import get_scratch_dir
from duewatch.sources.storage import create_temp_dir

# End-of-document token ids for packed sequences and token files, respectively.
PACKED_END_ID = 2
STORED_END_ID = 1

HELD_OUT_ONE_IN = 10


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir``, as a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens and return each piece with its checksum."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, Vocabulary.load(PACKED_END_ID)).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates by four-word shingles and mark one document per cluster as kept."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_classes(docs, Similarity(shingle_words=4))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to token files, read them back, and return their offsets and checksums."""
    output_dir = create_temp_dir(spark, get_scratch_dir(spark))
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, output_dir, Vocabulary.load(STORED_END_ID))
    checksum = crc32("token_ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def repeated_substring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents and summarize removals per document."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated runs of lines that cover three lines, eight words or the entire text."""
    deduplicated = remove_repeated_runs(read_table(spark, data_dir, "documents"))
    n_removed = size("removed_lines").cast("bigint").alias("n_removed_lines")
    return deduplicated.select("doc_id", "n_lines", n_removed, "removed_lines", "text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules; ``base_failed`` flags texts that are too short or too repetitive."""
    base_rule_names = lit([rule.name for rule in BASE_RULES])
    return judge_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        "failed_rules",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a suffix-tree language model.

    About 10% of the documents, plus any with a null id, are held out from training.
    """
    hash_bucket = crc32(col("doc_id").cast("string").cast("binary")) % HELD_OUT_ONE_IN
    is_held_out = coalesce(hash_bucket == 0, lit(True))
    docs = read_table(spark, data_dir, "documents")
    model = LanguageModel.fit(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and list the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    flagged = flag_contamination(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "n_leaked_words", "item_ids")
