"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from duewatch.sources.literals import create_literal_df

Row = tuple[int | None, str | None]

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sha", "vé", "ün", "dor", "pi", "ze", "qua")
FUNCTION_WORDS = ("the", "of", "and", "to", "in")

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "One  TWO\tthree",
    "ÉCOLE école İstanbul ß ΟΔΟΣ e\u0301 J\u030c no\u00a0break wide\u2003space \x1c \x85 😀 漢字",
    "it's 3.14, (really)... <|endoftext|> end<|endoftext|>. A'S zero\x00byte\x00\x00",
    "line one\r\nline one\r\n\r\nline one\n",
    "x" * 5000,
)

# Column names that the operators add or use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "a.b around block cell component_id contaminated content count directory found group hashes "
    "host item_ids kept kept_bytes key license lines n_bytes n_lines n_words owner payload pool "
    "position removed_lines row rule score seed spans start verdict weight whole word x"
).split()


def generate_prose(seed: object, n_words: int, words_per_line: int = 12) -> str:
    """Generate text that passes the quality rules and shares no passage with other seeds' text."""
    rng = random.Random(str(seed))
    words = [
        (
            rng.choice(FUNCTION_WORDS)
            if i % 4 == 1
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for i in range(n_words)
    ]
    lines = (words[i : i + words_per_line] for i in range(0, n_words, words_per_line))
    return "\n".join(map(" ".join, lines))


def substitute_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at ``positions`` with placeholders and return the text as a single line."""
    words = text.split()
    for i in positions:
        words[i] = f"other{tag}x{i}"
    return " ".join(words)


def assign_ids(texts: Iterable[str | None]) -> list[Row]:
    """Pair the texts with ascending IDs that start negative and exceed the 32-bit range."""
    return [((i - 2) * 3_000_000_019, text) for i, text in enumerate(texts)]


def documents(
    spark: SparkSession, rows: Sequence[Row], num_partitions: int = 3
) -> DataFrame:
    return create_literal_df(spark, "doc_id bigint, text string", rows).repartition(
        num_partitions
    )


def read_text_rows(data_dir: str, table_name: str = "documents") -> list[Row]:
    """Read an input table as (id, text) tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(table[0].to_pylist(), table["text"].to_pylist(), strict=True))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of ``CLASHING_NAMES``, with the column name as its value."""
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})
