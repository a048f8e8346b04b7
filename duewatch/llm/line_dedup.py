"""Line deduplication by winnowing, in built-in functions.

Of every window of consecutive line hashes, the smallest is a fingerprint (Schleimer, Wilkerson and
Aiken, 2003). Two equal runs of a window's length are sure to select the same line, so it is enough
to join the selected positions, about half of all, and to extend those that match both ways.

A line can be a whole paragraph, so a run that is shorter than a window but has enough words is
always a fingerprint, and so is a whole text that is shorter than a window.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_max,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    element_at,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from duewatch.llm.frames import annotate, let, stage

WHITE_SPACE = " \t\v\f\r"


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 8
) -> DataFrame:
    """Delete from ``text`` every run of lines that has occurred before.

    A run has at least ``min_lines`` lines or at least ``min_words`` words, which white space parts.
    A text with less than both goes if it has occurred before as a whole text.

    Before means in a document with a smaller ``doc_id``, or wholly earlier in the same text, and
    is judged on the input. Lines are compared without the white space around them. Blank lines do
    not count or interrupt a run, and go if they lie within one. Adds ``n_lines`` (of the input,
    blank ones included) and ``removed_lines`` (their numbers from 0, ascending).

    A null text stays null and has no lines; an empty one stays as it is. A text of any length is
    searched whole. Rows without an id stay as they are and remove nothing elsewhere. Rows that
    share an id count as one document: none is before another, and all lose the same line numbers.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("A run has at least one line and one word.")
    texts = stage(_hash_lines(docs.filter(col("doc_id").isNotNull()), min_words))
    positions = stage(_select_fingerprints(texts, min_lines))
    shared = stage(positions.groupBy("fingerprint").count().filter(col("count") > 1))
    windows = _expand_to_windows(
        positions.join(shared, "fingerprint", "left_semi"), min_lines
    )
    runs = stage(
        windows.unionByName(_find_short_runs(texts, min_lines, min_words)).select(
            "doc_id",
            col("run.hash").alias("hashes"),
            array_min("run.number").alias("first_line"),
            array_max("run.number").alias("last_line"),
        )
    )

    # Each run meets only the first of its kind, so that copies never pair up with each other.
    kinds = runs.groupBy("hashes").agg(
        F.min(struct("doc_id", "last_line")).alias("first"), count("*").alias("count")
    )
    firsts = stage(kinds.filter(col("count") > 1).drop("count"))
    start = struct("doc_id", col("first_line").alias("last_line"))
    later = runs.join(firsts, "hashes").filter(start > col("first"))
    lines = flatten(collect_set(sequence("first_line", "last_line")))
    removed = later.groupBy("doc_id").agg(
        sort_array(array_distinct(lines)).alias("lines")
    )
    return annotate(
        docs,
        col("doc_id"),
        removed,
        lambda found: _line_removal_columns(found["lines"]),
    )


def _hash_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Each text's non-blank ``lines``: their hash, number, and words counted to ``min_words``."""

    def hashed(line: Column, number: Column) -> Column:
        n_words = size(split(line, f"[{WHITE_SPACE}]+", min_words))
        return struct(
            xxhash64(line).alias("hash"),
            number.alias("number"),
            n_words.alias("n_words"),
        )

    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(WHITE_SPACE)))
    numbered = transform(trimmed, hashed)
    filled = F.filter(numbered, lambda line: line["hash"] != xxhash64(lit("")))
    return docs.select("doc_id", filled.alias("lines"))


def _select_fingerprints(texts: DataFrame, window: int) -> DataFrame:
    """Each selected line's ``fingerprint``, with the lines ``around`` it that a window reaches."""

    def winnow(lines: Column) -> Column:
        def smallest(start: Column) -> Column:
            hashes = F.slice(lines, start, window)["hash"]
            return start - 1 + array_position(hashes, array_min(hashes)).cast("int")

        def selected(at: Column) -> Column:
            first = greatest(at - window + 1, lit(1))
            return struct(
                element_at(lines, at)["hash"].alias("fingerprint"),
                F.slice(lines, first, at + window - first).alias("around"),
            )

        minima = transform(sequence(lit(1), size(lines) - window + 1), smallest)
        return when(size(lines) >= window, transform(array_distinct(minima), selected))

    return texts.select("doc_id", inline(winnow(col("lines"))))


def _expand_to_windows(positions: DataFrame, window: int) -> DataFrame:
    """Every way to extend a position backward and forward to a window that selects it.

    A longer match is a chain of such windows, and their union restores it.
    """
    starts = sequence(lit(1), size("around") - window + 1)
    run = explode(transform(starts, lambda start: F.slice("around", start, window)))
    return (
        positions.select("doc_id", "fingerprint", run.alias("run"))
        .filter(array_min("run.hash") == col("fingerprint"))
        .drop("fingerprint")
    )


def _find_short_runs(texts: DataFrame, window: int, min_words: int) -> DataFrame:
    """Every ``run`` shorter than a window that has ``min_words`` words or is a whole text."""
    n_lines = size("lines")

    def counts(run: Column) -> Column:
        n_words = aggregate(run["n_words"], lit(0), lambda a, b: a + b)
        return (n_words >= min_words) | (size(run) == n_lines)

    def of_width(width: Column) -> Column:
        starts = sequence(lit(1), n_lines - width + 1)
        return F.filter(
            transform(starts, lambda start: F.slice("lines", start, width)), counts
        )

    widest = least(n_lines, lit(window - 1))
    runs = when(widest > 0, flatten(transform(sequence(lit(1), widest), of_width)))
    return texts.select("doc_id", explode(runs).alias("run"))


def _line_removal_columns(removed: Column) -> dict[str, Column]:
    def rest(lines: Column) -> Column:
        numbers = array_except(sequence(lit(0), size(lines) - 1), removed)
        return concat_ws("\n", transform(numbers, lambda number: lines[number]))

    breaks = octet_length("text") - octet_length(replace("text", lit("\n")))
    shortened = let(split("text", "\n"), rest)
    return {
        "text": when(removed.isNull(), col("text")).otherwise(shortened),
        "n_lines": coalesce(breaks + 1, lit(0)).cast("bigint"),
        "removed_lines": coalesce(removed, array()),
    }
