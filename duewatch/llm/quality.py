"""Threshold-based text quality rules, compiled into a single projection of built-in functions."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from duewatch.llm.frames import let, evaluate_once, temp_column_name
from duewatch.llm.stop_words import STOP_WORDS

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_exclamations",
    "n_stop_words",
    "n_doubled_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on one of ``COUNT_COLUMNS``, or on its ratio to another.

    A ratio with a zero denominator never fails. The rule is skipped for texts with fewer than
    ``from_words`` words, which are too short to evaluate reliably.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float = 0
    at_most: float = float("inf")
    from_words: int = 0

    def broken_by(self, counts: Column) -> Column:
        value = try_divide(counts[self.count], counts[self.per] if self.per else lit(1))
        return (counts["n_words"] >= self.from_words) & ~value.between(
            self.at_least, self.at_most
        )


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=10),
    QualityRule("repeated_passages", "n_repeat_words", per="n_words", at_most=0.2),
)

RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=2, at_most=15),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("exclamations", "n_exclamations", per="n_words", at_most=0.5),
    QualityRule(
        "few_stop_words", "n_stop_words", per="n_words", at_least=0.04, from_words=50
    ),
    QualityRule("doubled_words", "n_doubled_words", per="n_words", at_most=0.4),
    QualityRule("short_lines", "n_words", per="n_lines", at_least=2),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
)


def judge_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``failed_rules`` and ``kept`` to each document, without a shuffle.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points.
    A doubled word equals the preceding word. A repeat word is part of a word 5-gram that occurs
    more than once in the text. Blank lines are ignored, and a duplicate line equals an earlier one.
    Stop words match in lowercase or capitalized form, with an optional trailing comma or period.

    Each row is evaluated on its text alone, so duplicates and rows with a null id get no special
    handling. A null or empty text has zero counts and fails ``too_short``. Texts are evaluated in
    full with no length limit, and bounds are inclusive.
    """

    def apply_rules(counts: Column) -> Column:
        violations = (when(rule.broken_by(counts), rule.name) for rule in rules)
        failed_rules = array_compact(array(*violations).cast("array<string>"))
        return counts.withField("failed_rules", failed_rules)

    result_col = temp_column_name()
    result_expr = evaluate_once(
        let(_text_stats(coalesce("text", lit("")), stop_words), apply_rules)
    )
    columns = {name: col(result_col)[name] for name in (*COUNT_COLUMNS, "failed_rules")}
    columns["kept"] = size(columns["failed_rules"]) == 0
    return (
        docs.withColumn(result_col, result_expr).withColumns(columns).drop(result_col)
    )


def _text_stats(text: Column, stop_words: Collection[str]) -> Column:
    stop_word_variants = sorted(
        variant + punctuation
        for word in stop_words
        for variant in (word, word.capitalize())
        for punctuation in ("", ",", ".")
    )

    def compute_counts(words: Column, lines: Column) -> Column:
        without_exclamations = replace(text, lit("!"))
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_exclamations": octet_length(text) - octet_length(without_exclamations),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_doubled_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
        }
        return struct(
            *(counts[name].cast("bigint").alias(name) for name in COUNT_COLUMNS)
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: compute_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent. The sort is skipped when all n-grams are distinct.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = get(sorted_ngrams, i - 1)
            next_entry = get(sorted_ngrams, i + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        newly_covered = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(newly_covered, lit(0), lambda acc, x: acc + x)

    def compute_duplicate_coverage(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
        )
        n_covered = let(
            let(sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(ngrams)) < size(ngrams), n_covered)

    all_ngrams = transform(
        sequence(lit(1), size(words) - REPEAT_WINDOW + 1),
        lambda start: concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)),
    )
    return coalesce(
        when(size(words) >= REPEAT_WINDOW, let(all_ngrams, compute_duplicate_coverage)),
        lit(0),
    )
