"""Answers to natural-language questions about the decisions.

No language model is used. Each question is parsed into one row of filters, and these rows are
joined to the decisions as a batch. Every answer states the filters that were applied.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    desc_nulls_last,
    explode,
    format_string,
    isnotnull,
    isnull,
    lit,
    nullif,
    row_number,
    size,
    try_divide,
    upper,
    when,
    zeroifnull,
)

from duewatch.functions.risk import recommended_action, severity
from duewatch.functions.values import is_fraction
from duewatch.plans.dashboards.current import LOGGED_SCORES, load_dashboard_decisions
from duewatch.plans.dashboards.readings import (
    LATE,
    ON_TIME,
    UNKNOWN,
    ParsedQuestion,
    parse_question,
)
from duewatch.plans.in_service import InputResolver
from duewatch.settings import LABEL, SCORE
from duewatch.sources.literals import create_literal_df
from duewatch.sources.warehouse import Warehouse

# Questions are parsed on the driver and broadcast, so larger batches are rejected entirely.
MAX_QUESTIONS = 10_000

_PARSED_QUESTION_SCHEMA = (
    "question_no bigint, question string, figure string, scope string, categories array<string>, "
    "outcomes array<string>, shipment_ids array<string>, least_score double, most_score double, "
    "grouped boolean, extreme int, top int"
)


def answer_questions(
    questions: Mapping[int, str | None], decisions: DataFrame
) -> DataFrame:
    """Answer each numbered question with one row per metric or listed shipment.

    A question without results gets one row explaining why; ``figure`` is null if it was rejected.
    ``value`` is the metric or the shipment's score, and ``answer`` states it as text. ``position``
    orders categories and top-N lists; other lists are unordered.
    ``decisions`` is scanned several times, so it should be a persisted table.
    """
    parsed = {
        number: parse_question(question) for number, question in questions.items()
    }
    rows = [(number, questions[number], *query) for number, query in parsed.items()]
    queries = create_literal_df(decisions.sparkSession, _PARSED_QUESTION_SCHEMA, rows)
    full_lists, *top_lists = _answer_list_questions(queries, parsed, decisions)
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    bounded = reduce(
        union_by_name, [_answer_metric_questions(queries, decisions), *top_lists]
    )
    others = queries.join(
        full_lists.select("question_no").distinct(), "question_no", "left_anti"
    )
    # Full lists grow with the decisions table. An outer join would shuffle each into one partition.
    answers = union_by_name(
        others.join(bounded, "question_no", "left"),
        full_lists.join(broadcast(queries), "question_no"),
    )
    fallback = when(isnull("figure"), col("scope")).otherwise(
        _format_answer(lit("none"))
    )
    return answers.select(
        "question_no",
        "question",
        "figure",
        "position",
        "risk_category",
        "shipment_id",
        "value",
        coalesce("answer", fallback).alias("answer"),
    )


def _join_matching_decisions(queries: DataFrame, decisions: DataFrame) -> DataFrame:
    """Join each decision to every question whose filters it matches."""
    filters = queries.withColumn("risk_category", explode("categories"))
    filters = broadcast(filters.withColumn("outcome", explode("outcomes")))
    outcome = (
        when(col(LABEL) == 1, LATE).when(col(LABEL) == 0, ON_TIME).otherwise(UNKNOWN)
    )
    matches_id = array_contains("shipment_ids", upper("shipment_id"))
    return (
        decisions.withColumn("outcome", outcome)
        .join(filters, ["risk_category", "outcome"])
        .filter(isnull("least_score") | (col(SCORE) >= col("least_score")))
        .filter(isnull("most_score") | (col(SCORE) <= col("most_score")))
        .filter((size("shipment_ids") == 0) | matches_id)
    )


def _format_answer(answer_text: Column, *scope_parts: Column) -> Column:
    scope = concat_ws(", ", *scope_parts, nullif("scope", lit("")))
    prefix = when(scope == "", "All shipments").otherwise(scope)
    return format_string("%s: %s.", prefix, answer_text)


def _answer_metric_questions(queries: DataFrame, decisions: DataFrame) -> DataFrame:
    def format_value(template: str, value: Column, default: str = "unknown") -> Column:
        return when(value.isNull(), default).otherwise(format_string(template, value))

    queries = queries.filter(col("figure") != "list")
    group_key = when(col("grouped"), col("risk_category")).otherwise("").alias("group")
    aggregates = (
        _join_matching_decisions(queries, decisions)
        .groupBy("question_no", group_key)
        .agg(
            F.count("*").alias("count"),
            avg(when(is_fraction(SCORE), col(SCORE))).alias("score"),
            avg(LABEL).alias("rate"),
        )
    )
    category = nullif("group", lit(""))
    count = zeroifnull("count")
    share = try_divide(count, lit(decisions.count()))
    score, rate = col("score"), col("rate")
    count_text = when(count == 1, "1 shipment").otherwise(
        format_value("%,d shipments", count)
    )
    metrics = {
        "count": (count, count_text),
        "share": (share, format_value("%.1f%% of all shipments", 100 * share)),
        "score": (score, format_value("mean score %.3f", score, "no valid score")),
        "rate": (
            rate,
            format_value(
                "%.1f%% of those delivered were late", 100 * rate, "no outcome yet"
            ),
        ),
    }
    action = format_value('recommended action "%s"', recommended_action(category))
    metrics["summary"] = (
        count,
        concat_ws(", ", *(text for _, text in metrics.values()), action),
    )
    value, answer_text = (
        coalesce(
            *(when(col("figure") == name, pair[i]) for name, pair in metrics.items())
        )
        for i in (0, 1)
    )
    window = Window.partitionBy("question_no")
    sort_key = col("extreme") * value
    groups = when(col("grouped"), col("categories")).otherwise(lit([""]))
    return (
        queries.withColumn("group", explode(groups))
        .join(aggregates, ["question_no", "group"], "left")
        .withColumn(
            "is_meant",
            (col("extreme") == 0) | (sort_key == F.max(sort_key).over(window)),
        )
        .filter("is_meant")
        .select(
            "question_no",
            row_number()
            .over(window.orderBy(severity("group").desc()))
            .alias("position"),
            category.alias("risk_category"),
            value.alias("value"),
            _format_answer(answer_text, concat(category, lit(" risk"))).alias("answer"),
        )
    )


def _answer_list_questions(
    queries: DataFrame, parsed: Mapping[int, ParsedQuestion], decisions: DataFrame
) -> list[DataFrame]:
    """Return the full lists, unsorted so they scale to any size, followed by each top-N list."""
    score = when(isnotnull(SCORE), format_string("score %.3f", SCORE)).otherwise(
        "no score"
    )
    answer_text = format_string(
        "%s is at %s risk (%s): %s.",
        "shipment_id",
        "risk_category",
        score,
        "recommended_action",
    )
    answer_cols = (col(SCORE).alias("value"), answer_text.alias("answer"))

    def list_shipments(query_filter: Column) -> DataFrame:
        matched = _join_matching_decisions(queries.filter(query_filter), decisions)
        return matched.select(
            "question_no", "risk_category", "shipment_id", *answer_cols
        )

    sort_cols = (desc_nulls_last("value"), "shipment_id")
    position = row_number().over(Window.partitionBy("question_no").orderBy(*sort_cols))
    top_lists = (
        list_shipments(col("question_no") == number)
        .orderBy(*sort_cols)
        .limit(query.top)
        for number, query in parsed.items()
        if query.top
    )
    full_lists = list_shipments((col("figure") == "list") & isnull("top"))
    return [full_lists, *(df.withColumn("position", position) for df in top_lists)]


def free_text_questions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    questions: Sequence[str] = (),
    decided_by: str = LOGGED_SCORES,
) -> DataFrame:
    """Answer or reject natural-language questions, by default those in stakeholder_questions."""
    inputs = InputResolver(spark, data_dir, warehouse or Warehouse.scratch(spark))
    stored = inputs.read("stakeholder_questions") if not questions else None
    if (len(questions) or stored.count()) > MAX_QUESTIONS:
        raise ValueError(f"Ask at most {MAX_QUESTIONS} questions at a time.")
    numbered = dict(
        enumerate(questions, 1) if questions else map(tuple, stored.collect())
    )
    return answer_questions(numbered, load_dashboard_decisions(inputs, decided_by))
