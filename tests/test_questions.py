"""Tests for free-text questions over nine risk decisions. The questions are synthetic."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from duewatch.functions.risk import decision_columns
from duewatch.plans.dashboards.questions import answer_questions, free_text_questions
from tests.made_up import LATE, score, make_shipment, write_tables

SCORES = {"S001": 0.8, "S002": 0.9, "S003": None, "S004": 0.5, "S005": 0.1}
SCORES |= {"S006": 0.2, "S007": 0.2, "S008": 0.05, "S009": 0.25}

# Expected rows per question, as (risk category or shipment ID if any, value).
ANSWERS = {
    "How many shipments are there per category?": [
        ("High", 3),
        ("Medium", 1),
        ("Low", 5),
    ],
    "How many shipments are there in total?": [(None, 9)],
    "How many shipments are not high risk?": [(None, 6)],
    "How many shipments were late?": [(None, 2)],
    "how many high risk shipments were NOT late": [(None, 1)],
    "How many high ones are pending?": [(None, 1)],
    "How many shipments need no action?": [(None, 5)],
    "How many shipments have a score of at least 0.9?": [(None, 1)],
    "How many shipments score above 0.9?": [(None, 0)],
    "Count shipments with a score between 0.2 and 0.5.": [(None, 4)],
    "what share is HIGH-risk": [(None, 3 / 9)],
    "What is the mean score of late shipments?": [(None, 0.7)],
    "What is the delay rate of low risk shipments?": [(None, None)],
    "Which category has the highest delay rate?": [("Medium", 1)],
    "Which category is late least often?": [("High", 0.5)],
    "Which category has the fewest late shipments?": [("Low", 0)],
    "Which category has the most late shipments?": [("High", 1), ("Medium", 1)],
    "Show the top 6 shipments.": [
        (f"S00{n}", SCORES[f"S00{n}"]) for n in (2, 1, 4, 9, 6, 7)
    ],
    "List medium and high risk shipments with their actions.": list(SCORES.items())[:4],
    "What should we do about s004?": [("S004", 0.5)],
    "Show the decision for S999.": [(None, None)],
    "Give me an overview.": [("High", 3), ("Medium", 1), ("Low", 5)],
}

UNSUPPORTED_QUESTIONS = (
    "Which carrier has the most delays?",
    "How many shipments were late in March?",
    "How many shipments are late or high risk?",
    "How many shipments have a score not above 0.5?",
    "What share of high risk shipments were late?",
    "Show the top 3 shipments per category.",
    "Delete all low risk shipments.",
    "'; DROP TABLE decisions; -- %s",
    "",
    None,
)


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    questions = enumerate([*ANSWERS, *UNSUPPORTED_QUESTIONS])
    data_dir = write_tables(
        tmp_path_factory.mktemp("questions"),
        score_log=[
            score(n, key, value) for n, (key, value) in enumerate(SCORES.items())
        ],
        shipments_raw=[
            make_shipment("S001"),
            make_shipment("S002") | LATE,
            make_shipment("S004") | LATE,
        ],
        stakeholder_questions=[
            {"question_no": n, "question": text} for n, text in questions
        ],
    )
    by_question = defaultdict(list)
    for row in (
        free_text_questions(spark, data_dir)
        .orderBy("position", "shipment_id")
        .collect()
    ):
        by_question[row.question].append(row)
    return by_question


@pytest.mark.parametrize("question", ANSWERS)
def test_supported_question_returns_expected_values(answers, question):
    rows = answers[question]
    assert all(row.figure for row in rows)
    assert [
        (row.shipment_id or row.risk_category, row.value) for row in rows
    ] == ANSWERS[question]


@pytest.mark.parametrize("question", UNSUPPORTED_QUESTIONS)
def test_unsupported_question_is_rejected(answers, question):
    assert [(row.figure, row.value) for row in answers[question]] == [(None, None)]


def test_answer_text_includes_filters_and_rejection_reason(answers):
    assert answers["how many high risk shipments were NOT late"][0].answer == (
        "High risk, on time: 1 shipment."
    )
    assert answers["Give me an overview."][-1].answer == (
        "Low risk: 5 shipments, 55.6% of all shipments, mean score 0.160, no outcome yet, "
        'recommended action "No action required".'
    )
    assert answers["Show the decision for S999."][0].answer == "S999: none."
    assert "march" in answers["How many shipments were late in March?"][0].answer


def test_count_is_zero_without_decisions(spark, empty_dir):
    (row,) = free_text_questions(
        spark, empty_dir, questions=["How many shipments?"]
    ).collect()
    assert row.answer == "All shipments: 0 shipments."


def test_large_list_answer_preserves_input_partitioning(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    scored_df = spark.range(0, 4000, 1, 4).selectExpr(
        "string(id) AS shipment_id", "0.9d AS delay_risk_score", "1 AS is_late"
    )
    questions = {1: "List high risk shipments.", 2: "List low risk shipments."}
    answers_df = answer_questions(questions, scored_df.withColumns(decision_columns()))
    actual = answers_df.withColumn("task", spark_partition_id()).toPandas()
    assert list(actual[actual.question_no == 1].task.value_counts()) == [1000] * 4
    assert list(actual[actual.question_no == 2].answer) == ["Low risk: none."]
