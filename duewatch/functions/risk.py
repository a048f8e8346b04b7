"""Map delay scores to risk categories, and risk categories to recommended actions."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, lit, map_from_arrays, when

from duewatch.settings import ACTIONS, HIGH_RISK_THRESHOLD, MEDIUM_RISK_THRESHOLD, SCORE


def risk_category(score_col: str = SCORE) -> Column:
    """Classify a score as Low, Medium or High. Null or NaN is High: unknown risk needs review."""
    score = col(score_col)
    return (
        when(score < MEDIUM_RISK_THRESHOLD, "Low")
        .when(score < HIGH_RISK_THRESHOLD, "Medium")
        .otherwise("High")
    )


def severity(category_col: str = "risk_category") -> Column:
    """Return the category's sort key: 1 for Low, 2 for Medium and 3 for High."""
    return array_position(lit(list(ACTIONS)), col(category_col))


def recommended_action(category: Column) -> Column:
    """Look up the recommended operational action for a risk category."""
    return map_from_arrays(lit(list(ACTIONS)), lit(list(ACTIONS.values())))[category]


def decision_columns() -> dict[str, Column]:
    """Derive risk_category and recommended_action from the score column, for ``withColumns``."""
    category = risk_category()
    return {
        "risk_category": category,
        "recommended_action": recommended_action(category),
    }
