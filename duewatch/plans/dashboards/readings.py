"""Rule-based parser for natural-language questions about the decisions.

Known phrases are consumed one at a time. Any remaining token that is not a filler word indicates
an unsupported condition, so the question is rejected rather than partially answered.
"""

import re
from math import inf, nextafter
from typing import NamedTuple

from duewatch.plans.dashboards.panels import TOP_RISK_LIMIT
from duewatch.settings import ACTIONS

LATE = "late"
ON_TIME = "on time"
UNKNOWN = "outcome unknown"

_FILLER_WORDS = frozenset(
    "a about action actions actual all along altogether among an and are arrive arrived at be by "
    "current decision delivered delivery did do does fall for give had has have hold i in into is "
    "me need needs of ones our overall please recommended risk score scores shipment shipments "
    "should situation that the their there was we were what with yet".split()
)
_NUMBER_PATTERN = r"(0?\.\d+|[01](?:\.0+)?)"
_CATEGORY_PATTERN = "(?:high|medium|low)"


class ParsedQuestion(NamedTuple):
    """The filters and result type (``figure``) requested by a question.

    ``figure`` is count, share, score, rate, summary or list. If ``grouped``, it is computed per
    category, and an ``extreme`` of 1 or -1 keeps only the highest or lowest. ``scope`` describes
    the filters, or holds the rejection message if ``figure`` is None.
    """

    figure: str | None
    scope: str
    categories: tuple[str, ...] = ()
    outcomes: tuple[str, ...] = ()
    shipment_ids: tuple[str, ...] = ()
    least_score: float | None = None
    most_score: float | None = None
    grouped: bool = False
    extreme: int = 0
    top: int | None = None


class _QuestionScanner:
    """Consumes matching phrases from a question and tracks the unparsed text."""

    def __init__(self, question: str) -> None:
        self.left = " ".join(
            re.findall(r"\d*\.\d+|\w+|[<>=%]|-(?=[\d.])", question.lower())
        )

    def take(self, pattern: str) -> re.Match | None:
        if match := re.search(rf"(?<!\S)(?:{pattern})(?!\S)", self.left):
            self.left = f"{self.left[: match.start()]} {self.left[match.end() :]}"
        return match

    def first[T](self, patterns: dict[str, T]) -> T | None:
        return next(
            (value for pattern, value in patterns.items() if self.take(pattern)), None
        )


def parse_question(question: str | None) -> ParsedQuestion:
    """Parse a question, or return a rejection that lists any unsupported words."""
    scanner = _QuestionScanner(question or "")
    min_score, max_score, bounds = (
        _parse_score_bounds(scanner) if "scor" in scanner.left else (None, None, [])
    )
    ids = tuple(
        match[0].upper() for match in iter(lambda: scanner.take(r"[a-z]+\d{3,}"), None)
    )
    top_match = scanner.take(
        r"top \d{1,6}( riskiest)?|(\d{1,6} )?riskiest|"
        r"\d{1,6} (shipments )?(have|with) the highest (risk )?scores"
    )
    top_n = (
        int(re.sub(r"\D", "", top_match[0]) or TOP_RISK_LIMIT) if top_match else None
    )

    selects_category = bool(scanner.take("(which|what) (risk )?category"))
    grouped = selects_category or bool(
        scanner.take("(each|every|per|by) (risk )?category")
    )
    extremes = {"highest|most|largest|worst": 1, "lowest|least|fewest|smallest": -1}
    extreme = scanner.first(extremes) if selects_category else 0
    metric = scanner.first(
        {
            "summary|summari[sz]e|sum up|overview": "summary",
            "delay rate|(late|delayed) +often": "rate",
            "(average|mean) (delay )?(risk )?score": "score",
            "(share|percentage) (of (all )?shipments|is)": "share",
            "how many|count|(total )?number of": "count",
        }
    )
    list_match = scanner.take("list|show|which|what should")
    metric = metric or (
        "count" if extreme else "list" if list_match or ids or top_match else None
    )
    scanner.take("for each" if metric == "list" else "in total")

    outcome = scanner.first(
        {
            "(no|without a) known outcome|unknown outcome|pending": UNKNOWN,
            "not on time": LATE,
            "not (arrive )?late|on time": ON_TIME,
            "late|delayed": LATE,
        }
    )
    categories = _parse_categories(scanner)

    if unparsed := [word for word in scanner.left.split() if word not in _FILLER_WORDS]:
        return ParsedQuestion(
            None, f"The decisions cannot answer this part: {' '.join(unparsed)}."
        )
    has_conflict = grouped if metric == "list" else top_match
    if not metric or extreme is None or has_conflict:
        return ParsedQuestion(
            None, "Ask for a count, share, mean score, delay rate, list or summary."
        )
    conditions = [
        categories and f"{' or '.join(categories)} risk",
        outcome,
        *bounds,
        *ids,
    ]
    return ParsedQuestion(
        metric,
        ", ".join(filter(None, conditions)),
        categories or tuple(ACTIONS),
        (outcome,) if outcome else (LATE, ON_TIME, UNKNOWN),
        ids,
        min_score,
        max_score,
        grouped or metric == "summary",
        extreme,
        top_n,
    )


def _parse_score_bounds(
    scanner: _QuestionScanner,
) -> tuple[float | None, float | None, list[str]]:
    """Return the inclusive minimum and maximum scores and their text descriptions."""
    if match := scanner.take(
        f"between {_NUMBER_PATTERN} and {_NUMBER_PATTERN}(?: both included| inclusive)?"
    ):
        return (
            float(match[1]),
            float(match[2]),
            [f"score from {match[1]} to {match[2]}"],
        )

    def parse_bound(
        exclusive: str, inclusive: str, direction: float
    ) -> tuple[float | None, str | None]:
        if bound_match := scanner.take(f"(?:{exclusive}) {_NUMBER_PATTERN}"):
            return (
                nextafter(float(bound_match[1]), direction),
                f"score {bound_match[0]}",
            )
        if bound_match := scanner.take(inclusive):
            return float(bound_match[bound_match.lastindex]), f"score {bound_match[0]}"
        return None, None

    min_score, min_text = parse_bound(
        "above|over|more than",
        f"at least {_NUMBER_PATTERN}|{_NUMBER_PATTERN} or more",
        inf,
    )
    max_score, max_text = parse_bound(
        "below|under|less than",
        f"at most {_NUMBER_PATTERN}|{_NUMBER_PATTERN} or less",
        -inf,
    )
    return min_score, max_score, [text for text in (min_text, max_text) if text]


def _parse_categories(scanner: _QuestionScanner) -> tuple[str, ...] | None:
    if match := scanner.take(
        f"(not |neither )?{_CATEGORY_PATTERN}(( risk)?( n?or| and)? {_CATEGORY_PATTERN})*"
    ):
        categories = tuple(
            name for name in ACTIONS if (name.lower() in match[0]) != bool(match[1])
        )
        scanner.left += "" if categories else f" {match[0]}"
        return categories
    return scanner.first(
        {
            "no action": ("Low",),
            "monitor(ed|ing)?( closely)?": ("Medium",),
            "risky|rerout(e|ed|ing)": ("High",),
            "need(s|ing)? action": ("Medium", "High"),
        }
    )
