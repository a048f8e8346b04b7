"""DuckDB reference queries that the tests use to cross-check job output.

Each query is a ``.sql`` file stored next to its job and named after it. The queries favour
obvious correctness over performance. A ``$name`` placeholder expands to the named subquery.

The queries detect NaN with ``isnan``, never with a comparison: Parquet statistics exclude NaN,
and DuckDB optimizes away comparisons that appear always true or false from those statistics.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_crosscheck_names() -> set[str]:
    """Return the names of all reference queries."""
    return set(_find_sql_files())


def load_crosscheck_sql(name: str) -> str:
    """Load a query and expand its placeholders. It reads views named after the input tables."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    subqueries = {
        ref: f"(\n{load_crosscheck_sql(ref)})" for ref in template.get_identifiers()
    }
    return template.substitute(subqueries)
