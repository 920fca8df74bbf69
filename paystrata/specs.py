"""Reference SQL statements that define the expected query results for the tests.

Each is stored in its package's ``sql`` directory and runs on DuckDB, against views named after
an extract's tables. Statements favour readability over scalability, and can include another
statement as a subquery with a ``$name`` placeholder.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def has_spec(name: str) -> bool:
    return name in _SQL_FILES


def load_spec(name: str) -> str:
    """Load the named SQL statement with its subqueries expanded."""
    return expand_subqueries(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_subqueries(statement: str) -> str:
    """Replace each ``$name`` placeholder with the named statement in parentheses."""
    template = Template(statement)
    subqueries = {name: f"(\n{load_spec(name)})" for name in template.get_identifiers()}
    return template.safe_substitute(subqueries)
