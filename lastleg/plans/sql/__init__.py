"""Reference implementations of the plans in plain DuckDB SQL over the input tables.

The queries favour clarity and correctness over performance, and the tests validate the Spark plans against them.
A `$name` placeholder expands to the subquery defined in `name.sql`.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def is_defined(name: str) -> bool:
    """Return whether a reference query exists. Estimates, samples and models have no SQL equivalent."""
    return name in _SQL_FILES


def definition(name: str) -> str:
    """Return the SQL query with all placeholders recursively expanded into subqueries."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"(\n{definition(ref)})" for ref in template.get_identifiers()}
    )
