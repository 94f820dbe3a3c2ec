"""Loader for the DuckDB SQL files stored alongside the queries."""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether `<name>.sql` exists."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load `<name>.sql`, recursively inlining each `$other` placeholder as a parenthesized subquery."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"({load_sql(ref)})" for ref in template.get_identifiers()}
    )
