"""Reference DuckDB SQL that computes the expected query results from the landed tables.

Each file in ``sql/`` is named for what it computes. A ``${name}`` placeholder expands to the file with that
name; fragments used only as subqueries live in ``sql/parts/``.
"""

from pathlib import Path
from string import Template

SQL_DIR = Path(__file__).with_name("sql")


def load_expected_sql(name: str) -> str:
    """Load the reference SQL for a query, expanding placeholders recursively."""
    path = SQL_DIR / f"{name}.sql"
    template = Template(
        (path if path.exists() else SQL_DIR / "parts" / path.name).read_text("utf-8")
    )
    return template.substitute(
        {part: f"(\n{load_expected_sql(part)})" for part in template.get_identifiers()}
    )


def list_queries_with_sql() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(path.stem for path in SQL_DIR.glob("*.sql"))
