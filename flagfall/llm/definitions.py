"""Simple DuckDB SQL reference implementations of selected corpus jobs."""

from importlib.resources import files


def load_sql_definition(name: str) -> str:
    """Load the query in ``sql/<name>.sql``. It reads the input tables as views and requires unique document IDs."""
    return (files("flagfall.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
