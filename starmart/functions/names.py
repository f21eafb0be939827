"""Quoting of column names for SQL expressions."""


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"
