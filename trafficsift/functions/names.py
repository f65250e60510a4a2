"""Helpers for column names in SQL expressions and schemas."""

from __future__ import annotations


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`{}`".format(name.replace("`", "``"))


def column_names(schema: str) -> tuple[str, ...]:
    """Return the column names of a flat DDL schema such as ``"a int, b string"``."""
    return tuple(field.split()[0] for field in schema.split(","))
