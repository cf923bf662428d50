"""Quoting and escaping of SQL identifiers and string literals."""

from __future__ import annotations

from collections.abc import Iterable


def quote_name(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str], separator: str = ", ") -> str:
    """Quote ``names`` as SQL identifiers and join them with ``separator``."""
    return separator.join(map(quote_name, names))


def quote_text(text: str) -> str:
    """Quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
