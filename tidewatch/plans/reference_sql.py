"""DuckDB SQL that states what some queries return, used to test them.

Each ``<name>.sql`` beside this module is independent SQL over the landed
tables (registered as views under their table names).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql"


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL of the ``sql/`` folder beside this module."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
