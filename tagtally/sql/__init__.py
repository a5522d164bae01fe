"""DuckDB SQL that states what each query returns, kept beside the library
code and used by the tests as an independent check of the Spark plans.

Each ``<query>.sql`` file is the SQL of one query. Its optional first line
``-- uses: catalogue, list_state`` names shared CTE files (``catalogue.sql``
defines the typed and the current catalogue, ``list_state.sql`` the current
watch-list state); they are placed in front of the body's own ``WITH`` list.
Tables are referenced by name (``title_rows``, ``list_entries``,
``title_lines``) and are registered as views by the caller.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
SHARED = ("catalogue", "history", "list_state")


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text().strip()


def oracle_query(name: str) -> str:
    """Full SQL text of query ``name`` with the shared CTEs it uses."""
    body = _read(name)
    first, _, rest = body.partition("\n")
    m = re.match(r"--\s*uses:\s*(.+)", first)
    if not m:
        return body
    shared = ",\n".join(_read(s.strip()) for s in m.group(1).split(","))
    rest = rest.strip()
    if rest[:4].upper() == "WITH":
        return f"WITH {shared},\n{rest[4:].lstrip()}"
    return f"WITH {shared}\n{rest}"


def oracle_queries() -> dict[str, str]:
    """SQL text of every query that has a ``.sql`` file."""
    return {p.stem: oracle_query(p.stem) for p in sorted(_HERE.glob("*.sql")) if p.stem not in SHARED}
