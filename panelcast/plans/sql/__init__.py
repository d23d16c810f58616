"""DuckDB SQL that states what a query returns, one ``<query>.sql`` file each.

The SQL runs over views named like the stored tables. It serves as an
independent statement of the result for tests; the queries themselves are
DataFrame plans.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
