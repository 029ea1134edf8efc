"""DuckDB SQL that states what some jobs return, used to test them.

Each ``.sql`` file beside the plan modules is named after the job it describes and reads views
named after the dump tables (``title_basics``, ``title_ratings``, ``title_crew``,
``name_basics``, ``ratings_daily``).  Jobs without such a file are tested otherwise.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
