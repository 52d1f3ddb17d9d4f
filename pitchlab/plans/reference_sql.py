"""Reference SQL (DuckDB dialect) for the jobs, kept beside them as ``<job>.sql``.

Each file holds the final query over shared stages defined in ``pitch_stages.sql``
(current, dated, enriched and roster pitches). The SQL restates each job's definition
independently of the Spark code, so tests can compare the two over the same tables.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and f != "pitch_stages.sql")


def reference_sql(name: str) -> str:
    """Full DuckDB query for job ``name`` over views ``pitch_log``, ``team_codes``, ``export_lines``."""
    with open(os.path.join(_HERE, "pitch_stages.sql")) as fh:
        stages = fh.read()
    with open(os.path.join(_HERE, f"{name}.sql")) as fh:
        body = fh.read()
    return f"{stages}\n{body}"
