"""DuckDB statements of some jobs' results, kept beside the jobs as ``sql/<job>.sql``.

Each file computes a job's result straight from the exported tables
(registered as views under their names), independently of the Spark
implementation, so the two can be compared.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def oracle_statements() -> dict[str, str]:
    """Job name to DuckDB SQL, for every ``sql/*.sql`` file."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out
