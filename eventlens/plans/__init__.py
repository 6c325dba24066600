"""Query plans: one function per job, each taking (spark, folder of feeds).

Beside several modules lie ``.sql`` files: DuckDB statements over views named
after the feeds that state what a query returns.  They are the independent
check the tests compare each Spark plan with; :func:`check_sql` loads one.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)


def check_sql(name: str) -> str:
    """DuckDB SQL that states the result of query ``name``.

    A name in braces stands for the statement of that query.
    """
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return re.sub(r"\{([a-z]\w+)\}", lambda other: f"({check_sql(other[1])}\n)", fh.read())


def check_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
