"""Ready-made reports over a folder holding ``watch_history``, ``movies``,
``subscribers`` and ``country_names`` Parquet tables.

Every job is a function ``(spark, data_dir) -> DataFrame`` that returns a lazy
result. Where a job's result can be stated in SQL, a ``<job>.sql`` file
beside its module gives that statement for DuckDB over the same tables
registered as views; the test suite compares the two.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str | None:
    """The SQL statement that states what job ``name`` returns, if there is one."""
    path = os.path.join(_HERE, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def sql_statements() -> dict[str, str]:
    """All SQL statements, keyed by job name."""
    out = {}
    for fn in sorted(os.listdir(_HERE)):
        if fn.endswith(".sql"):
            out[fn[:-4]] = reference_sql(fn[:-4])
    return out
