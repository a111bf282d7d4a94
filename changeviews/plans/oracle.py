"""SQL statements of what some jobs return, kept beside the plans as ``.sql`` files.

Each file states a job's result in plain SQL over the input tables,
registered as views under their names.  The tests run them on DuckDB and
compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def all_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file of the plans package."""
    out = {}
    for item in resources.files("changeviews.plans.sql").iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text()
    return out
