"""Reference SQL for the ready-made jobs, one ``.sql`` file per job.

Each file states in DuckDB SQL what the job of the same name in
:mod:`fxpanes.plans.jobs` returns, over views named after the tables
(``fx_quotes``, ``quote_lines``, ``windowed_lines``). Timestamps come out as
UTC calendar times. Jobs that fail by design, or whose output is partly
open (such as the shard a line lands in), have no file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str:
    """The SQL text for ``job``; raises ``FileNotFoundError`` when it has none."""
    return resources.files("fxpanes.plans").joinpath("sql", f"{job}.sql").read_text(encoding="utf-8")


def jobs_with_reference_sql() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("fxpanes.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
