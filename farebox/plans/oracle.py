"""Reference SQL shipped with the jobs, for cross-checking them in DuckDB.

Each ``sql/<name>.sql`` file computes what the job of the same name returns,
written directly from the job's definition rather than from its Spark code.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("farebox.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files("farebox.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
