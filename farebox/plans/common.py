"""Shared plumbing of the jobs: workspaces and recorded check reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from farebox.operators.quality import REPORT_SCHEMA, Check, run_checks
from farebox.session import join_path, new_workspace

log = logging.getLogger("farebox")


class Workspace:
    """Folder of the tables one job run writes."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        self.root = root or new_workspace(spark, job)

    def path(self, name: str) -> str:
        return join_path(self.root, name)


def record_checks(ws: Workspace, name: str, df: DataFrame, checks: Sequence[Check],
                  fail: bool = False, seen: Observation | None = None) -> DataFrame:
    """Run checks, store the report as table ``<name>_checks``, warn on failures.

    The report has one row per check, so it is collected once and written
    from those rows.  With ``fail`` set, a failing check stops the job.  ``seen``
    has the failures that were counted while the table was written.
    """
    rows = run_checks(df, checks, seen).collect()
    report = ws.spark.createDataFrame(rows, REPORT_SCHEMA)
    report.coalesce(1).write.mode("overwrite").parquet(ws.path(f"{name}_checks"))
    failing = [(r["check"], r["column"], r["failures"]) for r in rows if not r["passed"]]
    if failing:
        if fail:
            raise AssertionError(f"checks of {name} failed: {failing}")
        log.warning("checks of %s failed: %s", name, failing)
    return report
