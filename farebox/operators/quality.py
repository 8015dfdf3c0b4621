"""Data-quality checks.

A check gives a count of failures and, on demand, the violating rows.
``run_checks`` evaluates a list of checks against one table and returns one
row per check: ``check, column, failures, passed``.  Row-level checks
(not_null, accepted_values, positive, non_negative) share a single
aggregate pass; uniqueness and relationship checks each add one aggregate or
anti join, never a collect.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


REPORT_SCHEMA = "check string, column string, failures bigint, passed boolean"


@dataclass(frozen=True)
class Check:
    """One declared test of a table.

    ``kind`` is one of not_null, unique, unique_combination, accepted_values,
    relationships, positive, non_negative, custom.  ``name`` defaults to the
    kind and is what the report shows.
    """
    kind: str
    columns: tuple[str, ...]
    values: tuple = ()
    parent: DataFrame | None = field(default=None, compare=False)
    parent_key: str | None = None
    query: Callable[[DataFrame], Column] | None = field(default=None, compare=False)
    name: str | None = None

    @property
    def label(self) -> str:
        return self.name or self.kind

    @property
    def column_label(self) -> str:
        return ",".join(self.columns)

    def row_condition(self) -> Column | None:
        """Condition that marks a violating row, for row-level checks."""
        c = F.col(self.columns[0]) if self.columns else None
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "accepted_values":
            return c.isNotNull() & ~c.isin(list(self.values))
        if self.kind == "positive":
            return c <= 0
        if self.kind == "non_negative":
            return c < 0
        return None

    def violations(self, df: DataFrame) -> DataFrame:
        """The rows (or, for uniqueness, the repeated keys) that fail."""
        cond = self.row_condition()
        if cond is not None:
            return df.filter(cond)
        if self.kind in ("unique", "unique_combination"):
            cols = list(self.columns)
            base = df
            if self.kind == "unique":
                base = df.filter(F.col(cols[0]).isNotNull())
            return base.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")) \
                       .filter(F.col("occurrences") > 1)
        if self.kind == "relationships":
            child = self.columns[0]
            parent = self.parent.select(F.col(self.parent_key).alias("__parent_key")).distinct()
            return df.filter(F.col(child).isNotNull()) \
                     .join(parent, F.col(child) == F.col("__parent_key"), "left_anti")
        if self.kind == "custom":
            # A custom check judges the table as a whole: when it fails, the
            # whole table is the evidence.
            passes = df.agg(F.coalesce(self.query(df), F.lit(False))).scalar()
            return df.filter(~passes)
        raise ValueError(f"unknown check kind {self.kind!r}")


def not_null(col: str) -> Check:
    return Check("not_null", (col,))


def unique(col: str) -> Check:
    return Check("unique", (col,))


def unique_combination(cols: Sequence[str]) -> Check:
    return Check("unique_combination", tuple(cols))


def accepted_values(col: str, values: Sequence) -> Check:
    return Check("accepted_values", (col,), tuple(values))


def relationships(col: str, parent: DataFrame, parent_key: str) -> Check:
    return Check("relationships", (col,), parent=parent, parent_key=parent_key)


def positive(col: str) -> Check:
    return Check("positive", (col,))


def non_negative(col: str) -> Check:
    return Check("non_negative", (col,))


def custom(name: str, passes: Callable[[DataFrame], Column], column: str = "") -> Check:
    """A check whose ``passes(df)`` is a boolean aggregate over the table,
    e.g. ``lambda df: F.count(F.lit(1)) > 1``; it fails once when false."""
    return Check("custom", (column,) if column else (), query=passes, name=name)


def _one_pass(df: DataFrame, checks: Sequence[Check]) -> tuple[DataFrame, dict[int, Column]]:
    """The table with the match flags of its relationships, and the failure count
    of each check that one aggregate over it can judge, by the check's position."""
    base, counts = df, {}
    for i, c in enumerate(checks):
        cond = c.row_condition()
        if cond is not None:
            counts[i] = F.count_if(cond)
        elif c.kind == "custom":
            counts[i] = F.when(F.coalesce(c.query(df), F.lit(False)), F.lit(0)).otherwise(F.lit(1))
        elif c.kind == "relationships":
            keys = c.parent.select(F.col(c.parent_key).alias(f"__pk{i}")).distinct()
            flagged = keys.withColumn(f"__hit{i}", F.lit(True))
            base = base.join(flagged, F.col(c.columns[0]) == F.col(f"__pk{i}"), "left")
            counts[i] = F.count_if(F.col(c.columns[0]).isNotNull() & F.col(f"__hit{i}").isNull())
    return base, {i: count.cast("long").alias(f"f{i}") for i, count in counts.items()}


def count_while_written(df: DataFrame, checks: Sequence[Check]) -> tuple[DataFrame, Observation]:
    """Count failures while the returned rows are written, so that the checks which
    one aggregate can judge need no scan of the stored table.

    Give the observation to ``run_checks`` after the write.  No shuffle may follow
    before the write: a repeated shuffle task would count its rows again.
    """
    seen = Observation()
    base, counts = _one_pass(df, checks)
    return base.observe(seen, *counts.values()).select(*df.columns), seen


def run_checks(df: DataFrame, checks: Sequence[Check], seen: Observation | None = None) -> DataFrame:
    """Evaluate checks against ``df``; one report row per check, in order.

    Row-level, custom and relationship checks share one aggregate pass: each
    relationship is a left join that adds a match flag.  Uniqueness checks add
    one aggregate each.  With ``seen``, from ``count_while_written`` for the same
    checks, the shared pass is already done.
    """
    spark = df.sparkSession
    parts: list[DataFrame] = []
    base, counts = _one_pass(df, checks)
    in_pass = [(i, c) for i, c in enumerate(checks) if i in counts]
    separate = [(i, c) for i, c in enumerate(checks) if i not in counts]
    if counts:
        one_pass = base.agg(*counts.values()) if seen is None else spark.range(1).select(
            *[F.lit(seen.get[f"f{i}"]).cast("long").alias(f"f{i}") for i in counts])
        entries = [F.struct(F.lit(i).alias("pos"), F.lit(c.label).alias("check"),
                            F.lit(c.column_label).alias("column"),
                            F.col(f"f{i}").alias("failures"))
                   for i, c in in_pass]
        parts.append(one_pass.select(F.inline(F.array(*entries))))
    for i, c in separate:
        failures = c.violations(df).agg(F.count(F.lit(1)).cast("long").alias("failures"))
        parts.append(failures.select(F.lit(i).alias("pos"), F.lit(c.label).alias("check"),
                                     F.lit(c.column_label).alias("column"), "failures"))
    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return (report.withColumn("passed", F.col("failures") == 0)
                  .orderBy("pos").select("check", "column", "failures", "passed"))


def failed_checks(report: DataFrame) -> list[tuple[str, str, int]]:
    """Names of failing checks from a small report (at most one row per check)."""
    return [(r["check"], r["column"], r["failures"])
            for r in report.filter(~F.col("passed")).collect()]


def assert_checks(report: DataFrame, spark: SparkSession | None = None) -> None:
    """Raise if any check in the report failed."""
    failing = failed_checks(report)
    if failing:
        raise AssertionError(f"data checks failed: {failing}")


def check_scalar(spark: SparkSession, name: str, query: str, expected) -> DataFrame:
    """A custom SQL check: the query's single value, read as a long, must equal
    ``expected``.  Returns one report row."""
    result = spark.sql(query)
    value = result.select(F.col(result.columns[0]).cast("long").alias("v"))
    return value.select(F.lit(name).alias("check"), F.lit("").alias("column"),
                        F.when(F.col("v") == F.lit(expected), F.lit(0)).otherwise(F.lit(1))
                        .cast("long").alias("failures")) \
                .withColumn("passed", F.col("failures") == 0)


def load_audit(df: DataFrame, write, count_target) -> dict[str, int]:
    """Count rows while ``write(observed_df)`` writes them and compare with the
    target's count before and after (``count_target()``)."""
    before = count_target()
    seen = Observation("load_audit")
    write(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    after = count_target()
    audit = {"rows_before": before, "rows_sent": int(seen.get["rows"]), "rows_after": after}
    if audit["rows_after"] - audit["rows_before"] != audit["rows_sent"]:
        raise AssertionError(f"load audit mismatch: {audit}")
    return audit
