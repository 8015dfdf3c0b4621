"""File scans: CSV, Parquet, JSON, drifting schemas and month ranges.

All scans are lazy DataFrames, so filters and column selections written
after them reach the file reader (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.session import join_path


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read one named Parquet table of a folder, optionally a column subset."""
    return parquet_scan(spark, table_path(folder, name), columns)


def parquet_scan(spark: SparkSession, path: str | Sequence[str],
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Read Parquet files or folders, optionally a column subset."""
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.parquet(*paths)
    return df.select(*columns) if columns else df


def parquet_recursive_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read every Parquet file below ``root`` (e.g. nested year/month folders)."""
    return spark.read.option("recursiveFileLookup", "true").parquet(root)


def csv_typed_scan(spark: SparkSession, path: str | Sequence[str], schema: StructType,
                   mode: str = "FAILFAST", timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Read header CSV (plain or gzip) with a declared schema.

    The schema binds by position.  ``FAILFAST`` makes a bad value fail the
    read instead of silently turning into NULL.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return (spark.read.schema(schema)
            .option("header", "true").option("mode", mode)
            .option("timestampNTZFormat", timestamp_format)
            .option("timestampFormat", timestamp_format)
            .csv(paths))


WHOLE_NUMBER = r"^[+-]?(0|[1-9]\d*)$"
NUMBER = r"^[+-]?(0|[1-9]\d*)?(\.\d*)?([eE][+-]?\d+)?$"
WALL_CLOCK = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?$"

# Narrowest first: a column takes the first type that all its values fit.
INFERRED_TYPES = [("int", WHOLE_NUMBER), ("bigint", WHOLE_NUMBER), ("double", NUMBER),
                  ("timestamp_ntz", WALL_CLOCK)]


def csv_text_scan(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read header CSV files as text, aligned by column name; a column that a
    file lacks is NULL."""
    by_header: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        header = spark.read.option("header", "true").csv(path).columns
        by_header.setdefault(tuple(header), []).append(path)
    scans = [spark.read.schema(", ".join(f"`{c}` string" for c in header)).option("header", "true").csv(same)
             for header, same in by_header.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans)


def csv_inferred_scan(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read header CSV files with one type per column, inferred from all values
    of all files in one pass.

    Numbers written with leading zeros stay text, as does a column in which any
    value is text, so no value changes or is lost.  An empty column is text.
    """
    text = csv_text_scan(spark, [path] if isinstance(path, str) else list(path))
    fitting = text.agg(*[
        F.count_if(F.col(c).isNotNull() & ~(F.col(c).rlike(pattern) & F.col(c).try_cast(kind).isNotNull())).alias(f"{i} {kind}")
        for i, c in enumerate(text.columns) for kind, pattern in INFERRED_TYPES],
        *[F.count(c).alias(f"{i} filled") for i, c in enumerate(text.columns)]).first()
    kinds = [next((kind for kind, _ in INFERRED_TYPES if fitting[f"{i} filled"] and not fitting[f"{i} {kind}"]), "string")
             for i in range(len(text.columns))]
    return text.select(*[F.col(c).cast(kind).alias(c) for c, kind in zip(text.columns, kinds)])


def json_scan(spark: SparkSession, path: str | Sequence[str], multiline: bool = True) -> DataFrame:
    """Read JSON documents (an indented array by default) with inferred schema."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.option("multiLine", str(multiline).lower()).json(paths)


def parquet_drift_scan(spark: SparkSession, groups: Iterable[Sequence[str]]) -> DataFrame:
    """Read files whose schemas drift, aligned by column name.

    ``groups`` holds lists of files that share one schema.  Each group is one
    scan; the scans are unioned by name, absent columns read as NULL and
    differing numeric types widen (bigint and double give double).  A single
    ``mergeSchema`` scan cannot do this: it fails on conflicting types.
    """
    scans = [spark.read.parquet(*paths) for paths in groups if paths]
    if not scans:
        raise ValueError("no files to read")
    out = scans[0]
    for s in scans[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out


def group_files_by_schema(spark: SparkSession, paths: Sequence[str]) -> list[list[str]]:
    """Group Parquet files by their footer schema (reads footers only)."""
    groups: dict[str, list[str]] = {}
    for p in paths:
        key = spark.read.parquet(p).schema.simpleString()
        groups.setdefault(key, []).append(p)
    return list(groups.values())


def months_between(start, end) -> list[tuple[int, int]]:
    """Every (year, month) from start's month to end's month, both included."""
    s = _as_date(start)
    e = _as_date(end)
    out = []
    y, m = s.year, s.month
    while (y, m) <= (e.year, e.month):
        out.append((y, m))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def monthly_file_name(service: str, year: int, month: int, ext: str = "parquet") -> str:
    """Name of a monthly trip file, e.g. ``yellow_tripdata_2022-01.parquet``."""
    return f"{service}_tripdata_{year:04d}-{month:02d}.{ext}"


def month_range_scan(spark: SparkSession, path_template: str, services: Sequence[str],
                     start, end, reader=None) -> DataFrame | None:
    """Read every existing monthly file of each service in a month range.

    ``path_template`` is formatted with ``service``, ``year`` and ``month``.
    Missing months are skipped; each service is one multi-path scan tagged
    with ``taxi_type``; services are unioned by name.
    """
    from farebox.sources.paths import existing_paths

    read = reader or (lambda paths: spark.read.parquet(*paths))
    parts = []
    for service in services:
        wanted = [path_template.format(service=service, year=y, month=m)
                  for y, m in months_between(start, end)]
        found = existing_paths(spark, wanted)
        if found:
            parts.append(read(found).withColumn("taxi_type", F.lit(service)))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def month_range_rows(df: DataFrame, file_col: str, service: str, start, end,
                     ext: str = "parquet") -> DataFrame:
    """Rows of the monthly files of one service in a month range.

    For a table that keeps each row's source file name: the filter on the
    file name reaches the reader, and months without a file simply match no
    rows.
    """
    names = [monthly_file_name(service, y, m, ext) for y, m in months_between(start, end)]
    return df.filter(F.col(file_col).isin(names))


def external_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   schema: StructType | None = None, **options: str) -> DataFrame:
    """Register files in place as a catalog table (no copy) and return it.

    For CSV pass ``header='true'``; a declared schema binds by position.
    """
    spark.catalog.createTable(name, path=path, source=fmt, schema=schema, **options)
    return spark.table(name)


def seed_load(spark: SparkSession, csv_path: str, schema: StructType) -> DataFrame:
    """Load a small header CSV lookup (a seed) with declared types."""
    return csv_typed_scan(spark, csv_path, schema)
