"""Path-based Parquet tables and the write strategies over them.

A table is a folder of Parquet files.  Strategies that change existing rows
compute the new content first and cut its lineage with ``checkpoint()``
(stored in the shared checkpoint folder), so the rewrite never reads the
files it is replacing.  Partitioned tables are rewritten partition by
partition with dynamic partition overwrite: only partitions present in the
new content are touched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.sources.paths import list_children, path_exists


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if it does not exist yet."""
    if not path_exists(spark, path) or not [c for c in list_children(spark, path)
                                            if not c.startswith(("_", "."))]:
        return None
    return spark.read.parquet(path)


def parquet_sink(df: DataFrame, path: str, mode: str = "errorifexists",
                 partition_by: Sequence[str] | None = None) -> None:
    """Write Parquet; ``mode`` is errorifexists, overwrite or append."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def sized_write(df: DataFrame, path: str, n: int, mode: str = "overwrite",
                shuffle: bool = True) -> None:
    """Write exactly ``n`` output partitions (files): a shuffle, or a merge of
    partitions without one when ``shuffle`` is false."""
    out = df.repartition(n) if shuffle else df.coalesce(n)
    out.write.mode(mode).parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                  reads_target: bool = False) -> DataFrame:
    """Full refresh: the table becomes exactly ``df``; returns the table read back.

    Set ``reads_target`` when ``df`` is computed from the table itself: the
    content is checkpointed first so the overwrite never reads its own files.
    """
    if reads_target:
        df = df.checkpoint(eager=True)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Append rows; existing files are untouched."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def brought_together(df: DataFrame, partition_col: str) -> DataFrame:
    """Bring the rows of one value of ``partition_col`` together; adaptive
    execution splits busy values over several tasks and merges small ones."""
    return df.hint("rebalance", F.col(partition_col))


def clustered_by_time(df: DataFrame, partition_col: str, order_col: str, together: bool = False) -> DataFrame:
    """Lay rows out for a write partitioned by ``partition_col``.

    Rows of one partition value are ``brought_together``, so each value gets few
    files.  Rows are sorted by ``order_col``, so filters on it skip row groups.
    Set ``together`` when the rows were brought together before, for instance
    ahead of lookups that widen them.
    """
    dealt = df if together else brought_together(df, partition_col)
    return dealt.sortWithinPartitions(partition_col, order_col)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Rewrite only the partitions present in ``df`` (dynamic overwrite).

    ``df`` may be computed from the table: it is checkpointed first.
    """
    write_partitions(df.checkpoint(eager=True), path, partition_by)


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """``overwrite_partitions`` for rows that do not depend on the table's files."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def ensure_table(spark: SparkSession, path: str, schema: StructType,
                 partition_by: Sequence[str] | None = None) -> DataFrame:
    """Create an empty typed table if absent; return the table."""
    existing = read_or_none(spark, path)
    if existing is not None:
        return existing
    empty = spark.createDataFrame([], schema)
    writer = empty.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.createDataFrame([], schema)


def truncate_insert(df: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Empty the table and reload it, keeping its column order and types."""
    ordered = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return replace_table(ordered, path)


def check_contract(df: DataFrame, expected: StructType) -> None:
    """Fail unless ``df`` has exactly the expected column names and types, in order."""
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    if got != want:
        missing = [w for w in want if w not in got]
        extra = [g for g in got if g not in want]
        raise ValueError(f"schema contract violated; missing {missing}, unexpected {extra}")


def sql_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query without storing it, for use from ``spark.sql``."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def json_sink(df: DataFrame, path: str, mode: str = "overwrite", keep_nulls: bool = True) -> None:
    """Write records as JSON Lines; NULL fields are written as explicit nulls."""
    df.write.mode(mode).option("ignoreNullFields", str(not keep_nulls).lower()).json(path)


def replace_partitions(df: DataFrame, path: str, partition_col: str, values) -> DataFrame:
    """Replace exactly the listed partitions of a table partitioned by one
    column with the rows of ``df`` for them; other partitions are untouched.

    Each listed partition folder is overwritten, also when ``df`` has no rows
    for it, which empties it.  ``df`` may be computed from the table: it is
    checkpointed first.  Returns the table read back.
    """
    content = df.checkpoint(eager=True)
    data_cols = [c for c in content.columns if c != partition_col]
    for value in values:
        # Every task holding rows of this value writes them: no single task
        # has to write a whole partition.
        (content.filter(F.col(partition_col) == F.lit(value)).select(*data_cols)
         .write.mode("overwrite").parquet(f"{path}/{partition_col}={value}"))
    return df.sparkSession.read.parquet(path)
