"""Parquet tables whose rows are dealt to a fixed number of files by a key.

Two such tables, or one and a batch dealt the same way, join on the key without
a shuffle of the stored rows, and rows are sorted by the key inside each file.
A table is a folder: the catalog knows it only while it is being planned, and a
mark in the folder tells how it is laid out.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.session import join_path, setting
from farebox.sinks.tables import read_or_none
from farebox.sources.paths import list_children, touch

MARK = "_dealt"


def bucket_layout(spark: SparkSession, path: str) -> tuple[str, int] | None:
    """Key and number of buckets of the table at ``path``, or None without one."""
    for name in list_children(spark, path):
        if name.startswith(MARK):
            buckets, key = name.removeprefix(MARK + "_").split("_", 1)
            return key, int(buckets)
    return None


@contextmanager
def _in_catalog(spark: SparkSession, path: str, schema: StructType, key: str, buckets: int,
                partition_by: Sequence[str]) -> Iterator[str]:
    """Name the folder in the catalog for as long as the block runs."""
    name = f"dealt_{uuid.uuid4().hex}"
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    # Partitions are found in the folder, so the table can be read after its name is gone.
    with setting(spark, "spark.sql.hive.manageFilesourcePartitions", "false"):
        spark.sql(f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {parts} CLUSTERED BY (`{key}`) "
                  f"SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'")
        try:
            yield name
        finally:
            spark.sql(f"DROP TABLE {name}")


def append_bucketed(df: DataFrame, path: str, key: str, buckets: int | None = None,
                    partition_by: Sequence[str] = ()) -> None:
    """Add rows to the bucketed table at ``path``, which is created if absent.

    The number of buckets is fixed at creation, by default the session's number
    of shuffle partitions.  In a partitioned table the rows of one bucket are
    spread over tasks by partition, and those of a large partition over several,
    so a task writes a bounded part of the rows however few buckets there are.
    """
    spark = df.sparkSession
    layout = bucket_layout(spark, path)
    count = layout[1] if layout else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if not layout:
        touch(spark, join_path(path, f"{MARK}_{count}_{key}"))
    with _in_catalog(spark, path, df.schema, key, count, partition_by) as name:
        if partition_by:
            bucket = F.pmod(F.hash(key), F.lit(count))
            dealt = df.withColumn("__bucket", bucket).hint("rebalance", *map(F.col, partition_by), F.col("__bucket")).drop("__bucket")
        else:
            dealt = df.repartition(count, key)
        writer = dealt.write.format("parquet").mode("append").bucketBy(count, key).sortBy(key)
        (writer.partitionBy(*partition_by) if partition_by else writer).saveAsTable(name)


def read_bucketed(spark: SparkSession, path: str, partition_by: Sequence[str] = (),
                  schema: str | None = None) -> DataFrame | None:
    """The table at ``path`` with its layout known to the planner.

    Without rows yet the result is None, or with a ``schema`` an empty table.
    """
    layout = bucket_layout(spark, path)
    stored = StructType.fromDDL(schema) if schema else getattr(read_or_none(spark, path), "schema", None)
    if not layout or stored is None:
        return None
    with _in_catalog(spark, path, stored, *layout, partition_by) as name:
        return spark.table(name)
