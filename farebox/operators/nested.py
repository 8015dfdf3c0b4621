"""Split nested JSON into parent and child tables of any depth.

No schema is declared.  A record is a row of its table, nested objects add
columns to the row around them, and every array becomes a child table with one
row per element.  Rows carry the JSON Pointer (RFC 6901) of their place in the
document and that of their parent's row.

Columns hold VARIANT values, because a field may be text in one record and a
number in the next; ``column::double`` and the like give typed values in SQL.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import checkpoint_root, join_path
from farebox.sinks.tables import read_or_none
from farebox.sources.paths import list_children

ROW_COLUMNS = ("_document", "_row_path", "_parent_path", "_position")
ELEMENT = "_element"  # the column of array elements that are no objects


def pointer_part(name: Column) -> Column:
    """An object's key as a part of a JSON Pointer."""
    return F.replace(F.replace(name, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))


def nested_values(records: DataFrame) -> DataFrame:
    """One row per string, number, boolean or null inside the records.

    ``records`` has ``document`` (an identifier), ``table_name``, ``row_path`` and
    the ``value`` as VARIANT.  Added are ``parent_path`` and ``position`` of the
    value's row and ``column_name``, its path within the row.  One step descends
    one level in all records at once, until no objects and arrays are left.
    """
    spark = records.sparkSession
    checkpoint_root(spark)
    level = records.select("document", "table_name", "row_path", F.lit(None).cast("string").alias("parent_path"),
                           F.lit(None).cast("int").alias("position"), F.lit("").alias("column"), "value")
    found = []
    while True:
        level = level.withColumn("kind", F.regexp_extract(F.schema_of_variant("value"), r"^\w+", 0)).checkpoint()
        nested = F.col("kind").isin("OBJECT", "ARRAY")
        found.append(level.filter(~nested))
        inner = level.filter(nested)
        if inner.isEmpty():
            break
        parts = inner.withColumnsRenamed({"value": "outer", "position": "row_position"}).lateralJoin(
            spark.tvf.variant_explode(F.col("outer").outer()))
        in_array = F.col("kind") == "ARRAY"
        level = parts.select(
            "document",
            F.when(in_array, F.concat("table_name", "column", F.lit("/*"))).otherwise(F.col("table_name")).alias("table_name"),
            F.when(in_array, F.concat("row_path", "column", F.lit("/"), "pos")).otherwise(F.col("row_path")).alias("row_path"),
            F.when(in_array, F.col("row_path")).otherwise(F.col("parent_path")).alias("parent_path"),
            F.when(in_array, F.col("pos")).otherwise(F.col("row_position")).alias("position"),
            F.when(in_array, "").otherwise(F.concat("column", F.lit("/"), pointer_part(F.col("key")))).alias("column"),
            "value")
    return reduce(DataFrame.union, found).select(
        "document", "table_name", "row_path", "parent_path", "position",
        F.substr("column", F.lit(2)).alias("column_name"), "value")


def column_names(paths: Iterable[str], taken: dict[str, str]) -> dict[str, str]:
    """Column names, by field path, for a table that has those in ``taken`` already.

    Tables don't tell letter case apart, so a field whose name is in use gets a number.
    """
    names = dict(taken)
    used = {name.lower() for name in [*names.values(), *ROW_COLUMNS, ELEMENT]}
    for path in sorted(set(paths) - set(names)):
        name, number = path or ELEMENT, 2
        while path and name.lower() in used:
            name, number = f"{path}~{number}", number + 1
        used.add(name.lower())
        names[path] = name
    return names


def field_path(column: str) -> str:
    """The field path that a column was named for."""
    head, mark, number = column.rpartition("~")
    return "" if column == ELEMENT else head if mark and number.isdigit() and int(number) > 1 else column


def table_folder(root: str, table_name: str) -> str:
    return join_path(root, quote(table_name, safe="").replace("~", "%7E").replace("%", "~"))


def nested_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All tables below ``root`` by name, each with the columns of all loads."""
    names = {unquote(child.replace("~", "%")) for child in list_children(spark, root) if not child.startswith(("_", "."))}
    return {name: spark.read.option("mergeSchema", "true").parquet(table_folder(root, name)) for name in sorted(names)}


def append_nested(values: DataFrame, root: str) -> dict[str, DataFrame]:
    """Append the rows of nested values to their tables, which are created if absent.

    A field that a table has never seen becomes a new column of it; earlier rows
    have NULL there.  A JSON null is a VARIANT null, which is not NULL.  ``values``
    is read once per table, so it should be stored.
    """
    spark = values.sparkSession
    known: dict[str, set[str]] = {}
    # One row per field of the data, not per record.
    for row in values.select("table_name", "column_name").distinct().collect():
        known.setdefault(row.table_name, set()).add(row.column_name)
    for table, paths in known.items():
        folder = table_folder(root, table)
        old = spark.read.option("mergeSchema", "true").parquet(folder).columns if read_or_none(spark, folder) else ()
        names = column_names(paths, {field_path(c): c for c in old if c not in ROW_COLUMNS})
        own = values.filter(F.col("table_name") == table)
        rows = own.groupBy("document", "row_path").agg(
            F.first("parent_path").alias("_parent_path"), F.first("position").alias("_position"),
            *[F.first(F.when(F.col("column_name") == path, F.col("value")), ignorenulls=True).alias(names[path])
              for path in sorted(paths)])
        rows.withColumnsRenamed({"document": "_document", "row_path": "_row_path"}).write.mode("append").parquet(folder)
    return nested_tables(spark, root)


def table_values(table: DataFrame, table_name: str) -> DataFrame:
    """The values of a table's rows again, one per row, with kind and content."""
    cells = F.explode(F.array(*[F.struct(F.lit(field_path(c)).alias("column_name"), F.col(f"`{c}`").alias("value"))
                                for c in table.columns if c not in ROW_COLUMNS])).alias("cell")
    kind = F.regexp_extract(F.schema_of_variant("value"), r"^\w+", 0)
    is_text = F.col("kind").isin("string", "boolean")
    return (table.select("_document", "_row_path", "_parent_path", cells).select("_document", "_row_path", "_parent_path", "cell.*")
            .filter("value is not null")
            .withColumn("kind", F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
                        .when(kind == "VOID", "null").otherwise("number"))
            .select(F.col("_document").alias("document"), F.lit(table_name).alias("table_name"),
                    F.col("_row_path").alias("row_path"), F.col("_parent_path").alias("parent_path"), "column_name", "kind",
                    F.when(is_text, F.try_variant_get("value", "$", "string")).alias("text_value"),
                    F.when(F.col("kind") == "number", F.try_variant_get("value", "$", "double")).alias("number_value")))
