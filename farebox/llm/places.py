"""Where a row stands in its files: a key that is unique for every row, also
where identifiers are null or repeated."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import new_workspace

PLACE = "struct(_metadata.file_path as file, _metadata.row_index as row)"


def with_place(docs: DataFrame, name: str = "place") -> DataFrame:
    """Add the file and row number of each row.

    Rows that do not come straight from Parquet files are first written to the
    shared work folder.
    """
    try:
        return docs.withColumn(name, F.expr(PLACE))
    except AnalysisException:
        folder = new_workspace(docs.sparkSession, "rows")
        docs.write.parquet(folder)
        return docs.sparkSession.read.schema(docs.schema).parquet(folder).withColumn(name, F.expr(PLACE))


def without(docs: DataFrame, name: str, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose place is not in ``dropped``, without the place column."""
    return docs.join(dropped.select(F.col("place").alias(name)), name, "left_anti").drop(name)
