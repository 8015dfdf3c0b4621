"""Batch scoring of rows with a Python model, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DoubleType, StructField, StructType

from farebox.session import ship_package


class DistanceDurationModel:
    """Stand-in duration model: minutes = distance * ``minutes_per_mile``."""

    def __init__(self, minutes_per_mile: float = 5.0):
        self.minutes_per_mile = minutes_per_mile

    def predict(self, features: pd.DataFrame) -> pd.Series:
        return features["trip_distance"] * self.minutes_per_mile


def batch_score(df: DataFrame, model, columns: Sequence[str], output: str = "predicted_duration",
                output_type: DataType = DoubleType()) -> DataFrame:
    """Add ``output`` = ``model.predict(batch)`` to every row.

    Only ``columns`` are shipped to Python; rows travel as Arrow batches and
    the model is serialized once per task, not per row.
    """
    ship_package(df.sparkSession)
    selected = df.select(*columns)
    schema = StructType(list(selected.schema.fields) + [StructField(output, output_type, True)])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch[output] = model.predict(batch)
            yield batch

    return selected.mapInPandas(score, schema)


def row_transform(df: DataFrame, predicate, fn, schema: StructType | str) -> DataFrame:
    """Apply an opaque Python predicate and row mapper, back to a typed DataFrame.

    This is the slow path for logic that column expressions cannot state:
    rows travel to Python as Arrow batches and ``fn(row_dict)`` must return
    a dict with the fields of ``schema``.  Prefer column expressions.
    """
    ship_package(df.sparkSession)
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    names = out_schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [fn(r) for r in batch.to_dict("records") if predicate(r)]
            yield pd.DataFrame(rows, columns=names)

    return df.mapInPandas(run, out_schema)
