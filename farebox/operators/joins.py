"""Joins.  Which side is broadcast is left to the planner, which knows the
sizes in bytes and can change its choice at run time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_lookup(fact: DataFrame, dim: DataFrame, on) -> DataFrame:
    """Add dimension columns; NULL where no row matches."""
    return fact.join(dim, on, "left")


def lookup_with_default(fact: DataFrame, dim: DataFrame, key: str, dim_key: str,
                        label: str, null_key=0, default_label="Unknown") -> DataFrame:
    """A NULL ``key`` becomes ``null_key``; an unmatched label becomes ``default_label``."""
    keyed = fact.withColumn(key, F.coalesce(F.col(key), F.lit(null_key)))
    lookup = dim.select(F.col(dim_key).alias("__lookup_key"), F.col(label).alias("__lookup_label"))
    joined = keyed.join(lookup, keyed[key] == lookup["__lookup_key"], "left")
    return joined.withColumn(label, F.coalesce(F.col("__lookup_label"), F.lit(default_label))) \
                 .drop("__lookup_key", "__lookup_label")


def role_join(fact: DataFrame, dim: DataFrame, dim_key: str,
              roles: Mapping[str, tuple[str, Mapping[str, str]]], how: str = "left") -> DataFrame:
    """Join one dimension once per role.

    ``roles`` maps a role name to ``(fact key column, {dim column: output name})``.
    With ``how='inner'`` a fact row needs a match in every role.
    """
    out = fact
    for role, (fact_key, columns) in roles.items():
        side = dim.select(F.col(dim_key).alias(f"__{role}_key"),
                          *[F.col(src).alias(dst) for src, dst in columns.items()])
        out = out.join(side, out[fact_key] == side[f"__{role}_key"], how).drop(f"__{role}_key")
    return out


def full_outer_join(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Align two inputs on keys; measures of a missing side stay NULL."""
    return a.join(b, list(keys), "full_outer")


def anti_join(source: DataFrame, target: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``source`` whose key has no match in ``target``."""
    keys = [key] if isinstance(key, str) else list(key)
    return source.join(target.select(*keys), keys, "left_anti")


def scalar_subquery_filter(df: DataFrame, other: DataFrame, c: str) -> DataFrame:
    """Keep rows with ``c`` strictly greater than ``max(other.c)``.

    The maximum is an uncorrelated scalar subquery, evaluated once.  When
    ``other`` is empty the maximum is NULL and every row is kept.
    """
    bound = other.agg(F.max(c)).scalar()
    return df.filter(bound.isNull() | (F.col(c) > bound))
