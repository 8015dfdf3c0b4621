"""Code-to-label mappings expressed as native CASE expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vendor codes of the trip records and the companies they stand for.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}

# Payment codes of the warehouse models, 1 to 6; every other code is 'Unknown'.
PAYMENT_DESCRIPTIONS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided",
}

# Payment lookup of the date-window pipeline, codes 0 to 6.
PAYMENT_TYPE_NAMES = {
    0: "flex_fare",
    1: "credit_card",
    2: "cash",
    3: "no_charge",
    4: "dispute",
    5: "unknown",
    6: "voided_trip",
}


def map_codes(c: str | Column, mapping: Mapping, default=None) -> Column:
    """Map codes to labels with a CASE chain; unmapped codes get ``default``."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for code, label in mapping.items():
        cond = col == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
