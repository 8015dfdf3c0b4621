"""Rearrange texts so that a model learns to fill in their middle.

A text is cut into prefix, middle and suffix, and the middle moves to the end.
Where to cut, and which order the parts get, follows from a digest of the
identifier, so a rerun gives the same corpus.  The text is a sequence of units,
by default single code points.  Counting them gives the range of the cuts, and
one pattern per row, with a possessive group of exactly so many units for each
part, takes the text apart and rearranges it in a single match.

Defined results: a null text counts as empty, and an empty text stays as it is,
as does one that holds a marker itself, so every output can be turned back into
its text.  A null identifier is read as an empty one; repeated rows are cut alike.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
ANY_MARKER = "|".join(map(re.escape, MARKERS))
CODE_POINT = "."
BLOCK_UNITS = 1000  # counted at once, so that long texts don't become long arrays


def count_units(text: F.Column, unit: str) -> F.Column:
    """How many units the text has, matched from left to right."""
    block = F.lit(f"(?s)(?:{unit}){{{BLOCK_UNITS}}}+")
    rest = F.regexp_replace(text, block, F.lit(""))
    return (F.regexp_count(text, block).cast("long") * BLOCK_UNITS
            + F.regexp_count(rest, F.lit(f"(?s)(?:{unit})")))


def _draws(key: F.Column) -> list[F.Column]:
    """Four numbers of 32 bits from the digest of a key."""
    digest = F.sha2(key, 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def rearrange(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = CODE_POINT,
              seed: str = "1", plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``id``, ``n_units``, ``form``, ``prefix_units``, ``middle_units`` and ``output`` of each row.

    ``form`` is ``plain`` for an unchanged text, ``psm`` for prefix, suffix and
    middle in this order, and ``spm`` with the suffix first.  ``unit`` is a
    pattern; every text must be a sequence of its matches.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    first, second, plain, order = _draws(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), count_units(text, unit).alias("n_units"),
                       first.alias("first"), second.alias("second"), plain.alias("plain"), order.alias("order"))
    cuts = rows.select(
        "id", "text", "n_units",
        F.when((F.col("text") == "") | F.col("text").rlike(ANY_MARKER)
               | (F.col("plain") % 100 >= 100 - plain_percent), "plain")
        .when(F.col("order") % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"),
        (F.col("first") % (F.col("n_units") + 1)).alias("a"), (F.col("second") % (F.col("n_units") + 1)).alias("b"))
    moved = F.col("form") != "plain"
    parts = cuts.select("id", "text", "n_units", "form", F.when(moved, F.least("a", "b")).alias("prefix_units"),
                        F.when(moved, F.abs(F.col("a") - F.col("b"))).alias("middle_units"))
    pattern = F.format_string(f"(?s)\\A((?:{unit}){{%d}}+)((?:{unit}){{%d}}+)(.*+)\\z", "prefix_units", "middle_units")
    replacement = F.when(F.col("form") == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(
        f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    return parts.select("id", "n_units", "form", "prefix_units", "middle_units",
                        F.when(moved, F.regexp_replace("text", pattern, replacement))
                        .otherwise(F.col("text")).alias("output"))


def restore(output: F.Column, form: F.Column) -> F.Column:
    """The text that an output was made from."""
    part = F.split(output, ANY_MARKER)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))
