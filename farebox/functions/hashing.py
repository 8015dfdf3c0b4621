"""Row digests and surrogate keys.

Digests hash the text form of each field.  Two rows get the same digest when
their texts concatenate alike, which is what makes an insert-only merge on the
digest idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for NULL inside a surrogate key.
SURROGATE_NULL = "_null_"


def _as_text(c: str | Column) -> Column:
    """The field's text; the two floating-point zeros, being equal, share one."""
    col = F.col(c) if isinstance(c, str) else c
    text = col.cast("string")
    floating = F.typeof(col).isin("double", "float")
    return F.when(floating & (text == "-0.0"), F.lit("0.0")).otherwise(text)


def _joined(cols: Sequence[str | Column], sep: str, null_text: str) -> Column:
    return F.concat_ws(sep, *[F.coalesce(_as_text(c), F.lit(null_text)) for c in cols])


def row_hash_hex(cols: Sequence[str | Column], sep: str = "") -> Column:
    """Hex MD5 of the fields' texts, NULL as empty text, joined by ``sep``.

    With the default empty separator, fields whose texts concatenate alike
    collide, e.g. zones (1, 23) and (12, 3).
    """
    return F.md5(_joined(cols, sep, ""))


def row_hash_binary(cols: Sequence[str | Column], sep: str = "") -> Column:
    """16-byte binary MD5 of the fields' texts, NULL as empty text."""
    return F.unhex(row_hash_hex(cols, sep))


def surrogate_key(cols: Sequence[str | Column]) -> Column:
    """Text key equal for two rows exactly when all fields are equal.

    NULL equals NULL.  Fields are joined with a separator and NULL gets a
    marker no field text can take, then hashed.
    """
    return F.md5(_joined(cols, "-", SURROGATE_NULL))
