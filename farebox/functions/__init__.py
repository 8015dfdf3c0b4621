"""Column-level helpers; every one returns a native Spark ``Column``."""

from farebox.functions.casts import nan_to_null, safe_cast, to_money
from farebox.functions.codes import map_codes
from farebox.functions.hashing import row_hash_binary, row_hash_hex, surrogate_key
from farebox.functions.time import (
    duration_hours, duration_minutes, epoch_seconds, format_time,
    from_epoch_millis, instant_to_wall_clock, parse_time, to_naive_utc, truncate_time,
    wall_clock_to_instant,
)

__all__ = [
    "duration_hours", "duration_minutes", "epoch_seconds",
    "format_time", "from_epoch_millis", "instant_to_wall_clock",
    "map_codes", "nan_to_null", "parse_time", "row_hash_binary", "row_hash_hex",
    "safe_cast", "surrogate_key", "to_money", "to_naive_utc", "truncate_time",
    "wall_clock_to_instant",
]
