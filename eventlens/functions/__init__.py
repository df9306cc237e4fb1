"""Column expressions shared by the jobs (all JVM-side, inside codegen)."""

from eventlens.functions.columns import (
    floor_div,
    millis_to_timestamp,
    seconds_to_timestamp,
    split_keep_inner,
    strict_int,
    strict_long,
)

__all__ = [
    "floor_div",
    "millis_to_timestamp",
    "seconds_to_timestamp",
    "split_keep_inner",
    "strict_int",
    "strict_long",
]
