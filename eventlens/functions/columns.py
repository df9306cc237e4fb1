"""Column helpers.

Every helper returns a ``Column`` built from Spark built-ins, so it stays in
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer written with ASCII digits and an optional leading minus,
# nothing else: no blanks, signs, decimals or other digit scripts.  ``\z`` is
# the absolute end of input (``$`` would also match before a final newline).
INTEGER_TEXT = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: Column | str, n: int) -> Column:
    """Exact floor division of a 64-bit integer by ``n``, also for negative values."""
    c = _col(c).cast("long")
    return F.call_function("div", c - F.pmod(c, F.lit(n).cast("long")), F.lit(n).cast("long"))


def seconds_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds as a UTC timestamp."""
    return F.timestamp_seconds(_col(c))


def millis_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds as a UTC timestamp (millisecond precision)."""
    return F.timestamp_millis(_col(c))


def split_keep_inner(c: Column | str, sep: str) -> Column:
    """Split text at every occurrence of the one-character ``sep``.

    Empty pieces at the end are dropped, inner and leading empty pieces are
    kept, and text made only of separators (or empty text) gives an empty
    array.  This is the usual line-splitting rule of JVM string splitting.
    """
    c = _col(c)
    esc = "\\" + sep if sep in r"\^$.|?*+()[]{}-" else sep
    trimmed = F.regexp_replace(c, f"(?:{esc})+\\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, esc, -1)
    )


def strict_long(c: Column | str) -> Column:
    """Text to bigint when it is a plain ASCII integer in 64-bit range, else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("long"))


def strict_int(c: Column | str) -> Column:
    """Text to int when it is a plain ASCII integer in 32-bit range, else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))
