"""Tumbling-window arithmetic on integer ticks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The greatest BIGINT; a window that ends beyond it cannot be reported.
LAST_TICK = (1 << 63) - 1


def tumbling_start(t: Column | str, width: int) -> Column:
    """``floor(t / width) * width``, correct for negative ticks too; null where that is below a BIGINT."""
    c = F.col(t) if isinstance(t, str) else t
    return F.try_subtract(c, F.pmod(c, F.lit(int(width))))


def check_width(width: int, name: str = "width") -> int:
    w = int(width)
    if w < 1:
        raise ValueError(f"{name} must be an integer >= 1, got {width!r}")
    return w
