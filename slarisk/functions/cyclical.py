"""Cyclic encodings of opening time: a value on a circle as a sine and cosine pair.

Month 1-12 has period 12, weekday 0 (Monday) to 6 has period 7, hour 0-23 has period
24.  Values outside those ranges use the same formula; a null gives a null pair.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# (stored column prefix, source column, period)
CYCLES = (("month", "opening_month", 12), ("dow", "opening_dow", 7), ("hour", "opening_hour", 24))

CYCLIC_COLUMNS = tuple(f"{p}_{fn}" for p, _, _ in CYCLES for fn in ("sin", "cos"))


def _angle(col: str | Column, period: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double") * F.lit(2.0 * math.pi / period)


def cyclic_sin(col: str | Column, period: int) -> Column:
    """sin(2*pi*x/period)."""
    return F.sin(_angle(col, period))


def cyclic_cos(col: str | Column, period: int) -> Column:
    """cos(2*pi*x/period)."""
    return F.cos(_angle(col, period))


def cyclical_columns() -> dict[str, Column]:
    """The six cyclic feature columns computed from ``opening_month/dow/hour``."""
    out: dict[str, Column] = {}
    for prefix, source, period in CYCLES:
        out[f"{prefix}_sin"] = cyclic_sin(source, period)
        out[f"{prefix}_cos"] = cyclic_cos(source, period)
    return out
