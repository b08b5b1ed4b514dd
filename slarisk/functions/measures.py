"""Aggregate measures shared by the reports.

* *flagged tickets*: ``count(is_delayed)``, rows whose breach flag is known;
* *breach rate*: ``100 * avg(is_delayed)``, null when no flag is known;
* *mean delay*: the mean over known ``delay_hours`` of the delay floored at 0, so early
  tickets count as 0 and open tickets (null delay) are skipped, not counted as 0.

``greatest(NULL, 0)`` is 0 in Spark, which would turn open tickets into zeros; the floor
is therefore written as a ``CASE`` that keeps nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floored_at_zero(col: str | Column) -> Column:
    """``col`` with negative values replaced by 0; null (and NaN) stay as they are."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c < 0, F.lit(0.0)).otherwise(c.cast("double"))


def flagged_tickets(flag: str = "is_delayed") -> Column:
    """Number of rows with a known breach flag."""
    return F.count(flag)


def breach_rate(flag: str = "is_delayed") -> Column:
    """Percentage of known flags that are 1; null when none is known."""
    return F.lit(100.0) * F.avg(F.col(flag).cast("double"))


def mean_floored_delay(delay: str = "delay_hours") -> Column:
    """Mean over known delays of the delay floored at zero."""
    return F.avg(floored_at_zero(delay))
