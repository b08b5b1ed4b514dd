"""Decision rules on scores: risk bands, priority bands and recommended actions.

Boundaries follow the scoring rules: a probability of exactly 0.7 is high and 0.4 is
medium; a Risk Priority Score of exactly 200 is medium and exactly 50 is low.  A null or
NaN input gives a null band (``NaN >= 0.7`` is true in Spark, so NaN is removed first).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probability thresholds of the risk band.
RISK_HIGH = 0.7
RISK_MEDIUM = 0.4

# Risk Priority Score thresholds of the priority band.
RPS_HIGH = 200.0
RPS_MEDIUM = 50.0

# Recommended actions by risk tier.
ACTION_PROACTIVE = "proactive_intervention"
ACTION_MONITOR = "standard_monitoring"
ACTION_ROUTINE = "routine_handling"

# A proactive intervention checks progress after a third of the SLA; monitoring escalates at 70%.
CHECKPOINT_DIVISOR = 3.0
ESCALATE_FRACTION = 0.7


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _known(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def risk_band(proba: str | Column = "pred_proba", high: float = RISK_HIGH, medium: float = RISK_MEDIUM) -> Column:
    """``high`` when proba >= high, ``medium`` when >= medium, else ``low``; null for null/NaN."""
    p = _col(proba)
    return (
        F.when(~_known(p), F.lit(None).cast("string"))
        .when(p >= high, "high")
        .when(p >= medium, "medium")
        .otherwise("low")
    )


def rps_band(rps: str | Column = "rps", high: float = RPS_HIGH, medium: float = RPS_MEDIUM) -> Column:
    """``high`` when rps > high, ``medium`` when > medium, else ``low``; null for null/NaN."""
    r = _col(rps)
    return (
        F.when(~_known(r), F.lit(None).cast("string"))
        .when(r > high, "high")
        .when(r > medium, "medium")
        .otherwise("low")
    )


def recommended_action(proba: str | Column = "pred_proba", high: float = RISK_HIGH, medium: float = RISK_MEDIUM) -> Column:
    """Action tier by probability alone; null for a null/NaN probability."""
    p = _col(proba)
    return (
        F.when(~_known(p), F.lit(None).cast("string"))
        .when(p >= high, ACTION_PROACTIVE)
        .when(p >= medium, ACTION_MONITOR)
        .otherwise(ACTION_ROUTINE)
    )


def checkpoint_hours(proba: str | Column = "pred_proba", sla: str | Column = "sla_hours") -> Column:
    """Progress checkpoint (a third of the SLA) for proactive interventions, else null."""
    return F.when(recommended_action(proba) == ACTION_PROACTIVE, _col(sla) / F.lit(CHECKPOINT_DIVISOR))


def escalate_hours(proba: str | Column = "pred_proba", sla: str | Column = "sla_hours") -> Column:
    """Escalation time (70% of the SLA) for monitored tickets, else null."""
    return F.when(recommended_action(proba) == ACTION_MONITOR, F.lit(ESCALATE_FRACTION) * _col(sla))
