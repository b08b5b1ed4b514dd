"""Data-quality and freshness reports over the raw ticket export.

These read the raw history (all versions and repeats).  Each is written so that a
hot ticket or building is pre-aggregated on the map side before any shuffle, and the
register of buildings is only ever joined to per-building aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slarisk.functions import lookups

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000.0


def ticket_version_report(tickets: DataFrame) -> DataFrame:
    """Tickets exported more than once: rows, versions, exact repeats and changed columns.

    Rows equal in ``ticket_id`` and ``updated_at`` are copies of each other, so the versions
    tell how many distinct rows there are.  A column changed when it holds two distinct
    values, null counting as a value of its own: its min and max differ, or it is null in some
    rows and not in others.  All of this is summed up in every task before the shuffle.
    """
    others = [c for c in tickets.columns if c not in ("ticket_id", "updated_at")]
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("updated_at").alias("versions"),
        F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"),
    ]
    for c in others:
        aggs += [
            (F.min(c) != F.max(c)).alias(f"_ne_{c}"),
            F.count(c).alias(f"_nn_{c}"),
        ]
    per_ticket = tickets.groupBy("ticket_id").agg(*aggs).where(F.col("rows") >= 2)
    changed = [
        F.when(
            F.coalesce(F.col(f"_ne_{c}"), F.lit(False))
            | ((F.col(f"_nn_{c}") > 0) & (F.col(f"_nn_{c}") < F.col("rows"))),
            F.lit(c),
        )
        for c in sorted(others)
    ]
    return per_ticket.select(
        "ticket_id",
        F.col("rows").cast("bigint").alias("rows"),
        "versions",
        (F.col("rows") - F.col("versions")).cast("bigint").alias("exact_repeats"),
        "first_updated_at",
        "last_updated_at",
        F.filter(F.array(*changed), lambda x: x.isNotNull()).alias("changed_columns"),
    )


def event_time() -> Column:
    """The time a ticket version records: its closing, or its opening while open."""
    return F.coalesce(F.col("closed_at"), F.col("opened_at"))


def late_ticket_versions(tickets: DataFrame, late_days: int = 7) -> DataFrame:
    """Versions exported more than ``late_days`` days after the event they record.

    The latest version per ticket comes from a partial aggregation, and only the late
    versions are joined to it.
    """
    lag_micros = F.unix_micros("updated_at") - F.unix_micros(event_time())
    late = (
        tickets.select("ticket_id", "updated_at", event_time().alias("event_at"), lag_micros.alias("_lag"))
        .where(F.col("_lag") > F.lit(late_days * _MICROS_PER_DAY))
        .dropDuplicates(["ticket_id", "updated_at"])
    )
    latest = tickets.groupBy("ticket_id").agg(F.max("updated_at").alias("_latest"))
    return late.join(latest, "ticket_id").select(
        "ticket_id",
        "updated_at",
        "event_at",
        (F.col("_lag").cast("double") / F.lit(_MICROS_PER_HOUR)).alias("lag_hours"),
        (F.col("updated_at") >= F.col("_latest")).alias("is_current"),
    )


QUALITY_CHECKS = (
    "building_null",
    "building_unknown",
    "urgency_label",
    "urgency_level",
    "urgency_mismatch",
    "category_null",
    "category_unknown",
    "contractor_null",
    "sla_value",
    "open",
    "flag_mismatch",
    "closed_before_open",
)


def _row_checks() -> dict[str, Column]:
    label_ok = lookups.is_one_of("urgency", lookups.URGENCY_LEVELS)
    level_ok = lookups.is_one_of("urgency_level", [0, 1, 2])
    flag = F.col("is_delayed")
    delay = F.col("delay_hours")
    return {
        "building_null": F.col("building_id").isNull(),
        "urgency_label": ~label_ok,
        "urgency_level": ~level_ok,
        "urgency_mismatch": label_ok & level_ok & (lookups.urgency_level("urgency") != F.col("urgency_level")),
        "category_null": F.col("macro_category").isNull(),
        "category_unknown": F.col("macro_category").isNotNull() & ~lookups.is_one_of("macro_category", lookups.CATEGORY_NAMES),
        "contractor_null": F.col("management").isNull(),
        "sla_value": ~lookups.is_one_of("sla_hours", lookups.SLA_HOURS),
        "open": F.col("closed_at").isNull(),
        "flag_mismatch": delay.isNotNull() & flag.isNotNull() & (flag != F.when(delay > 0, 1).otherwise(0)),
        "closed_before_open": F.coalesce(F.col("closed_at") < F.col("opened_at"), F.lit(False)),
    }


def ticket_quality_report(tickets: DataFrame, buildings: DataFrame) -> DataFrame:
    """Rows failing each quality check, every check listed (zero included).

    Checks are summed per building id first; the register is joined to those
    per-building sums, so unknown ids are counted without joining ticket rows.
    """
    checks = _row_checks()
    per_building = tickets.groupBy("building_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(F.when(cond, 1).otherwise(0)).alias(name) for name, cond in checks.items()],
    )
    known = buildings.select("building_id", F.lit(True).alias("_registered")).distinct()
    flagged = per_building.join(known, "building_id", "left")
    unknown = F.when(F.col("building_id").isNotNull() & F.col("_registered").isNull(), F.col("_rows")).otherwise(0)
    totals = flagged.agg(
        F.sum(unknown).alias("building_unknown"),
        *[F.sum(name).alias(name) for name in checks],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(name).alias("check"), F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias("failing"))
                  for name in QUALITY_CHECKS])
    )
    return totals.select(stacked.alias("c")).select("c.check", "c.failing")


def orphan_building_tickets(current: DataFrame, buildings: DataFrame) -> DataFrame:
    """Building ids of current tickets missing from the register (null as one row)."""
    per_building = current.groupBy("building_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.min("opened_at").alias("first_opened_at"),
        F.max("opened_at").alias("last_opened_at"),
    )
    return per_building.join(buildings.select("building_id"), "building_id", "left_anti")
