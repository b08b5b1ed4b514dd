"""Building diagnostics: every building against the portfolio, in one pass.

The reports cover all buildings at once; an optional ``building_id`` restricts each
output to exactly that building's slice of the all-buildings output.  Per-building
top-k uses ``row_number`` windows partitioned by building, which Spark plans with a
partial ``WindowGroupLimit`` before the shuffle, so even a building holding a third
of all tickets sends only ``k`` rows per map task to its reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slarisk.functions.bands import RPS_HIGH
from slarisk.functions.measures import breach_rate, flagged_tickets, mean_floored_delay


def _slice(df: DataFrame, building_id: int | None) -> DataFrame:
    return df if building_id is None else df.where(F.col("building_id") == F.lit(building_id))


def _known_buildings(df: DataFrame) -> DataFrame:
    return df.where(F.col("building_id").isNotNull())


def busiest_building(current: DataFrame) -> int | None:
    """The building with most current tickets, ties to the smaller id (one row to the driver)."""
    row = (
        _known_buildings(current)
        .groupBy("building_id")
        .count()
        .orderBy(F.col("count").desc(), "building_id")
        .select("building_id")
        .first()
    )
    return None if row is None else int(row[0])


def building_tickets(current: DataFrame, building_id: int) -> DataFrame:
    """The current tickets of one building."""
    return current.where(F.col("building_id") == F.lit(building_id)).select(
        "ticket_id", "building_id", "urgency", "macro_category", "management", "sla_hours", "delay_hours", "is_delayed"
    )


def building_summary(scored: DataFrame, building_id: int | None = None) -> DataFrame:
    """Per building: all tickets, breach rate, mean floored delay and mean score."""
    return (
        _slice(_known_buildings(scored), building_id)
        .groupBy("building_id")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            breach_rate().alias("breach_rate"),
            mean_floored_delay().alias("mean_delay_hours"),
            F.avg("rps").alias("mean_rps"),
        )
    )


def portfolio_baseline(scored: DataFrame) -> DataFrame:
    """One row: breach rate, mean floored delay and mean score over all current tickets."""
    return scored.agg(
        breach_rate().alias("breach_rate"),
        mean_floored_delay().alias("mean_delay_hours"),
        F.avg("rps").alias("mean_rps"),
    )


def building_vs_portfolio(scored: DataFrame, building_id: int | None = None, per: Sequence[str] = ()) -> DataFrame:
    """Building summary with its differences from the whole-portfolio baseline.

    One pass: a grouping-sets aggregation yields every building's row and the portfolio
    row (all current tickets, null buildings and the building itself included, before
    any filter); the baseline is then attached from that single row by a window over the
    aggregated rows, one per building.  With ``per``, each group of these columns is a portfolio of its own.
    """
    measures = [
        F.count(F.lit(1)).alias("tickets"),
        breach_rate().alias("breach_rate"),
        mean_floored_delay().alias("mean_delay_hours"),
        F.avg("rps").alias("mean_rps"),
    ]
    rows = scored.groupingSets([[*per, "building_id"], [*per]], *per, "building_id").agg(F.grouping_id().alias("_gid"), *measures)
    everything = Window.partitionBy(*per)
    base = {m: F.max(F.when(F.col("_gid") == 1, F.col(m))).over(everything) for m in ("breach_rate", "mean_delay_hours", "mean_rps")}
    compared = rows.select(
        "_gid",
        *per,
        "building_id",
        "tickets",
        "breach_rate",
        "mean_delay_hours",
        "mean_rps",
        (F.col("breach_rate") - base["breach_rate"]).alias("breach_rate_delta_pp"),
        (F.col("mean_delay_hours") - base["mean_delay_hours"]).alias("mean_delay_delta_hours"),
        (F.col("mean_rps") - base["mean_rps"]).alias("mean_rps_delta"),
    )
    per_building = compared.where((F.col("_gid") == 0) & F.col("building_id").isNotNull()).drop("_gid")
    return _slice(per_building, building_id)


def contractor_performance(current: DataFrame, min_tickets: int = 5, building_id: int | None = None) -> DataFrame:
    """Per building, contractors with at least ``min_tickets`` flagged tickets, ranked by rate."""
    stats = (
        _slice(_known_buildings(current), building_id)
        .where(F.col("management").isNotNull())
        .groupBy("building_id", "management")
        .agg(flagged_tickets().alias("tickets"), breach_rate().alias("breach_rate"))
        .where(F.col("tickets") >= min_tickets)
    )
    w = Window.partitionBy("building_id").orderBy(F.col("breach_rate").asc_nulls_last(), "management")
    return stats.withColumn("rank", F.row_number().over(w))


def buildings_by_volume(current: DataFrame, building_id: int | None = None) -> DataFrame:
    """All buildings by number of current tickets, largest first, with a display label.

    Ranks are computed before the optional filter, so a building keeps its portfolio rank.
    """
    counts = _known_buildings(current).groupBy("building_id").agg(F.count(F.lit(1)).alias("tickets"))
    w = Window.orderBy(F.col("tickets").desc(), "building_id")
    ranked = counts.select(
        F.row_number().over(w).alias("rank"),
        "building_id",
        "tickets",
        F.format_string("Building %d (%d tickets)", F.col("building_id"), F.col("tickets")).alias("label"),
    )
    return _slice(ranked, building_id)


def building_top_categories(current: DataFrame, k: int = 8, building_id: int | None = None) -> DataFrame:
    """Per building, the ``k`` categories with most flagged tickets (ties by code), with rates."""
    stats = (
        _slice(_known_buildings(current), building_id)
        .where(F.col("macro_category").isNotNull())
        .groupBy("building_id", "macro_category")
        .agg(flagged_tickets().alias("tickets"), breach_rate().alias("breach_rate"))
    )
    w = Window.partitionBy("building_id").orderBy(F.col("tickets").desc(), "macro_category")
    return (
        stats.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("building_id", "rank", "macro_category", "tickets", "breach_rate")
    )


def _risk_order() -> list[Column]:
    return [F.col("rps").desc_nulls_last(), F.col("ticket_id").asc()]


def top_risk_tickets(scored: DataFrame, k: int = 10, building_id: int | None = None) -> DataFrame:
    """Per building, the ``k`` tickets with the highest unrounded score (null last, ties by id)."""
    w = Window.partitionBy("building_id").orderBy(*_risk_order())
    return (
        _slice(_known_buildings(scored), building_id)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "building_id", "rank", "ticket_id", "urgency", "macro_category", "management",
            "sla_hours", "delay_hours", "pred_proba", "pred_delay_hours", "rps",
        )
    )


# Display names of the formatted top-risk report, in column order.
RISK_REPORT_COLUMNS = {
    "urgency": "Urgency",
    "macro_category": "Category",
    "management": "Contractor",
    "sla_hours": "SLA (h)",
    "delay_hours": "Actual Delay (h)",
    "pred_proba": "Pred. Prob.",
    "pred_delay_hours": "Pred. Delay (h)",
    "rps": "RPS",
}


def format_risk_report(top: DataFrame) -> DataFrame:
    """Top-risk rows for display: probability as a one-decimal percentage, delay and score as
    whole numbers, rounded half to even after ranking."""
    pct = F.rint(F.col("pred_proba") * F.lit(1000.0)) / F.lit(10.0)
    return top.select(
        "building_id",
        "rank",
        "ticket_id",
        F.col("urgency").alias(RISK_REPORT_COLUMNS["urgency"]),
        F.col("macro_category").alias(RISK_REPORT_COLUMNS["macro_category"]),
        F.col("management").alias(RISK_REPORT_COLUMNS["management"]),
        F.col("sla_hours").alias(RISK_REPORT_COLUMNS["sla_hours"]),
        F.col("delay_hours").alias(RISK_REPORT_COLUMNS["delay_hours"]),
        F.concat(F.format_number(pct, 1), F.lit("%")).alias(RISK_REPORT_COLUMNS["pred_proba"]),
        F.rint("pred_delay_hours").alias(RISK_REPORT_COLUMNS["pred_delay_hours"]),
        F.rint("rps").alias(RISK_REPORT_COLUMNS["rps"]),
    )


def building_monthly_trend(current: DataFrame, building_id: int | None = None) -> DataFrame:
    """Per (building, opening month): flagged tickets and breach rate."""
    return (
        _slice(_known_buildings(current), building_id)
        .where(F.col("opening_month").isNotNull())
        .groupBy("building_id", "opening_month")
        .agg(flagged_tickets().alias("tickets"), breach_rate().alias("breach_rate"))
    )


def building_risk_ranking(scored: DataFrame, buildings: DataFrame) -> DataFrame:
    """Registered buildings with current tickets, ranked by mean score, with high-score share.

    Tickets are aggregated per building first; the join then meets one row per building
    on each side, and tickets of unregistered ids drop out.
    """
    high = F.when(F.col("rps") > F.lit(RPS_HIGH), 1.0).when(F.col("rps").isNotNull(), 0.0)
    stats = (
        _known_buildings(scored)
        .groupBy("building_id")
        .agg(F.count(F.lit(1)).alias("tickets"), F.avg("rps").alias("mean_rps"), F.avg(high).alias("high_share"))
    )
    joined = stats.join(buildings.select("building_id", "name", "site"), "building_id", "inner")
    w = Window.orderBy(F.col("mean_rps").desc_nulls_last(), "building_id")
    return joined.select(
        "building_id", "name", "site", "tickets", "mean_rps", "high_share", F.row_number().over(w).alias("rank")
    )
