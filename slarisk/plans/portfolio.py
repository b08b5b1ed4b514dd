"""Portfolio reports over the current ticket history.

Every report is a grouped aggregation planned as partial (map-side) plus final hash
aggregation, so a hot building or category is pre-aggregated in every task before the
shuffle.  Null grouping keys are dropped where a report is "per value", and kept in
portfolio totals.  Ranks over aggregated rows use windows only over domain-bounded
sets (contractors, buildings, hours of the week); top-k over tickets uses limits and
partial window group limits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slarisk.functions.measures import breach_rate, flagged_tickets, mean_floored_delay
from slarisk.operators.quantiles import rank_matched_quantiles


def portfolio_summary(current: DataFrame) -> DataFrame:
    """One row: all current tickets, distinct buildings, breach rate and mean floored delay."""
    return current.agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_distinct("building_id").alias("buildings"),
        breach_rate().alias("breach_rate"),
        mean_floored_delay().alias("mean_delay_hours"),
    )


def _rate_by(current: DataFrame, keys: list[str]) -> DataFrame:
    df = current
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    return df.groupBy(*keys).agg(flagged_tickets().alias("tickets"), breach_rate().alias("breach_rate"))


def delay_by_urgency(current: DataFrame) -> DataFrame:
    """Per urgency label as stored: flagged tickets and breach rate, highest rate first."""
    return _rate_by(current, ["urgency"]).orderBy(F.col("breach_rate").desc_nulls_last(), "urgency")


def delay_by_category(current: DataFrame, min_tickets: int = 100) -> DataFrame:
    """Per category with at least ``min_tickets`` flagged tickets, lowest rate first."""
    return (
        _rate_by(current, ["macro_category"])
        .where(F.col("tickets") >= min_tickets)
        .orderBy(F.col("breach_rate").asc_nulls_last(), "macro_category")
    )


def monthly_trend(current: DataFrame) -> DataFrame:
    """Per opening month of year (years pooled): flagged tickets and breach rate."""
    return _rate_by(current, ["opening_month"]).orderBy("opening_month")


def top_buildings(current: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` buildings with most flagged tickets (ties: smaller id), with breach rates."""
    top = _rate_by(current, ["building_id"]).orderBy(F.col("tickets").desc(), "building_id").limit(k)
    w = Window.orderBy(F.col("tickets").desc(), "building_id")
    return top.select(
        F.row_number().over(w).alias("rank"),
        "building_id",
        F.col("building_id").cast("string").alias("building_label"),
        "tickets",
        "breach_rate",
    )


def breach_rate_by_hour_and_weekday(current: DataFrame) -> DataFrame:
    """Per (weekday, hour) of opening: flagged tickets, breach rate, mean floored delay."""
    return (
        current.where(F.col("opening_dow").isNotNull() & F.col("opening_hour").isNotNull())
        .groupBy("opening_dow", "opening_hour")
        .agg(
            flagged_tickets().alias("tickets"),
            breach_rate().alias("breach_rate"),
            mean_floored_delay().alias("mean_delay_hours"),
        )
        .orderBy("opening_dow", "opening_hour")
    )


def sla_tier_performance(current: DataFrame) -> DataFrame:
    """Per SLA tier: flagged tickets, breach rate, mean floored delay and worst delay."""
    return (
        current.where(F.col("sla_hours").isNotNull())
        .groupBy("sla_hours")
        .agg(
            flagged_tickets().alias("tickets"),
            breach_rate().alias("breach_rate"),
            mean_floored_delay().alias("mean_delay_hours"),
            F.max(F.col("delay_hours").cast("double")).alias("max_delay_hours"),
        )
        .orderBy("sla_hours")
    )


def urgency_category_month_rollup(current: DataFrame) -> DataFrame:
    """Breach rates by (level, category, month), (level, category), (level) and in total."""
    rolled = (
        current.where(F.col("urgency_level").isNotNull() & F.col("macro_category").isNotNull())
        .rollup("urgency_level", "macro_category", "opening_month")
        .agg(
            (F.lit(3) - F.grouping("urgency_level") - F.grouping("macro_category") - F.grouping("opening_month"))
            .cast("int")
            .alias("grouping_level"),
            flagged_tickets().alias("tickets"),
            breach_rate().alias("breach_rate"),
        )
    )
    return rolled.select(
        "grouping_level", "urgency_level", "macro_category", "opening_month", "tickets", "breach_rate"
    ).orderBy(F.col("grouping_level").desc(), "urgency_level", "macro_category", "opening_month")


def contractor_league_table(current: DataFrame, min_tickets: int = 5) -> DataFrame:
    """Contractors with at least ``min_tickets`` flagged tickets, ranked by breach rate."""
    stats = (
        current.where(F.col("management").isNotNull())
        .groupBy("management")
        .agg(
            flagged_tickets().alias("tickets"),
            breach_rate().alias("breach_rate"),
            mean_floored_delay().alias("mean_delay_hours"),
            F.count_distinct("building_id").alias("buildings"),
        )
        .where(F.col("tickets") >= min_tickets)
    )
    w = Window.orderBy(F.col("breach_rate").asc_nulls_last(), "management")
    return stats.withColumn("rank", F.row_number().over(w))


def contractor_category_matrix(current: DataFrame) -> DataFrame:
    """Breach rate and mean floored delay per (contractor, category) with any known flag."""
    return (
        current.where(F.col("management").isNotNull() & F.col("macro_category").isNotNull())
        .groupBy("management", "macro_category")
        .agg(
            flagged_tickets().alias("tickets"),
            breach_rate().alias("breach_rate"),
            mean_floored_delay().alias("mean_delay_hours"),
        )
        .where(F.col("tickets") > 0)
    )


def cohort_stats(current: DataFrame) -> DataFrame:
    """Per (category, urgency level) cohort: all tickets, breach rate, mean floored delay."""
    return (
        current.where(F.col("macro_category").isNotNull() & F.col("urgency_level").isNotNull())
        .groupBy("macro_category", "urgency_level")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            breach_rate().alias("breach_rate"),
            mean_floored_delay().alias("mean_delay_hours"),
        )
    )


def similar_tickets(current: DataFrame, category: str = "el", urgency_level: int = 2) -> DataFrame:
    """Tickets of exactly this category and urgency level; nulls never match."""
    return current.where(
        (F.col("macro_category") == F.lit(category)) & (F.col("urgency_level") == F.lit(urgency_level))
    ).select("ticket_id", "building_id", "macro_category", "urgency_level", "delay_hours", "is_delayed")


def delay_quantiles_by_category(current: DataFrame) -> DataFrame:
    """Median and 90th percentile of the (unfloored) delay per category, as observed values
    whose count of smaller delays is nearest the target rank (see ``rank_matched_quantiles``)."""
    q = rank_matched_quantiles(
        current.where(F.col("macro_category").isNotNull()), "delay_hours", [0.5, 0.9], ["macro_category"]
    )
    return q.select("macro_category", "n", F.col("q0").alias("p50_delay_hours"), F.col("q1").alias("p90_delay_hours"))


def resolution_hours() -> F.Column:
    """Hours from opening to closing, microsecond-exact; null while open."""
    return (F.unix_micros("closed_at") - F.unix_micros("opened_at")).cast("double") / F.lit(3_600_000_000.0)


def resolution_time_by_contractor(current: DataFrame) -> DataFrame:
    """Median and 90th percentile of resolution hours per contractor, over closed tickets."""
    closed = current.where(F.col("closed_at").isNotNull() & F.col("management").isNotNull())
    q = rank_matched_quantiles(closed.withColumn("_hours", resolution_hours()), "_hours", [0.5, 0.9], ["management"])
    return q.select("management", "n", F.col("q0").alias("p50_hours"), F.col("q1").alias("p90_hours"))


def utc_date(ts: str) -> F.Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_open_backlog(current: DataFrame) -> DataFrame:
    """Tickets open at the end of every day from the first to the last opening date.

    A ticket is open at the end of day ``d`` when it opened on or before ``d`` and is
    not closed by then.  Each ticket contributes +1 on its opening date and -1 on its
    closing date (only when it closes on a later date), so the backlog is a running
    sum of per-day contributions: the tickets are aggregated per day first, and only
    the per-day rows (one per calendar day) are ranked in order.
    """
    t = current.select(utc_date("opened_at").alias("open_day"), utc_date("closed_at").alias("close_day"))
    closes_later = F.col("close_day").isNotNull() & (F.col("close_day") > F.col("open_day"))
    never_open = F.col("close_day").isNotNull() & (F.col("close_day") <= F.col("open_day"))
    events = t.select(
        F.explode(
            F.array(
                F.struct(F.col("open_day").alias("day"), F.when(never_open, 0).otherwise(1).alias("delta"),
                         F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                F.struct(F.col("close_day").alias("day"), F.when(closes_later, -1).otherwise(0).alias("delta"),
                         F.lit(0).alias("opened"), F.lit(1).alias("closed")),
            )
        ).alias("e")
    ).select("e.*").where(F.col("day").isNotNull())
    per_day = events.groupBy("day").agg(
        F.sum("delta").alias("delta"), F.sum("opened").alias("opened"), F.sum("closed").alias("closed")
    )
    # The days between two days with events repeat the earlier one's backlog.  Days before the
    # first opening (closings of never-open tickets) add 0 and are left out, as those after the last.
    by_day = Window.orderBy("day")
    opening = F.when(F.col("opened") > 0, F.col("day"))
    whole = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = per_day.select(
        "day", "opened", "closed",
        F.sum("delta").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("open_tickets"),
        F.lead("day").over(by_day).alias("next"),
        F.min(opening).over(whole).alias("first"),
        F.max(opening).over(whole).alias("last"),
    ).where(F.col("day").between(F.col("first"), F.col("last")))
    until = F.least(F.date_sub("next", 1), F.col("last"))
    filled = running.withColumn("event_day", F.col("day")).withColumn("day", F.explode(F.sequence("event_day", until)))
    on_event_day = F.col("day") == F.col("event_day")
    return filled.select(
        "day",
        F.col("open_tickets").cast("bigint").alias("open_tickets"),
        F.when(on_event_day, F.col("opened")).otherwise(0).cast("bigint").alias("opened"),
        F.when(on_event_day, F.col("closed")).otherwise(0).cast("bigint").alias("closed"),
    )


def contractor_monthly_trend(current: DataFrame) -> DataFrame:
    """Per (contractor, opening month): flagged tickets, breach rate and mean floored delay."""
    return (
        current.where(F.col("management").isNotNull() & F.col("opening_month").isNotNull())
        .groupBy("management", "opening_month")
        .agg(
            flagged_tickets().alias("tickets"),
            breach_rate().alias("breach_rate"),
            mean_floored_delay().alias("mean_delay_hours"),
        )
    )
