"""Model quality and score distributions over the scored current history.

All measures are aggregations of the scored table: exact counts and sums, Spark's
stable variance for R-squared, a distributed rank sum for the ROC AUC, and a mergeable
quantile sketch refined to the best-ranked observed value for cut-offs and quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slarisk.functions import bands
from slarisk.functions.measures import floored_at_zero
from slarisk.operators import scoring
from slarisk.operators.features import FeatureSpec
from slarisk.operators.quantiles import rank_matched_quantiles
from slarisk.operators.ranking import mann_whitney_auc, r_squared
from slarisk.operators.trees import TreeEnsemble, sigmoid

RPS_QUANTILES = (0.5, 0.75, 0.9, 0.95, 0.99)


def evaluate_breach_auc(scored: DataFrame) -> DataFrame:
    """ROC AUC of breach probability against actual breaches (ties count one half)."""
    return mann_whitney_auc(scored, "pred_proba", "is_delayed")


def log_target(shift: float | None) -> F.Column:
    """The regressor's training target ``ln(1 + delay_hours + shift)``."""
    if shift is None:
        return F.lit(None).cast("double")
    return F.log1p(F.col("delay_hours").cast("double") + F.lit(float(shift)))


def evaluate_delay_r2(scored: DataFrame, shift: float | None) -> DataFrame:
    """R-squared of the regressor on its log scale and on floored hours."""
    rows = scored.where(F.col("delay_hours").isNotNull()).select(
        log_target(shift).alias("t_log"),
        "pred_delay_log",
        floored_at_zero("delay_hours").alias("t_hours"),
        "pred_delay_hours",
    )
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        r_squared("t_log", "pred_delay_log").alias("r2_log"),
        r_squared("t_hours", "pred_delay_hours").alias("r2_hours"),
    )


def triage_top_fifth_by_rps(scored: DataFrame, fraction: float = 0.2) -> DataFrame:
    """The top ``fraction`` of tickets by score and the share of actual delay they carry.

    The cut-off is the score whose count of smaller scores is nearest the target rank
    (``rank_matched_quantiles``), computed once as a scalar subquery; everything after
    it is an exact aggregation.
    """
    rated = scored.where(F.col("rps").isNotNull())
    cutoff = rank_matched_quantiles(rated, "rps", [1.0 - fraction]).select("q0").scalar()
    delay = floored_at_zero("delay_hours")
    picked = F.col("rps") >= cutoff
    totals = rated.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(picked, 1)).alias("triaged"),
        F.sum(F.when(picked, delay)).alias("triaged_delay"),
        F.sum(delay).alias("total_delay"),
    )
    return totals.select(
        cutoff.alias("cutoff_rps"),
        "triaged",
        (F.col("triaged") / F.col("n")).alias("ticket_share"),
        F.when(F.col("total_delay") != 0, F.coalesce(F.col("triaged_delay"), F.lit(0.0)) / F.col("total_delay")).alias(
            "delay_share"
        ),
    ).where(F.col("n") > 0)


def rps_band_distribution(scored: DataFrame) -> DataFrame:
    """Tickets, share of all current tickets and mean score per priority band (null band included).

    One pass: grouping sets give the bands and the total together; the total is attached
    to the band rows by a window over those few rows.
    """
    banded = scored.select(bands.rps_band("rps").alias("rps_band"), "rps")
    rows = banded.groupingSets([["rps_band"], []], "rps_band").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("tickets"), F.avg("rps").alias("mean_rps")
    )
    total = F.max(F.when(F.col("_gid") == 1, F.col("tickets"))).over(Window.partitionBy())
    return rows.select("_gid", "rps_band", "tickets", (F.col("tickets") / total).alias("share"), "mean_rps").where(
        F.col("_gid") == 0
    ).drop("_gid")


def probability_calibration_by_band(scored: DataFrame) -> DataFrame:
    """Predicted against actual breach rate per risk band, over tickets with a known flag."""
    return (
        scored.where(F.col("is_delayed").isNotNull())
        .groupBy(bands.risk_band("pred_proba").alias("risk_band"))
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            (F.lit(100.0) * F.avg("pred_proba")).alias("mean_predicted"),
            (F.lit(100.0) * F.avg(F.col("is_delayed").cast("double"))).alias("breach_rate"),
        )
        .withColumn("gap_pp", F.col("mean_predicted") - F.col("breach_rate"))
    )


def rps_quantiles(scored: DataFrame, quantiles: tuple[float, ...] = RPS_QUANTILES) -> DataFrame:
    """Score quantiles across the portfolio, one row per quantile: observed scores whose count
    of smaller scores is nearest the target rank."""
    qs = list(quantiles)
    matched = rank_matched_quantiles(scored, "rps", qs)
    values = matched.select(F.array(*[F.col(f"q{i}") for i in range(len(qs))]).alias("v"))
    return values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("v").alias("rps"))).alias("z")
    ).select(F.col("z.quantile").alias("quantile"), F.col("z.rps").alias("rps"))


def monthly_model_monitoring(scored: DataFrame) -> DataFrame:
    """Per opening month: predicted and actual breach rate, predicted and actual delay."""
    flagged = F.col("is_delayed").isNotNull()
    delayed = F.col("delay_hours").isNotNull()
    return (
        scored.where(F.col("opening_month").isNotNull())
        .groupBy("opening_month")
        .agg(
            F.count("is_delayed").alias("tickets"),
            (F.lit(100.0) * F.avg(F.when(flagged, F.col("pred_proba")))).alias("predicted_rate"),
            (F.lit(100.0) * F.avg(F.col("is_delayed").cast("double"))).alias("breach_rate"),
            F.avg(F.when(delayed, F.col("pred_delay_hours"))).alias("predicted_delay_hours"),
            F.avg(floored_at_zero("delay_hours")).alias("actual_delay_hours"),
        )
        .orderBy("opening_month")
    )


def top_risk_open_tickets(scored: DataFrame, k: int = 100) -> DataFrame:
    """Portfolio work queue: the ``k`` open tickets with the highest score (null last, ties by id).

    Planned as a take-ordered: every task keeps its own best ``k`` rows.
    """
    order = [F.col("rps").desc_nulls_last(), F.col("ticket_id").asc()]
    top = scored.where(F.col("closed_at").isNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "ticket_id", "building_id", "urgency", "macro_category", "management", "opened_at", "pred_proba", "rps",
    )


def model_split_usage(nodes: DataFrame) -> DataFrame:
    """Per model version and feature: split nodes, trees using it and its share of splits."""
    splits = nodes.where(F.col("feature_name").isNotNull())
    per_feature = splits.groupBy("model_name", "version", "feature_name").agg(
        F.count(F.lit(1)).alias("splits"), F.count_distinct("tree_id").alias("trees")
    )
    w = Window.partitionBy("model_name", "version")
    return per_feature.withColumn("share", F.col("splits") / F.sum("splits").over(w))


def breach_probability_by_model_version(
    current: DataFrame, spec: FeatureSpec, classifiers: list[TreeEnsemble], backend: str = "vectorized"
) -> DataFrame:
    """Every current ticket scored by every classifier version, one row per (ticket, version).

    One scan of the tickets: each version adds a column, and the columns are stacked.
    """
    per_version = [
        F.struct(
            F.lit(m.version).alias("version"),
            sigmoid(m.margin(scoring.feature_vector(m.feature_names, spec), backend)).alias("pred_proba"),
        )
        for m in sorted(classifiers, key=lambda m: m.version)
    ]
    stacked = scoring.with_building_code(current, spec).select("ticket_id", F.explode(F.array(*per_version)).alias("v"))
    return stacked.select("ticket_id", "v.version", "v.pred_proba", bands.risk_band("v.pred_proba").alias("risk_band"))


def sla_tier_calibration(scored: DataFrame) -> DataFrame:
    """Predicted against actual breach rate per SLA tier, over tickets with a known flag."""
    return (
        scored.where(F.col("is_delayed").isNotNull() & F.col("sla_hours").isNotNull())
        .groupBy("sla_hours")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            (F.lit(100.0) * F.avg("pred_proba")).alias("mean_predicted"),
            (F.lit(100.0) * F.avg(F.col("is_delayed").cast("double"))).alias("breach_rate"),
        )
        .withColumn("gap_pp", F.col("mean_predicted") - F.col("breach_rate"))
    )


def open_ticket_breach_forecast(scored: DataFrame) -> DataFrame:
    """Per building, its open tickets and the breaches expected among them.

    The expected number of breaches is the sum of the open tickets' breach
    probabilities; the high-risk count and mean score show where to send staff first.
    """
    return (
        scored.where(F.col("closed_at").isNull() & F.col("building_id").isNotNull())
        .groupBy("building_id")
        .agg(
            F.count(F.lit(1)).alias("open_tickets"),
            F.sum("pred_proba").alias("expected_breaches"),
            F.count(F.when(bands.risk_band("pred_proba") == "high", 1)).alias("high_risk_tickets"),
            F.avg("rps").alias("mean_rps"),
        )
    )
