"""The risk predictor for new ticket requests, over whole request tables.

A request carries the requester's form inputs: urgency label, SLA label, category,
contractor, building and intended opening time.  It is encoded with the spec frozen
on the history (never refitted on requests), scored like a past ticket, banded,
given a recommended action, and compared with its historical cohort of the same
category and urgency level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slarisk.functions import lookups
from slarisk.functions.cyclical import CYCLIC_COLUMNS
from slarisk.operators import scoring
from slarisk.operators.features import MAP_LITERAL_LIMIT, FeatureSpec, encode_requests
from slarisk.operators.joins import join_aggregate
from slarisk.plans.portfolio import cohort_stats
from slarisk.sinks import ensure_checkpoint_dir
from slarisk.sources.models import CONTRACTOR_PREFIX

REQUEST_SCORE_COLUMNS = (
    "request_id", "urgency_level", "sla_hours", "pred_proba", "pred_delay_log", "pred_delay_hours",
    "urgency_mult", "rps", "risk_band", "rps_band", "action", "checkpoint_hours", "escalate_hours",
)


def urgency_to_level(requests: DataFrame) -> DataFrame:
    """Each request's urgency label and its level (exact text; otherwise null)."""
    return requests.select("request_id", "urgency", lookups.urgency_level("urgency").alias("urgency_level"))


def sla_label_to_hours(requests: DataFrame) -> DataFrame:
    """Each request's SLA label and the hours it allows (exact text; otherwise null)."""
    return requests.select("request_id", "sla_label", lookups.sla_label_hours("sla_label").alias("sla_hours"))


def cyclical_time_features(requests: DataFrame) -> DataFrame:
    """Each request's opening month, weekday and hour as sine and cosine pairs."""
    return encode_requests(requests).select("request_id", *CYCLIC_COLUMNS)


def score_requests(requests: DataFrame, models: scoring.RiskModels, backend: str = "vectorized") -> DataFrame:
    """Encode, score, band and recommend every request; unseen values score, none is dropped."""
    scored = scoring.with_decisions(scoring.score(encode_requests(requests), models, backend))
    return scored.select(*REQUEST_SCORE_COLUMNS, "macro_category")


def compare_to_history(scored_requests: DataFrame, current: DataFrame) -> DataFrame:
    """Each scored request with its cohort's history and prediction-minus-history deltas.

    The cohort table has one row per (category, urgency level) seen in the history, a
    domain-bounded set; the left join keeps requests without a cohort (null or unseen
    category, null level) with zero cohort tickets and null comparisons.
    """
    cohorts = cohort_stats(current).select(
        "macro_category",
        "urgency_level",
        F.col("tickets").alias("cohort_tickets"),
        F.col("breach_rate").alias("hist_breach_rate"),
        F.col("mean_delay_hours").alias("hist_mean_delay_hours"),
    )
    joined = join_aggregate(scored_requests, cohorts, ["macro_category", "urgency_level"], "left")
    return joined.withColumns(
        {
            "cohort_tickets": F.coalesce(F.col("cohort_tickets"), F.lit(0).cast("bigint")),
            "breach_rate_delta_pp": F.lit(100.0) * F.col("pred_proba") - F.col("hist_breach_rate"),
            "delay_delta_hours": F.col("pred_delay_hours") - F.col("hist_mean_delay_hours"),
        }
    )


def risk_predictor_batch(requests: DataFrame, current: DataFrame, models: scoring.RiskModels, backend: str = "vectorized") -> DataFrame:
    """The whole predictor for a batch: score, band, recommend and compare with history."""
    compared = compare_to_history(score_requests(requests, models, backend), current)
    return compared.select(
        "request_id", "pred_proba", "pred_delay_hours", "rps", "risk_band", "rps_band", "action",
        "checkpoint_hours", "escalate_hours", "cohort_tickets", "hist_breach_rate", "breach_rate_delta_pp",
        "hist_mean_delay_hours", "delay_delta_hours",
    )


def unseen_request_values(requests: DataFrame, spec: FeatureSpec) -> DataFrame:
    """One row per request and failing dimension: values the history never saw or invalid labels."""
    contractor = lookups.contractor_or_unknown("management")
    coded = scoring.with_building_code(requests, spec)
    code = spec.building_code() if len(spec.buildings) <= MAP_LITERAL_LIMIT else F.col(scoring.BUILDING_CODE_COLUMN)
    building_known = code >= 0
    checks = [
        ("category", F.col("macro_category").isNotNull() & ~lookups.is_one_of("macro_category", spec.categories),
         F.col("macro_category")),
        ("contractor", ~lookups.is_one_of(contractor, spec.contractors), F.col("management")),
        ("building", F.col("building_id").isNotNull() & ~F.coalesce(building_known, F.lit(False)),
         F.col("building_id").cast("string")),
        ("urgency", ~lookups.is_one_of("urgency", lookups.URGENCY_LEVELS), F.col("urgency")),
        ("sla_label", ~lookups.is_one_of("sla_label", lookups.SLA_LABEL_HOURS), F.col("sla_label")),
    ]
    flagged = coded.select(
        "request_id",
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("dimension"), failing.alias("failing"), value.alias("value"))
                      for name, failing, value in checks])
        ).alias("c"),
    )
    return flagged.where(F.col("c.failing")).select("request_id", "c.dimension", "c.value")


def recommend_action(scored_requests: DataFrame) -> DataFrame:
    """Each scored request's action and its checkpoint or escalation time."""
    return scored_requests.select("request_id", "pred_proba", "sla_hours", "action", "checkpoint_hours", "escalate_hours")


# -- what could be changed about a request ------------------------------------------


def _tried(requests: DataFrame, models: scoring.RiskModels) -> DataFrame:
    return scoring.score(encode_requests(requests), models)


def best_contractor(requests: DataFrame, models: scoring.RiskModels) -> DataFrame:
    """Each request with the contractor whose choice gives the least breach probability.

    Candidates are the contractors that the classifier has a feature for.  Those within 1e-9 of the
    least probability count as tied, and the first by name wins.  A request's trials lie next to
    each other, so they are brought together before the shuffle; there are no more than candidates.
    """
    known = [n[len(CONTRACTOR_PREFIX) :] for n in models.classifier.feature_names if n.startswith(CONTRACTOR_PREFIX)]
    names = [None, *sorted(set(known) - {lookups.UNKNOWN_CONTRACTOR})]  # None: as submitted
    trials = requests.withColumn("requested_contractor", lookups.contractor_or_unknown()).withColumn(
        "candidate", F.explode(F.array(*[F.lit(n).cast("string") for n in names]))
    )
    scored = _tried(trials.withColumn("management", F.coalesce("candidate", "management")), models)
    trial = F.struct("candidate", "pred_proba", "pred_delay_hours", "rps")
    tried = scored.groupBy("request_id", "requested_contractor").agg(
        F.max(F.when(F.col("candidate").isNull(), F.col("pred_proba"))).alias("requested_proba"),
        F.collect_list(F.when(F.col("candidate").isNotNull(), trial)).alias("trials"),
    )
    least = F.array_min(F.transform("trials", lambda t: t["pred_proba"]))
    best = F.array_min(F.filter("trials", lambda t: t["pred_proba"] <= F.col("least") + 1e-9))
    return tried.withColumn("least", least).withColumn("best", best).select(
        "request_id", "requested_contractor", "requested_proba",
        F.col("best.candidate").alias("best_contractor"), F.col("best.pred_proba").alias("best_proba"),
        F.col("best.pred_delay_hours").alias("best_delay_hours"), F.col("best.rps").alias("best_rps"),
    )


def sla_renegotiation(requests: DataFrame, models: scoring.RiskModels, high: float = 0.7) -> DataFrame:
    """Requests at high risk, each with the shortest longer SLA that brings it below ``high``.

    Null where no longer SLA does, or where the request's own label is missing or unknown.  Requests at risk
    are stored before the trials, so that a task runs the models for one of the two steps at a time.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    at_risk = _tried(requests, models).where(F.col("pred_proba") >= high)
    at_risk = at_risk.select(*requests.columns, F.col("sla_label").alias("own_label"), F.col("sla_hours").alias("own_hours"), F.col("pred_proba").alias("own_proba")).checkpoint()
    offers = F.array(*[F.struct(F.lit(hours).alias("hours"), F.lit(label).alias("label")) for label, hours in lookups.SLA_LABEL_HOURS.items()])
    trials = at_risk.withColumn("offer", F.explode_outer(F.filter(offers, lambda o: o["hours"] > F.col("own_hours"))))
    scored = _tried(trials.withColumn("sla_label", F.col("offer.label")), models)
    enough = F.col("offer").isNotNull() & (F.col("pred_proba") < high)
    chosen = scored.groupBy("request_id", "own_label", "own_proba").agg(
        F.min(F.when(enough, F.struct("offer.hours", "offer.label", "pred_proba"))).alias("chosen")
    )
    return chosen.select(
        "request_id", F.col("own_label").alias("sla_label"), F.col("own_proba").alias("pred_proba"),
        F.col("chosen.label").alias("proposed_sla_label"), F.col("chosen.pred_proba").alias("proposed_proba"),
    )


# -- requests next to the history ----------------------------------------------------


def request_precedents(requests: DataFrame, current: DataFrame, k: int = 10) -> DataFrame:
    """The latest ``k`` closed tickets of each request's building, category and urgency.

    The history is cut to k tickets per group before the join, so a busy building meets its
    requests with k rows only.
    """
    keys = ["building_id", "macro_category", "urgency_level"]
    latest = Window.partitionBy(*keys).orderBy(F.col("opened_at").desc_nulls_last(), "ticket_id")
    closed = current.where(F.col("closed_at").isNotNull()).dropna(subset=keys)
    closed = closed.select(*keys, "ticket_id", "management", "sla_hours", "opened_at", "delay_hours", "is_delayed")
    precedents = closed.withColumn("rank", F.row_number().over(latest)).where(F.col("rank") <= k)
    asked = requests.select("request_id", "building_id", "macro_category", lookups.urgency_level("urgency").alias("urgency_level"))
    return asked.join(precedents, keys).select(
        "request_id", "rank", "ticket_id", "management", "sla_hours", "opened_at", "delay_hours", "is_delayed"
    )


def request_drift(requests: DataFrame, current: DataFrame) -> DataFrame:
    """Share of each value among current tickets and among requests, and each dimension's distance.

    The distance is half the sum of the absolute differences of the shares: 0 for equal mixes, 1 for
    mixes without a common value.  Each side is counted in one pass.
    """
    sla_label = lookups.lookup({hours: label for label, hours in lookups.SLA_LABEL_HOURS.items()}, F.col("sla_hours"))

    def counts(rows: DataFrame, label, history: int) -> DataFrame:
        values = {"urgency": F.col("urgency"), "sla_label": label, "macro_category": F.col("macro_category"), "management": lookups.contractor_or_unknown()}
        values |= {c: F.col(c).cast("string") for c in ("building_id", "opening_month", "opening_dow", "opening_hour")}
        pairs = F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("value")) for name, value in values.items()])
        counted = rows.select(F.explode(pairs).alias("v")).groupBy("v.dimension", "v.value").count()
        return counted.select("dimension", "value", (F.col("count") * history).alias("old"), (F.col("count") * (1 - history)).alias("new"))

    both = counts(current, sla_label, 1).union(counts(requests, F.col("sla_label"), 0))
    both = both.groupBy("dimension", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    dimension = Window.partitionBy("dimension")
    share = lambda n: F.coalesce(F.try_divide(F.col(n).cast("double"), F.sum(n).over(dimension)), F.lit(0.0))
    shares = both.select("dimension", "value", share("old").alias("history_share"), share("new").alias("request_share"))
    return shares.withColumn("distance", F.sum(F.abs(F.col("history_share") - F.col("request_share"))).over(dimension) / 2)
