"""Jobs over a data folder: each reads the folder's tables and returns its result.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``.  Jobs that write tables put them under the shared folder named by
``spark.checkpoint.dir`` (see :mod:`slarisk.sinks`), in an area per data folder that the
jobs own.  Each run writes a new folder there, and :func:`slarisk.sinks.read_table` reads the last complete one,
so reruns never duplicate rows; jobs never write to or remove anything outside that area.  Jobs that feed several
reports from the same history write the history (or the scored history) once and
read the written copy back, which both saves recomputation and cuts the lineage.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slarisk.operators import scoring
from slarisk.operators.features import FeatureSpec, building_dictionary as _building_dictionary
from slarisk.operators.features import delay_shift as _delay_shift
from slarisk.plans import breach_gap, buildings, cleaning, encoding, evaluation, export_history, followup, opening_features, portfolio, quality
from slarisk.plans import requests
from slarisk.plans.context import TicketData
from slarisk.plans.history_spec import history_spec
from slarisk.sinks import output_path, write_table
from slarisk.sources import exports, files, tables
from slarisk.sources.models import load_tree_models as _load_tree_models

#: Versions of a model that are loaded and compared in one pass over the tickets.
VERSIONS_TOGETHER = 8


def area(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Output path for a data folder's job outputs under the shared folder."""
    name = re.sub(r"[^A-Za-z0-9]+", "_", data_dir).strip("_") or "data"
    digest = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]  # tells apart /data/a-b and /data/a_b
    return output_path(spark, f"{name}-{digest}", *parts)


def saved_spec(spark: SparkSession, data_dir: str, refit: bool = False) -> FeatureSpec:
    """The spec of the data folder's history as it is now, saved; fitted only if the history has changed."""
    return history_spec(spark, tables.table_path(data_dir, tables.TICKETS), area(spark, data_dir, "history_spec"), refit)


def _data(spark: SparkSession, data_dir: str) -> TicketData:
    return TicketData(spark, data_dir, spec_path=area(spark, data_dir, "history_spec"))


# -- current history and encoding ------------------------------------------------


def current_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every ticket."""
    return _data(spark, data_dir).current


def clean_ticket_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current tickets in their one valid spelling, as a table and as CSV files; return the table."""
    cleaned = write_table(cleaning.clean_tickets(_data(spark, data_dir).current), area(spark, data_dir, "clean_tickets"))
    files.write_ticket_csv(cleaned, area(spark, data_dir, "clean_tickets_csv", uuid.uuid4().hex))
    return cleaned


def history_features_at_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workload and past breach rate of every current ticket's contractor and building when it opened."""
    history = _data(spark, data_dir).current.select("ticket_id", "management", "building_id", "opened_at", "closed_at", "is_delayed")
    return opening_features.features_at_opening(write_table(history, area(spark, data_dir, "opening_history")))


def fit_feature_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the encoding state on the whole current history, save it, and return it as one row."""
    spec = saved_spec(spark, data_dir, refit=True)
    return spec.to_frame(spark)


def building_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history building id with its 0-based ordinal code."""
    return _building_dictionary(_data(spark, data_dir).current)


def delay_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least delay and the shift that maps log predictions back to hours."""
    return _delay_shift(_data(spark, data_dir).current)


def contractor_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot contractor indicators of every current ticket."""
    d = _data(spark, data_dir)
    return encoding.contractor_indicators(d.current, d.spec)


def category_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot category indicators of every current ticket."""
    d = _data(spark, data_dir)
    return encoding.category_indicators(d.current, d.spec)


def numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight numeric model inputs of every current ticket."""
    return encoding.numeric_features(_data(spark, data_dir).current)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current ticket's input vector in the current classifier's feature order."""
    d = _data(spark, data_dir)
    return encoding.feature_matrix(d.current, d.spec, d.models.classifier)


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selectable categories, contractors and buildings with their positions."""
    return encoding.dimension_values(_data(spark, data_dir).current)


def category_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name of every category code in the history."""
    return encoding.category_names(_data(spark, data_dir).current)


def urgency_multiplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score multiplier of every current ticket's urgency level."""
    return encoding.urgency_multiplier(_data(spark, data_dir).current)


# -- models and scores --------------------------------------------------------------


def load_tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node of every saved tree ensemble."""
    return _load_tree_models(_data(spark, data_dir).model_documents)


def model_split_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split counts per model version and feature."""
    return evaluation.model_split_usage(load_tree_models(spark, data_dir))


def score_ticket_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every current ticket with the spec of the history as it is now,
    write the scored table and return it."""
    d = TicketData(spark, data_dir, spec=saved_spec(spark, data_dir))
    out = d.scored.select(
        "ticket_id", "building_id", "urgency_level", "pred_proba", "pred_delay_log", "pred_delay_hours",
        "urgency_mult", "rps",
    )
    return write_table(out, area(spark, data_dir, "scored_tickets"))


def breach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier breach probability of every current ticket."""
    return _data(spark, data_dir).scored.select("ticket_id", "pred_proba")


def log_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regressor output (shifted log delay) of every current ticket."""
    return _data(spark, data_dir).scored.select("ticket_id", "pred_delay_log")


def predicted_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted hours and days beyond the SLA of every current ticket."""
    return _data(spark, data_dir).scored.select(
        "ticket_id", "pred_delay_log", "pred_delay_hours", (F.col("pred_delay_hours") / F.lit(24.0)).alias("pred_delay_days")
    )


def risk_priority_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk Priority Score of every current ticket."""
    return _data(spark, data_dir).scored.select("ticket_id", "rps")


def risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk band of every current ticket's breach probability."""
    from slarisk.functions import bands

    return _data(spark, data_dir).scored.select("ticket_id", "pred_proba", bands.risk_band("pred_proba").alias("risk_band"))


def rps_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priority band of every current ticket's score."""
    from slarisk.functions import bands

    return _data(spark, data_dir).scored.select("ticket_id", "rps", bands.rps_band("rps").alias("rps_band"))


def breach_probability_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current ticket scored by every saved classifier version.

    A few versions are loaded and their scores written at a time, so any number can be compared.
    """
    d = _data(spark, data_dir)
    saved = d.model_documents.where(F.col("model_name") == scoring.CLASSIFIER).select(
        "model_name", F.col("version").cast("int").alias("version")
    ).distinct().orderBy("version").collect()
    parts = []
    for start in range(0, len(saved), VERSIONS_TOGETHER):
        versions = spark.createDataFrame(saved[start : start + VERSIONS_TOGETHER], "model_name string, version int")
        ensembles = list(scoring.load_ensembles(d.model_documents, versions).values())
        scores = evaluation.breach_probability_by_model_version(d.current, d.spec, ensembles)
        parts.append(write_table(scores, area(spark, data_dir, "version_scores")))
    return reduce(DataFrame.union, parts)


def evaluate_breach_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the in-service classifier on the current history."""
    return evaluation.evaluate_breach_auc(_data(spark, data_dir).scored)


def evaluate_delay_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """R-squared of the in-service regressor, on the log scale and on floored hours."""
    d = TicketData(spark, data_dir)  # a spec of this history: an older shift would drop targets
    return evaluation.evaluate_delay_r2(d.scored, d.spec.shift)


def triage_top_fifth_by_rps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top fifth of tickets by score and their share of actual delay.

    The cut-off and the totals are two passes over the scores, so the scores are written
    once and both passes read the written copy instead of scoring twice.
    """
    scores = _data(spark, data_dir).scored.select("ticket_id", "rps", "delay_hours")
    return evaluation.triage_top_fifth_by_rps(write_table(scores, area(spark, data_dir, "triage_scores")))


def rps_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of current tickets per priority band."""
    return evaluation.rps_band_distribution(_data(spark, data_dir).scored)


def probability_calibration_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against actual breach rate per risk band."""
    return evaluation.probability_calibration_by_band(_data(spark, data_dir).scored)


def rps_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score quantiles across the portfolio (two passes over written scores, one scoring)."""
    scores = write_table(_data(spark, data_dir).scored.select("ticket_id", "rps"), area(spark, data_dir, "quantile_scores"))
    return evaluation.rps_quantiles(scores)


def monthly_model_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against actual breach rate and delay per opening month."""
    return evaluation.monthly_model_monitoring(_data(spark, data_dir).scored)


def open_ticket_breach_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open tickets per building and the breaches expected among them."""
    return evaluation.open_ticket_breach_forecast(_data(spark, data_dir).scored)


def top_risk_open_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 open tickets with the highest score."""
    return evaluation.top_risk_open_tickets(_data(spark, data_dir).scored)


# -- portfolio reports -----------------------------------------------------------


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals of the portfolio."""
    return portfolio.portfolio_summary(_data(spark, data_dir).current)


def delay_by_urgency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breach rate per urgency label."""
    return portfolio.delay_by_urgency(_data(spark, data_dir).current)


def delay_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breach rate per category with at least 100 flagged tickets."""
    return portfolio.delay_by_category(_data(spark, data_dir).current)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breach rate per opening month of year."""
    return portfolio.monthly_trend(_data(spark, data_dir).current)


def top_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen buildings with most flagged tickets."""
    return portfolio.top_buildings(_data(spark, data_dir).current)


def breach_rate_by_hour_and_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breach rate and delay per opening weekday and hour."""
    return portfolio.breach_rate_by_hour_and_weekday(_data(spark, data_dir).current)


def sla_tier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breach rate and delay per SLA tier."""
    return portfolio.sla_tier_performance(_data(spark, data_dir).current)


def urgency_category_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breach rates rolled up from urgency by category by month to the grand total."""
    return portfolio.urgency_category_month_rollup(_data(spark, data_dir).current)


def contractor_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contractors ranked by breach rate."""
    return portfolio.contractor_league_table(_data(spark, data_dir).current)


def contractor_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breach rate per contractor and category."""
    return portfolio.contractor_category_matrix(_data(spark, data_dir).current)


def cohort_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breach rate and delay per (category, urgency level) cohort."""
    return portfolio.cohort_stats(_data(spark, data_dir).current)


def similar_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past emergency electrical tickets, the cohort of a new emergency electrical request."""
    return portfolio.similar_tickets(_data(spark, data_dir).current, "el", 2)


def delay_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile delay per category (two passes over a written snapshot)."""
    snapshot = _data(spark, data_dir).current.select("macro_category", "delay_hours")
    return portfolio.delay_quantiles_by_category(write_table(snapshot, area(spark, data_dir, "delay_snapshot")))


def resolution_time_by_contractor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile resolution time per contractor (two passes over a written snapshot)."""
    snapshot = _data(spark, data_dir).current.select("management", "opened_at", "closed_at")
    return portfolio.resolution_time_by_contractor(write_table(snapshot, area(spark, data_dir, "resolution_snapshot")))


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets open at the end of every day."""
    return portfolio.daily_open_backlog(_data(spark, data_dir).current)


def contractor_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breach rate and delay per contractor and opening month."""
    return portfolio.contractor_monthly_trend(_data(spark, data_dir).current)


def sla_tier_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against actual breach rate per SLA tier."""
    return evaluation.sla_tier_calibration(_data(spark, data_dir).scored)


# Columns the portfolio and building reports read; snapshots keep only these, so the
# scan below them prunes the rest (notably the free-text description).
PORTFOLIO_COLUMNS = ("ticket_id", "building_id", "urgency", "macro_category", "opening_month", "delay_hours", "is_delayed")
BUILDING_COLUMNS = (
    "ticket_id", "building_id", "urgency", "urgency_level", "macro_category", "management", "sla_hours",
    "delay_hours", "is_delayed", "pred_proba", "pred_delay_hours", "rps",
)


def portfolio_analytics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the portfolio report tables from one snapshot of the history; return the totals."""
    snapshot = _data(spark, data_dir).current.select(*PORTFOLIO_COLUMNS)
    current = write_table(snapshot, area(spark, data_dir, "portfolio", "current_tickets"))
    reports = {
        "delay_by_urgency": portfolio.delay_by_urgency(current),
        "delay_by_category": portfolio.delay_by_category(current, 100),
        "monthly_trend": portfolio.monthly_trend(current),
        "top_buildings": portfolio.top_buildings(current, 15),
    }
    for name, df in reports.items():
        write_table(df, area(spark, data_dir, "portfolio", name))
    return write_table(portfolio.portfolio_summary(current), area(spark, data_dir, "portfolio", "portfolio_summary"))


# -- building diagnostics -------------------------------------------------------------


def building_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current tickets of the building with most tickets."""
    current = _data(spark, data_dir).current
    busiest = buildings.busiest_building(current)
    if busiest is None:
        return buildings.building_tickets(current, -1).limit(0)
    return buildings.building_tickets(current, busiest)


def building_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets, breach rate, delay and mean score per building."""
    return buildings.building_summary(_data(spark, data_dir).scored)


def building_vs_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every building against the portfolio baseline."""
    return buildings.building_vs_portfolio(_data(spark, data_dir).scored)


def contractor_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building, contractors with at least five flagged tickets."""
    return buildings.contractor_performance(_data(spark, data_dir).current, 5)


def buildings_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """All buildings by volume with display labels."""
    return buildings.buildings_by_volume(_data(spark, data_dir).current)


def building_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building, the eight busiest categories."""
    return buildings.building_top_categories(_data(spark, data_dir).current, 8)


def top_risk_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building, the ten tickets with the highest score."""
    return buildings.top_risk_tickets(_data(spark, data_dir).scored, 10)


def building_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged tickets and breach rate per building and opening month."""
    return buildings.building_monthly_trend(_data(spark, data_dir).current)


def building_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered buildings ranked by mean score."""
    d = _data(spark, data_dir)
    return buildings.building_risk_ranking(d.scored, d.buildings)


def building_deep_dive(spark: SparkSession, data_dir: str, building_id: int | None = None) -> DataFrame:
    """Score the history once, write every building report, return the portfolio comparison.

    With ``building_id`` every output is that building's slice of the full outputs, written
    to a folder of its own.
    """
    d = _data(spark, data_dir)
    folder = area(spark, data_dir, "buildings" if building_id is None else f"building_{building_id}")
    scored = write_table(d.scored.select(*BUILDING_COLUMNS), f"{folder}/scored_history")
    reports = {
        "buildings_by_volume": buildings.buildings_by_volume(scored, building_id),
        "building_top_categories": buildings.building_top_categories(scored, 8, building_id),
        "contractor_performance": buildings.contractor_performance(scored, 5, building_id),
        "top_risk_report": buildings.format_risk_report(buildings.top_risk_tickets(scored, 10, building_id)),
    }
    for name, df in reports.items():
        write_table(df, f"{folder}/{name}")
    return write_table(buildings.building_vs_portfolio(scored, building_id), f"{folder}/building_vs_portfolio")


def building_deep_dive_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The building diagnostics job for every building."""
    return building_deep_dive(spark, data_dir, None)


# -- requests ---------------------------------------------------------------------------


def _request_models(spark: SparkSession, data_dir: str) -> tuple[TicketData, scoring.RiskModels]:
    d = TicketData(spark, data_dir, spec=saved_spec(spark, data_dir))
    return d, d.models


def urgency_to_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Urgency level of every request's label."""
    return requests.urgency_to_level(_data(spark, data_dir).requests)


def sla_label_to_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allowed hours of every request's SLA label."""
    return requests.sla_label_to_hours(_data(spark, data_dir).requests)


def cyclical_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cyclic time features of every request."""
    return requests.cyclical_time_features(_data(spark, data_dir).requests)


def unseen_request_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request values unseen in the history or invalid."""
    d, _ = _request_models(spark, data_dir)
    return requests.unseen_request_values(d.requests, d.spec)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, band and recommend every request, and write the scored requests."""
    d, models = _request_models(spark, data_dir)
    out = requests.score_requests(d.requests, models).drop("macro_category")
    return write_table(out, area(spark, data_dir, "scored_requests"))


def recommend_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended action of every request."""
    d, models = _request_models(spark, data_dir)
    return requests.recommend_action(requests.score_requests(d.requests, models))


def compare_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored request against its historical cohort."""
    d, models = _request_models(spark, data_dir)
    compared = requests.compare_to_history(requests.score_requests(d.requests, models), d.current)
    return compared.select(
        "request_id", "pred_proba", "pred_delay_hours", "cohort_tickets", "hist_breach_rate",
        "hist_mean_delay_hours", "breach_rate_delta_pp", "delay_delta_hours",
    )


def risk_predictor_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk predictor for the whole request table, written as one result table."""
    d, models = _request_models(spark, data_dir)
    out = requests.risk_predictor_batch(d.requests, d.current, models)
    return write_table(out, area(spark, data_dir, "risk_predictor"))


def best_contractor_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contractor with the lowest breach probability for every request."""
    d, models = _request_models(spark, data_dir)
    return requests.best_contractor(d.requests, models)


def sla_renegotiation_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shortest longer SLA that takes each high-risk request out of the high band."""
    d, models = _request_models(spark, data_dir)
    return requests.sla_renegotiation(d.requests, models)


def request_precedents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten latest similar tickets at each request's own building."""
    d = _data(spark, data_dir)
    return requests.request_precedents(d.requests, d.current)


def request_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the mix of requests has moved from the ticket history, value by value."""
    d = _data(spark, data_dir)
    return requests.request_drift(d.requests, d.current)


# -- exports and quality ----------------------------------------------------------------


def _ingest(lines: DataFrame, path: str) -> DataFrame:
    """Parse export lines once, write accepted and quarantined records to ``path``, return the accepted."""
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    written = write_table(exports.parse_export_lines(lines).withColumn("outcome", outcome), path, partition_by=["outcome"])
    return exports.accepted_records(written.where(F.col("outcome") == "accepted"))


def ingest_ticket_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV exports once; write accepted and quarantined records; return the accepted."""
    return _ingest(_data(spark, data_dir).export_lines, area(spark, data_dir, "exports"))


def _history_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(_data(spark, data_dir).history_export_lines, area(spark, data_dir, "history_exports"))


def score_ticket_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports and score their records with the current models and the history's saved spec."""
    d = TicketData(spark, data_dir, spec=saved_spec(spark, data_dir))
    scored = scoring.score(ingest_ticket_exports(spark, data_dir), d.models)
    out = scored.select("export_id", "line_no", "ticket_id", "delay_hours", "is_delayed", "pred_proba", "pred_delay_hours", "rps")
    return write_table(out, area(spark, data_dir, "scored_exports"))


def export_history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted export record of a known ticket, with the fields in which export and history disagree."""
    audit = export_history.reconcile(_history_exports(spark, data_dir), _data(spark, data_dir).current)
    return write_table(audit, area(spark, data_dir, "export_audit"))


def complete_history_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticket history with open and unknown tickets taken from the CSV exports."""
    accepted = [_history_exports(spark, data_dir), ingest_ticket_exports(spark, data_dir)]
    return write_table(export_history.complete_history(_data(spark, data_dir).current, accepted), area(spark, data_dir, "completed_history"))


def quarantine_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export record ingestion rejects, with its reason."""
    return exports.quarantined_records(exports.parse_export_lines(_data(spark, data_dir).export_lines))


def export_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header check and record counts per export file."""
    lines = _data(spark, data_dir).export_lines
    return exports.export_file_validation(lines, exports.parse_export_lines(lines))


def ticket_version_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets exported more than once and what changed between versions."""
    return quality.ticket_version_report(_data(spark, data_dir).tickets)


def late_ticket_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket versions exported more than seven days after their event."""
    return quality.late_ticket_versions(_data(spark, data_dir).tickets, 7)


def ticket_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows failing each quality check."""
    d = _data(spark, data_dir)
    return quality.ticket_quality_report(d.tickets, d.buildings)


def orphan_building_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current tickets pointing at unregistered or missing buildings."""
    d = _data(spark, data_dir)
    return quality.orphan_building_tickets(d.current, d.buildings)


# -- incremental and streaming jobs ---------------------------------------------------


def upsert_ticket_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ticket feed into the persistent current-ticket table, one month of exports per batch."""
    from slarisk.plans import upsert

    return upsert.upsert_by_month(spark, _data(spark, data_dir).tickets, area(spark, data_dir, "current_ticket_table"))


def stream_current_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ticket versions maintained from the ticket stream."""
    from slarisk.streaming import jobs as streams

    return streams.stream_current_tickets(spark, data_dir, area(spark, data_dir, "streams", "current_tickets"))


def stream_daily_breach_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily breach counts by urgency level maintained from the ticket stream."""
    from slarisk.streaming import jobs as streams

    return streams.stream_daily_breach_rate(spark, data_dir, area(spark, data_dir, "streams", "daily_breach_rate"))


def stream_building_breach_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building-weeks with at least 25 breaches, maintained from the ticket stream."""
    from slarisk.streaming import jobs as streams

    return streams.stream_building_breach_alerts(spark, data_dir, area(spark, data_dir, "streams", "building_breach_alerts"))


def stream_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open tickets per building maintained from the ticket stream."""
    from slarisk.streaming import jobs as streams

    return streams.stream_open_backlog(spark, data_dir, area(spark, data_dir, "streams", "open_backlog"))


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests scored exactly once as they arrive."""
    from slarisk.streaming import jobs as streams

    _, models = _request_models(spark, data_dir)
    columns = ("request_id", "pred_proba", "pred_delay_hours", "rps", "risk_band", "rps_band", "action")

    def score(stream: DataFrame) -> DataFrame:
        return requests.score_requests(stream, models).select(*columns)

    return streams.stream_score_requests(spark, data_dir, area(spark, data_dir, "streams", "requests"), score)


def format_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-risk tickets of every building as displayed: percentages and whole numbers."""
    return buildings.format_risk_report(buildings.top_risk_tickets(_data(spark, data_dir).scored, 10))


# -- training and explanation -----------------------------------------------------------


def _training_rows(spark: SparkSession, data_dir: str) -> tuple[TicketData, DataFrame]:
    """The history's inputs, and its feature vectors and labels, written once for all passes of the training."""
    from slarisk.plans import training

    d = TicketData(spark, data_dir)  # a spec of this history; it is saved with the trained model
    names = d.models.classifier.feature_names
    rows = training.feature_frame(d.current, d.spec, names)
    rows = rows.select("ticket_id", "is_delayed", "delay_hours", *[f"f{i}" for i in range(len(names))])
    return d, write_table(rows, area(spark, data_dir, "trained", "features"))


def _train_classifier(spark: SparkSession, data_dir: str, d: TicketData, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train and save a breach classifier; return its document and the scored holdout."""
    from slarisk.plans import training

    names, name = d.models.classifier.feature_names, scoring.CLASSIFIER
    train, held = training.holdout(rows.where(F.col("is_delayed").isNotNull()))
    model = training.train_classifier(train, len(names))
    version = training.next_version(d.model_documents, name)
    return training.save_model(model, area(spark, data_dir, "trained", name), name, version, names, d.spec), training.breach_probability_of(model, held)


def _train_regressor(spark: SparkSession, data_dir: str, d: TicketData, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train and save a delay regressor; return its document and the scored holdout."""
    from slarisk.plans import training

    names, name = d.models.classifier.feature_names, scoring.REGRESSOR
    labelled = rows.where(F.col("delay_hours").isNotNull()).withColumn("target", evaluation.log_target(d.spec.shift))
    train, held = training.holdout(labelled)
    model = training.train_regressor(train, len(names))
    version = training.next_version(d.model_documents, name)
    return training.save_model(model, area(spark, data_dir, "trained", name), name, version, names, d.spec), model.transform(held)


def train_breach_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a breach classifier on all but the holdout fifth; save it; score the holdout."""
    _, held = _train_classifier(spark, data_dir, *_training_rows(spark, data_dir))
    return held.select("ticket_id", F.col("is_delayed").cast("int").alias("is_delayed"), "pred_proba")


def train_delay_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a regressor of the shifted log delay on all but the holdout fifth; save it; score the holdout."""
    _, held = _train_regressor(spark, data_dir, *_training_rows(spark, data_dir))
    return held.select("ticket_id", "target", F.col("prediction").alias("pred_delay_log"))


def retrain_and_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models on the history, save them as new model versions, and score every current ticket with these."""
    from slarisk.plans import training

    d, rows = _training_rows(spark, data_dir)
    classifier, _ = _train_classifier(spark, data_dir, d, rows)
    regressor, _ = _train_regressor(spark, data_dir, d, rows)
    models = training.trained_models(classifier, regressor)
    out = scoring.score(d.current, models).select(
        "ticket_id", "urgency_level", F.lit(models.classifier.version).alias("classifier_version"),
        F.lit(models.regressor.version).alias("regressor_version"), "pred_proba", "pred_delay_log", "pred_delay_hours", "urgency_mult", "rps",
    )
    return write_table(out, area(spark, data_dir, "trained", "scored_tickets"))


def cross_validate_breach_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold ROC AUC of the breach classifier over three hash folds of tickets."""
    from slarisk.plans import training

    d, rows = _training_rows(spark, data_dir)
    return training.cross_validated_auc(rows.where(F.col("is_delayed").isNotNull()), len(d.models.classifier.feature_names))


def ticket_feature_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current ticket, each feature's contribution to the in-service classifier's margin."""
    from slarisk.plans import training

    d = _data(spark, data_dir)
    return training.feature_contributions(d.current, d.spec, d.models.classifier)


# -- follow-up --------------------------------------------------------------------------


def breach_gap_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building and contractor, how much of its breach rate comes from its mix of tickets."""
    return breach_gap.breach_gap_breakdown(_data(spark, data_dir).current)


def escalation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets still open when their checkpoint or escalation fell due, written by day."""
    d = _data(spark, data_dir)
    report = followup.escalation_report(d.scored, d.tickets.agg(F.max("updated_at")))
    written = write_table(report.repartition("report_date"), area(spark, data_dir, "escalations"), ["report_date"])
    return written.select(report.columns)


def monthly_building_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every building against the portfolio after each monthly load of tickets."""
    d = _data(spark, data_dir)
    return followup.monthly_building_reports(spark, d.tickets, d.model_documents, area(spark, data_dir, "monthly_reports"))
