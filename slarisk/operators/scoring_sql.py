"""Expected-result SQL of tree-ensemble scoring, independent of the Spark scorer.

The SQL parses the saved model documents with JSON functions, walks every tree with a
recursive query (a missing value follows the node's default direction, otherwise left
when ``value < threshold`` as 32-bit floats) and sums the reached leaves.  It runs in
DuckDB over the tables registered as views; the test suite compares the Spark scores and
the reports built on them with it.
"""

from __future__ import annotations

# Current history, encoding state and the current models' nodes and feature names.
MODEL_PRELUDE_SQL = """
WITH RECURSIVE cur AS (
  SELECT * FROM tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1
), shift AS (
  SELECT (abs(min(delay_hours)) + 1)::DOUBLE AS shift FROM cur
), bdict AS (
  SELECT building_id, (row_number() OVER (ORDER BY building_id) - 1)::DOUBLE AS code
  FROM (SELECT DISTINCT building_id FROM cur WHERE building_id IS NOT NULL)
), docs AS (
  SELECT model_name, objective, CAST(document AS JSON) AS d
  FROM model_documents
  QUALIFY version = max(version) OVER (PARTITION BY model_name)
), models AS (
  SELECT model_name,
         CASE WHEN objective = 'binary:logistic'
              THEN ln(p / (1 - p)) ELSE p END AS base_margin,
         CAST(d -> '$.learner.feature_names' AS VARCHAR[]) AS names,
         CAST(d -> '$.learner.gradient_booster.model.trees' AS JSON[]) AS trees
  FROM (SELECT *, CAST(regexp_replace(d ->> '$.learner.learner_model_param.base_score', '[\\[\\]\\s]', '', 'g') AS DOUBLE) AS p
        FROM docs)
), fnames AS (
  SELECT model_name, unnest(names) AS fname, generate_subscripts(names, 1) - 1 AS fi FROM models
), trees AS (
  SELECT model_name, unnest(trees) AS tree, generate_subscripts(trees, 1) - 1 AS tree_id FROM models
), nodes AS (
  SELECT model_name, tree_id,
         unnest(CAST(tree -> 'left_children' AS INTEGER[])) AS l,
         unnest(CAST(tree -> 'right_children' AS INTEGER[])) AS r,
         unnest(CAST(tree -> 'split_indices' AS INTEGER[])) AS f,
         unnest(CAST(tree -> 'split_conditions' AS DOUBLE[])) AS c,
         unnest(CAST(tree -> 'default_left' AS INTEGER[])) AS dl,
         generate_subscripts(CAST(tree -> 'left_children' AS INTEGER[]), 1) - 1 AS node_id
  FROM trees
)"""

# Feature values (long form) of ticket-shaped rows ``x(id, sla_hours, urgency_level, cyclic..., management,
# macro_category, building_id)``.
FEATURE_VALUES_SQL = """
, fv AS (
  SELECT x.id, fn.model_name, fn.fi,
         CASE WHEN fn.fname = 'SLA_hours' THEN x.sla_hours::DOUBLE
              WHEN fn.fname = 'urgency_level' THEN x.urgency_level::DOUBLE
              WHEN fn.fname = 'month_sin' THEN x.month_sin WHEN fn.fname = 'month_cos' THEN x.month_cos
              WHEN fn.fname = 'dow_sin' THEN x.dow_sin WHEN fn.fname = 'dow_cos' THEN x.dow_cos
              WHEN fn.fname = 'hour_sin' THEN x.hour_sin WHEN fn.fname = 'hour_cos' THEN x.hour_cos
              WHEN fn.fname LIKE 'mgmt\\_%' ESCAPE '\\'
                THEN CASE WHEN coalesce(x.management, 'UNK') = substr(fn.fname, 6) THEN 1.0 ELSE 0.0 END
              WHEN fn.fname LIKE 'cat\\_%' ESCAPE '\\'
                THEN CASE WHEN x.macro_category = substr(fn.fname, 5) THEN 1.0 ELSE 0.0 END
              WHEN fn.fname = 'building_code' THEN coalesce(b.code, -1.0)
         END AS v
  FROM x CROSS JOIN fnames fn LEFT JOIN bdict b ON x.building_id = b.building_id
)"""

# The tree walk and the margins and scores per row.
SCORES_SQL = FEATURE_VALUES_SQL + """
, walk AS (
  SELECT x.id, t.model_name, t.tree_id, 0 AS node_id FROM x CROSS JOIN trees t
  UNION ALL
  SELECT w.id, w.model_name, w.tree_id,
         CASE WHEN fv.v IS NULL OR isnan(fv.v) THEN CASE WHEN n.dl = 1 THEN n.l ELSE n.r END
              WHEN fv.v::FLOAT < n.c::FLOAT THEN n.l ELSE n.r END
  FROM walk w
  JOIN nodes n ON n.model_name = w.model_name AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN fv ON fv.id = w.id AND fv.model_name = w.model_name AND fv.fi = n.f
  WHERE n.l <> -1
), margins AS (
  SELECT w.id, w.model_name, m.base_margin + sum(n.c) AS margin
  FROM walk w
  JOIN nodes n ON n.model_name = w.model_name AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN models m ON m.model_name = w.model_name
  WHERE n.l = -1
  GROUP BY w.id, w.model_name, m.base_margin
), scores AS (
  SELECT x.*,
         1 / (1 + exp(-c.margin)) AS pred_proba,
         r.margin AS pred_delay_log,
         CASE WHEN exp(r.margin) - 1 - (SELECT shift FROM shift) < 0 THEN 0.0
              ELSE exp(r.margin) - 1 - (SELECT shift FROM shift) END AS pred_delay_hours,
         CASE x.urgency_level WHEN 0 THEN 1.0 WHEN 1 THEN 1.5 WHEN 2 THEN 2.0 END::DOUBLE AS urgency_mult
  FROM x
  JOIN margins c ON c.id = x.id AND c.model_name = 'breach_classifier'
  JOIN margins r ON r.id = x.id AND r.model_name = 'delay_regressor'
), scored AS (
  SELECT *, pred_proba * pred_delay_hours * urgency_mult AS rps FROM scores
)"""

TICKET_ROWS_SQL = """
, x AS (SELECT ticket_id AS id, * FROM cur)"""

REQUEST_ROWS_SQL = """
, x AS (
  SELECT request_id AS id, *,
         CASE urgency WHEN 'No emergency' THEN 0 WHEN 'Urgency' THEN 1 WHEN 'Emergency' THEN 2 END::INTEGER AS urgency_level,
         CASE sla_label
           WHEN '45 min (0.75h)' THEN 0.75 WHEN '60 min (1h)' THEN 1 WHEN '120 min (2h)' THEN 2 WHEN '3h' THEN 3
           WHEN '5h' THEN 5 WHEN '12h' THEN 12 WHEN '24h' THEN 24 WHEN '10 days (240h)' THEN 240 END::DOUBLE AS sla_hours,
         sin(2 * pi() * opening_month / 12) AS month_sin, cos(2 * pi() * opening_month / 12) AS month_cos,
         sin(2 * pi() * opening_dow / 7) AS dow_sin, cos(2 * pi() * opening_dow / 7) AS dow_cos,
         sin(2 * pi() * opening_hour / 24) AS hour_sin, cos(2 * pi() * opening_hour / 24) AS hour_cos
  FROM requests
)"""

SCORED_TICKETS_SQL = MODEL_PRELUDE_SQL + TICKET_ROWS_SQL + SCORES_SQL
SCORED_REQUESTS_SQL = MODEL_PRELUDE_SQL + REQUEST_ROWS_SQL + SCORES_SQL

_FLOORED = "CASE WHEN delay_hours < 0 THEN 0.0 ELSE delay_hours END"
_RISK_BAND = (
    "CASE WHEN pred_proba IS NULL OR isnan(pred_proba) THEN NULL WHEN pred_proba >= 0.7 THEN 'high' "
    "WHEN pred_proba >= 0.4 THEN 'medium' ELSE 'low' END"
)
_RPS_BAND = (
    "CASE WHEN rps IS NULL OR isnan(rps) THEN NULL WHEN rps > 200 THEN 'high' "
    "WHEN rps > 50 THEN 'medium' ELSE 'low' END"
)
_ACTION = (
    "CASE WHEN pred_proba IS NULL OR isnan(pred_proba) THEN NULL WHEN pred_proba >= 0.7 THEN 'proactive_intervention' "
    "WHEN pred_proba >= 0.4 THEN 'standard_monitoring' ELSE 'routine_handling' END"
)

BREACH_PROBABILITY_SQL = SCORED_TICKETS_SQL + "\nSELECT ticket_id, pred_proba FROM scored"

LOG_DELAY_SQL = SCORED_TICKETS_SQL + "\nSELECT ticket_id, pred_delay_log FROM scored"

PREDICTED_DELAY_SQL = (
    SCORED_TICKETS_SQL + "\nSELECT ticket_id, pred_delay_log, pred_delay_hours, pred_delay_hours / 24 AS pred_delay_days FROM scored"
)

RISK_PRIORITY_SCORE_SQL = SCORED_TICKETS_SQL + "\nSELECT ticket_id, rps FROM scored"

RISK_BAND_SQL = SCORED_TICKETS_SQL + f"\nSELECT ticket_id, pred_proba, {_RISK_BAND} AS risk_band FROM scored"

RPS_BAND_SQL = SCORED_TICKETS_SQL + f"\nSELECT ticket_id, rps, {_RPS_BAND} AS rps_band FROM scored"

SCORE_TICKET_HISTORY_SQL = SCORED_TICKETS_SQL + """
SELECT ticket_id, building_id, urgency_level, pred_proba, pred_delay_log, pred_delay_hours, urgency_mult, rps
FROM scored"""

BUILDING_SUMMARY_SQL = SCORED_TICKETS_SQL + f"""
SELECT building_id, count(*)::BIGINT AS tickets, 100.0::DOUBLE * avg(is_delayed) AS breach_rate,
       avg({_FLOORED}) AS mean_delay_hours, avg(rps) AS mean_rps
FROM scored WHERE building_id IS NOT NULL GROUP BY building_id"""

BUILDING_VS_PORTFOLIO_SQL = SCORED_TICKETS_SQL + f"""
, base AS (
  SELECT 100.0::DOUBLE * avg(is_delayed) AS br, avg({_FLOORED}) AS md, avg(rps) AS mr FROM scored
), per AS (
  SELECT building_id, count(*)::BIGINT AS tickets, 100.0::DOUBLE * avg(is_delayed) AS breach_rate,
         avg({_FLOORED}) AS mean_delay_hours, avg(rps) AS mean_rps
  FROM scored WHERE building_id IS NOT NULL GROUP BY building_id
)
SELECT per.*, breach_rate - base.br AS breach_rate_delta_pp, mean_delay_hours - base.md AS mean_delay_delta_hours,
       mean_rps - base.mr AS mean_rps_delta
FROM per, base"""

TOP_RISK_TICKETS_SQL = SCORED_TICKETS_SQL + """
SELECT building_id, rank, ticket_id, urgency, macro_category, management, sla_hours, delay_hours,
       pred_proba, pred_delay_hours, rps
FROM (
  SELECT *, (row_number() OVER (PARTITION BY building_id ORDER BY rps DESC NULLS LAST, ticket_id))::INTEGER AS rank
  FROM scored WHERE building_id IS NOT NULL
)
WHERE rank <= 10"""

TOP_RISK_OPEN_TICKETS_SQL = SCORED_TICKETS_SQL + """
SELECT rank, ticket_id, building_id, urgency, macro_category, management, opened_at, pred_proba, rps
FROM (
  SELECT *, (row_number() OVER (ORDER BY rps DESC NULLS LAST, ticket_id))::INTEGER AS rank
  FROM scored WHERE closed_at IS NULL
)
WHERE rank <= 100"""

RPS_BAND_DISTRIBUTION_SQL = SCORED_TICKETS_SQL + f"""
SELECT {_RPS_BAND} AS rps_band, count(*)::BIGINT AS tickets,
       count(*)::DOUBLE / (SELECT count(*) FROM scored) AS share, avg(rps) AS mean_rps
FROM scored GROUP BY 1"""

PROBABILITY_CALIBRATION_BY_BAND_SQL = SCORED_TICKETS_SQL + f"""
SELECT {_RISK_BAND} AS risk_band, count(*)::BIGINT AS tickets, 100.0::DOUBLE * avg(pred_proba) AS mean_predicted,
       100.0::DOUBLE * avg(is_delayed) AS breach_rate,
       100.0::DOUBLE * avg(pred_proba) - 100.0::DOUBLE * avg(is_delayed) AS gap_pp
FROM scored WHERE is_delayed IS NOT NULL GROUP BY 1"""

MONTHLY_MODEL_MONITORING_SQL = SCORED_TICKETS_SQL + f"""
SELECT opening_month, count(is_delayed)::BIGINT AS tickets,
       100.0::DOUBLE * avg(CASE WHEN is_delayed IS NOT NULL THEN pred_proba END) AS predicted_rate,
       100.0::DOUBLE * avg(is_delayed) AS breach_rate,
       avg(CASE WHEN delay_hours IS NOT NULL THEN pred_delay_hours END) AS predicted_delay_hours,
       avg({_FLOORED}) AS actual_delay_hours
FROM scored WHERE opening_month IS NOT NULL GROUP BY opening_month"""

EVALUATE_DELAY_R2_SQL = SCORED_TICKETS_SQL + f"""
, pairs AS (
  SELECT ln(1 + delay_hours + (SELECT shift FROM shift)) AS tl, pred_delay_log AS pl,
         {_FLOORED} AS th, pred_delay_hours AS ph
  FROM scored WHERE delay_hours IS NOT NULL
)
SELECT count(*)::BIGINT AS rows,
       CASE WHEN sum((tl - m.mtl) ^ 2) > 0 THEN 1 - sum((tl - pl) ^ 2) / sum((tl - m.mtl) ^ 2) END AS r2_log,
       CASE WHEN sum((th - m.mth) ^ 2) > 0 THEN 1 - sum((th - ph) ^ 2) / sum((th - m.mth) ^ 2) END AS r2_hours
FROM pairs, (SELECT avg(tl) AS mtl, avg(th) AS mth FROM pairs) m"""

EVALUATE_BREACH_AUC_SQL = SCORED_TICKETS_SQL + """
, labelled AS (SELECT pred_proba AS s, is_delayed AS y FROM scored WHERE is_delayed IS NOT NULL),
ranked AS (SELECT y, rank() OVER (ORDER BY s) + (count(*) OVER (PARTITION BY s) - 1) / 2.0 AS avg_rank FROM labelled),
totals AS (SELECT count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y = 0) AS n,
                  sum(avg_rank) FILTER (WHERE y = 1) AS rp FROM ranked)
SELECT p::BIGINT AS positives, n::BIGINT AS negatives,
       CASE WHEN p > 0 AND n > 0 THEN (rp - p * (p + 1) / 2.0) / (p::DOUBLE * n) END AS auc
FROM totals"""

BUILDING_RISK_RANKING_SQL = SCORED_TICKETS_SQL + """
, per AS (
  SELECT building_id, count(*)::BIGINT AS tickets, avg(rps) AS mean_rps,
         avg(CASE WHEN rps > 200 THEN 1.0 WHEN rps IS NOT NULL THEN 0.0 END) AS high_share
  FROM scored WHERE building_id IS NOT NULL GROUP BY building_id
)
SELECT per.building_id, b.name, b.site, per.tickets, per.mean_rps, per.high_share,
       (row_number() OVER (ORDER BY per.mean_rps DESC NULLS LAST, per.building_id))::INTEGER AS rank
FROM per JOIN buildings b ON b.building_id = per.building_id"""

SCORE_REQUESTS_SQL = SCORED_REQUESTS_SQL + f"""
SELECT request_id, urgency_level, sla_hours, pred_proba, pred_delay_log, pred_delay_hours, urgency_mult, rps,
       {_RISK_BAND} AS risk_band, {_RPS_BAND} AS rps_band, {_ACTION} AS action,
       CASE WHEN pred_proba >= 0.7 THEN sla_hours / 3 END AS checkpoint_hours,
       CASE WHEN pred_proba >= 0.4 AND pred_proba < 0.7 THEN 0.7 * sla_hours END AS escalate_hours
FROM scored"""

RECOMMEND_ACTION_SQL = SCORED_REQUESTS_SQL + f"""
SELECT request_id, pred_proba, sla_hours, {_ACTION} AS action,
       CASE WHEN pred_proba >= 0.7 THEN sla_hours / 3 END AS checkpoint_hours,
       CASE WHEN pred_proba >= 0.4 AND pred_proba < 0.7 THEN 0.7 * sla_hours END AS escalate_hours
FROM scored"""

_COHORTS = f"""
, cohorts AS (
  SELECT macro_category, urgency_level, count(*)::BIGINT AS cohort_tickets,
         100.0::DOUBLE * avg(is_delayed) AS hist_breach_rate, avg({_FLOORED}) AS hist_mean_delay_hours
  FROM cur WHERE macro_category IS NOT NULL AND urgency_level IS NOT NULL
  GROUP BY macro_category, urgency_level
)"""

COMPARE_TO_HISTORY_SQL = SCORED_REQUESTS_SQL + _COHORTS + """
SELECT s.request_id, s.pred_proba, s.pred_delay_hours, coalesce(c.cohort_tickets, 0)::BIGINT AS cohort_tickets,
       c.hist_breach_rate, c.hist_mean_delay_hours,
       100 * s.pred_proba - c.hist_breach_rate AS breach_rate_delta_pp,
       s.pred_delay_hours - c.hist_mean_delay_hours AS delay_delta_hours
FROM scored s
LEFT JOIN cohorts c ON c.macro_category = s.macro_category AND c.urgency_level = s.urgency_level"""

RISK_PREDICTOR_BATCH_SQL = SCORED_REQUESTS_SQL + _COHORTS + f"""
SELECT s.request_id, s.pred_proba, s.pred_delay_hours, s.rps,
       {_RISK_BAND.replace('pred_proba', 's.pred_proba')} AS risk_band, {_RPS_BAND.replace('rps', 's.rps')} AS rps_band,
       {_ACTION.replace('pred_proba', 's.pred_proba')} AS action,
       CASE WHEN s.pred_proba >= 0.7 THEN s.sla_hours / 3 END AS checkpoint_hours,
       CASE WHEN s.pred_proba >= 0.4 AND s.pred_proba < 0.7 THEN 0.7 * s.sla_hours END AS escalate_hours,
       coalesce(c.cohort_tickets, 0)::BIGINT AS cohort_tickets, c.hist_breach_rate,
       100 * s.pred_proba - c.hist_breach_rate AS breach_rate_delta_pp,
       c.hist_mean_delay_hours, s.pred_delay_hours - c.hist_mean_delay_hours AS delay_delta_hours
FROM scored s
LEFT JOIN cohorts c ON c.macro_category = s.macro_category AND c.urgency_level = s.urgency_level"""

STREAM_SCORE_REQUESTS_SQL = SCORED_REQUESTS_SQL + f"""
SELECT request_id, pred_proba, pred_delay_hours, rps, {_RISK_BAND} AS risk_band, {_RPS_BAND} AS rps_band,
       {_ACTION} AS action
FROM scored"""

# Requests under changed terms: every trial is scored as a request of its own.
_TRIAL_ROWS = REQUEST_ROWS_SQL.replace("request_id AS id", "trial AS id").replace("FROM requests", "FROM trials")

BEST_CONTRACTOR_FOR_REQUESTS_SQL = MODEL_PRELUDE_SQL + """
, candidates AS (
  SELECT substr(fname, 6) AS candidate FROM fnames
  WHERE model_name = 'breach_classifier' AND starts_with(fname, 'mgmt_') AND fname <> 'mgmt_UNK'
  UNION ALL SELECT NULL
), trials AS (
  SELECT r.* REPLACE (coalesce(candidate, management) AS management), candidate, management AS requested,
         row_number() OVER () AS trial
  FROM requests r CROSS JOIN candidates
)""" + _TRIAL_ROWS + SCORES_SQL + """
, tried AS (
  SELECT *, pred_proba <= 1e-9 + min(pred_proba) FILTER (candidate IS NOT NULL) OVER (PARTITION BY request_id)
            AND candidate IS NOT NULL AS best
  FROM scored
)
SELECT request_id, coalesce(any_value(requested), 'UNK') AS requested_contractor,
       max(pred_proba) FILTER (candidate IS NULL) AS requested_proba, min(candidate) FILTER (best) AS best_contractor,
       arg_min(pred_proba, candidate) FILTER (best) AS best_proba,
       arg_min(pred_delay_hours, candidate) FILTER (best) AS best_delay_hours, arg_min(rps, candidate) FILTER (best) AS best_rps
FROM tried GROUP BY request_id"""

SLA_RENEGOTIATION_FOR_REQUESTS_SQL = MODEL_PRELUDE_SQL + """
, offers(offer) AS (
  VALUES (NULL), ('45 min (0.75h)'), ('60 min (1h)'), ('120 min (2h)'), ('3h'), ('5h'), ('12h'), ('24h'), ('10 days (240h)')
), trials AS (
  SELECT r.* REPLACE (coalesce(offer, sla_label) AS sla_label), offer, sla_label AS own_label, row_number() OVER () AS trial
  FROM requests r CROSS JOIN offers
)""" + _TRIAL_ROWS + SCORES_SQL + """
, own AS (SELECT * FROM scored WHERE offer IS NULL AND pred_proba >= 0.7),
enough AS (
  SELECT o.request_id, s.offer, s.pred_proba
  FROM own o JOIN scored s ON s.request_id = o.request_id AND s.sla_hours > o.sla_hours AND s.offer IS NOT NULL AND s.pred_proba < 0.7
  QUALIFY row_number() OVER (PARTITION BY o.request_id ORDER BY s.sla_hours) = 1
)
SELECT o.request_id, o.own_label AS sla_label, o.pred_proba, e.offer AS proposed_sla_label, e.pred_proba AS proposed_proba
FROM own o LEFT JOIN enough e USING (request_id)"""

SLA_TIER_CALIBRATION_SQL = SCORED_TICKETS_SQL + """
SELECT sla_hours, count(*)::BIGINT AS tickets, 100.0::DOUBLE * avg(pred_proba) AS mean_predicted,
       100.0::DOUBLE * avg(is_delayed) AS breach_rate,
       100.0::DOUBLE * avg(pred_proba) - 100.0::DOUBLE * avg(is_delayed) AS gap_pp
FROM scored WHERE is_delayed IS NOT NULL AND sla_hours IS NOT NULL GROUP BY sla_hours"""

FEATURE_MATRIX_SQL = MODEL_PRELUDE_SQL + TICKET_ROWS_SQL + FEATURE_VALUES_SQL + """
SELECT id AS ticket_id, list(v ORDER BY fi) AS features
FROM fv WHERE model_name = 'breach_classifier'
GROUP BY id"""

OPEN_TICKET_BREACH_FORECAST_SQL = SCORED_TICKETS_SQL + f"""
SELECT building_id, count(*)::BIGINT AS open_tickets, sum(pred_proba) AS expected_breaches,
       (count(*) FILTER (WHERE {_RISK_BAND} = 'high'))::BIGINT AS high_risk_tickets, avg(rps) AS mean_rps
FROM scored WHERE closed_at IS NULL AND building_id IS NOT NULL GROUP BY building_id"""

# Every saved classifier version walked as its own model, keyed by its version number.
CLASSIFIER_VERSIONS_PRELUDE_SQL = MODEL_PRELUDE_SQL.replace(
    """  SELECT model_name, objective, CAST(document AS JSON) AS d
  FROM model_documents
  QUALIFY version = max(version) OVER (PARTITION BY model_name)""",
    """  SELECT CAST(version AS VARCHAR) AS model_name, objective, CAST(document AS JSON) AS d
  FROM model_documents
  WHERE model_name = 'breach_classifier'""",
)

BREACH_PROBABILITY_BY_MODEL_VERSION_SQL = CLASSIFIER_VERSIONS_PRELUDE_SQL + TICKET_ROWS_SQL + SCORES_SQL + f"""
SELECT id AS ticket_id, CAST(model_name AS INTEGER) AS version, 1 / (1 + exp(-margin)) AS pred_proba,
       {_RISK_BAND.replace('pred_proba', '(1 / (1 + exp(-margin)))')} AS risk_band
FROM margins"""

# Job name -> expected-result SQL, for the jobs above.
SCORING_EXPECTED_SQL = {
    "breach_probability": BREACH_PROBABILITY_SQL,
    "log_delay": LOG_DELAY_SQL,
    "predicted_delay": PREDICTED_DELAY_SQL,
    "risk_priority_score": RISK_PRIORITY_SCORE_SQL,
    "risk_band": RISK_BAND_SQL,
    "rps_band": RPS_BAND_SQL,
    "score_ticket_history": SCORE_TICKET_HISTORY_SQL,
    "building_summary": BUILDING_SUMMARY_SQL,
    "building_vs_portfolio": BUILDING_VS_PORTFOLIO_SQL,
    "top_risk_tickets": TOP_RISK_TICKETS_SQL,
    "top_risk_open_tickets": TOP_RISK_OPEN_TICKETS_SQL,
    "rps_band_distribution": RPS_BAND_DISTRIBUTION_SQL,
    "probability_calibration_by_band": PROBABILITY_CALIBRATION_BY_BAND_SQL,
    "monthly_model_monitoring": MONTHLY_MODEL_MONITORING_SQL,
    "evaluate_delay_r2": EVALUATE_DELAY_R2_SQL,
    "evaluate_breach_auc": EVALUATE_BREACH_AUC_SQL,
    "building_risk_ranking": BUILDING_RISK_RANKING_SQL,
    "score_requests": SCORE_REQUESTS_SQL,
    "recommend_action": RECOMMEND_ACTION_SQL,
    "compare_to_history": COMPARE_TO_HISTORY_SQL,
    "risk_predictor_batch": RISK_PREDICTOR_BATCH_SQL,
    "best_contractor_for_requests": BEST_CONTRACTOR_FOR_REQUESTS_SQL,
    "sla_renegotiation_for_requests": SLA_RENEGOTIATION_FOR_REQUESTS_SQL,
    "stream_score_requests": STREAM_SCORE_REQUESTS_SQL,
    "sla_tier_calibration": SLA_TIER_CALIBRATION_SQL,
    "feature_matrix": FEATURE_MATRIX_SQL,
    "breach_probability_by_model_version": BREACH_PROBABILITY_BY_MODEL_VERSION_SQL,
    "open_ticket_breach_forecast": OPEN_TICKET_BREACH_FORECAST_SQL,
}
