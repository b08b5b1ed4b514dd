"""Risk scoring of ticket-shaped rows with the breach classifier and delay regressor.

For every row::

    pred_proba       = sigmoid(classifier margin)
    pred_delay_log   = regressor margin
    pred_delay_hours = expm1(pred_delay_log) - shift, a negative result replaced by 0
    urgency_mult     = 1.0, 1.5, 2.0 for urgency levels 0, 1, 2, else null
    rps              = pred_proba * pred_delay_hours * urgency_mult

The shift and the encodings come from the :class:`FeatureSpec` fitted on the whole
history, never from the rows being scored, so a row scores the same in any table,
filter, partitioning or micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slarisk.functions import bands, lookups
from slarisk.functions.measures import floored_at_zero
from slarisk.operators.features import MAP_LITERAL_LIMIT, FeatureSpec, feature_column
from slarisk.operators.trees import TreeEnsemble, collect_parsed_ensembles, margins_together, sigmoid
from slarisk.sources.models import BUILDING_CODE, parse_model_documents

CLASSIFIER = "breach_classifier"
REGRESSOR = "delay_regressor"

SCORE_COLUMNS = ("pred_proba", "pred_delay_log", "pred_delay_hours", "urgency_mult", "rps")
_CODE = "_building_code"
_MARGINS = "_margins"
# Column that ``with_building_code`` adds for registers too large for a literal map.
BUILDING_CODE_COLUMN = _CODE


@dataclass(frozen=True)
class RiskModels:
    """The classifier, the regressor and the spec they were trained against."""

    classifier: TreeEnsemble
    regressor: TreeEnsemble
    spec: FeatureSpec


def load_ensembles(model_documents: DataFrame, versions: DataFrame | None = None) -> dict[tuple[str, int], TreeEnsemble]:
    """Ensembles of the given (default: all) model versions, keyed by (name, version).

    The documents table is small (a few versions per model); its parsed trees come to the
    driver in one pass after a node-count check.
    """
    docs = model_documents if versions is None else model_documents.join(versions, ["model_name", "version"], "left_semi")
    return collect_parsed_ensembles(parse_model_documents(docs))


def current_ensemble(ensembles: dict[tuple[str, int], TreeEnsemble], name: str) -> TreeEnsemble:
    """The highest version of model ``name``."""
    versions = [v for (n, v) in ensembles if n == name]
    if not versions:
        raise ValueError(f"no saved model named {name!r}")
    return ensembles[(name, max(versions))]


def load_risk_models(model_documents: DataFrame, spec: FeatureSpec) -> RiskModels:
    """The current classifier and regressor, paired with the history's spec.

    Only the highest version of each is parsed, however many older ones are saved.
    """
    used = model_documents.where(F.col("model_name").isin(CLASSIFIER, REGRESSOR))
    ensembles = load_ensembles(used, used.groupBy("model_name").agg(F.max("version").alias("version")))
    return RiskModels(current_ensemble(ensembles, CLASSIFIER), current_ensemble(ensembles, REGRESSOR), spec)


def feature_vector(names, spec: FeatureSpec) -> list[Column]:
    """Model features in model order for ticket-shaped rows (see :func:`feature_column`)."""
    cols = []
    for n in names:
        if n == BUILDING_CODE and len(spec.buildings) > MAP_LITERAL_LIMIT:
            cols.append(F.col(_CODE).cast("double"))
        elif n == BUILDING_CODE:
            cols.append(spec.building_code().cast("double"))
        else:
            cols.append(feature_column(n, spec))
    return cols


def with_building_code(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Adds a helper code column only when the register is too large for a literal map."""
    if len(spec.buildings) > MAP_LITERAL_LIMIT:
        return spec.with_building_codes(df, df.sparkSession, out_col=_CODE)
    return df


def breach_probability_column(ensemble: TreeEnsemble, spec: FeatureSpec, backend: str = "vectorized") -> Column:
    """Classifier probability of class 1 for ticket-shaped rows."""
    return sigmoid(ensemble.margin(feature_vector(ensemble.feature_names, spec), backend))


def log_delay_column(ensemble: TreeEnsemble, spec: FeatureSpec, backend: str = "vectorized") -> Column:
    """Regressor raw output (shifted log delay) for ticket-shaped rows."""
    return ensemble.margin(feature_vector(ensemble.feature_names, spec), backend)


def predicted_hours(log_delay: Column, shift: float | Column | None) -> Column:
    """``expm1(log) - shift`` floored at 0; null when the log or the shift is null."""
    if shift is None:
        return F.lit(None).cast("double")
    return floored_at_zero(F.expm1(log_delay) - F.lit(shift).cast("double"))


def with_margins(df: DataFrame, models: RiskModels, backend: str = "vectorized") -> DataFrame:
    """Add what the trees say of ticket-shaped rows: ``pred_proba`` and ``pred_delay_log``.

    Of the spec, these two rest on the building codes alone.
    """
    out = with_building_code(df, models.spec)
    if backend == "vectorized":
        names = list(dict.fromkeys(models.classifier.feature_names + models.regressor.feature_names))
        features = dict(zip(names, feature_vector(names, models.spec)))
        out = out.withColumn(_MARGINS, margins_together([models.classifier, models.regressor], features))
        out = out.withColumns({"pred_proba": sigmoid(F.get(_MARGINS, F.lit(0))), "pred_delay_log": F.get(_MARGINS, F.lit(1))})
    else:
        out = out.withColumn("pred_proba", breach_probability_column(models.classifier, models.spec, backend))
        out = out.withColumn("pred_delay_log", log_delay_column(models.regressor, models.spec, backend))
    return out.drop(_CODE, _MARGINS)


def with_priority(df: DataFrame, shift: float | Column | None) -> DataFrame:
    """Add ``pred_delay_hours``, ``urgency_mult`` and ``rps`` to rows that have the trees' results."""
    out = df.withColumns(
        {
            "pred_delay_hours": predicted_hours(F.col("pred_delay_log"), shift),
            "urgency_mult": lookups.urgency_multiplier("urgency_level"),
        }
    )
    return out.withColumn("rps", F.col("pred_proba") * F.col("pred_delay_hours") * F.col("urgency_mult"))


def score(df: DataFrame, models: RiskModels, backend: str = "vectorized") -> DataFrame:
    """Add the five score columns to ticket-shaped rows; no shuffle, no row dropped."""
    return with_priority(with_margins(df, models, backend), models.spec.shift)


def with_decisions(scored: DataFrame) -> DataFrame:
    """Add risk band, priority band, action and its checkpoint or escalation time."""
    return scored.withColumns(
        {
            "risk_band": bands.risk_band("pred_proba"),
            "rps_band": bands.rps_band("rps"),
            "action": bands.recommended_action("pred_proba"),
            "checkpoint_hours": bands.checkpoint_hours("pred_proba", "sla_hours"),
            "escalate_hours": bands.escalate_hours("pred_proba", "sla_hours"),
        }
    )
