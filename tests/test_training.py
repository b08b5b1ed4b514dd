"""Trained models beat the cohort baselines on the holdout; explanations add up to the margin."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from data_folders import data_dir
from slarisk import jobs
from slarisk.operators.ranking import mann_whitney_auc, r_squared
from slarisk.operators.scoring import feature_vector, with_building_code
from slarisk.plans import evaluation
from slarisk.plans.context import TicketData

COHORT = ["macro_category", "urgency_level"]


def _cohort_baseline(train, held, target):
    means = train.groupBy(*COHORT).agg(F.avg(target).alias("_b"))
    overall = train.agg(F.avg(target)).first()[0]
    return held.join(means, COHORT, "left").withColumn("baseline", F.coalesce("_b", F.lit(overall)))


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_classifier_beats_the_cohort_baseline(spark, folder):
    held_scores = jobs.train_breach_classifier(spark, folder)
    cur = TicketData(spark, folder).current.where(F.col("is_delayed").isNotNull())
    holdout = F.pmod("ticket_id", F.lit(5)) == 0
    baseline = _cohort_baseline(cur.where(~holdout), cur.where(holdout), F.col("is_delayed").cast("double"))
    model_auc = mann_whitney_auc(held_scores, "pred_proba", "is_delayed").first()["auc"]
    base_auc = mann_whitney_auc(baseline, "baseline", "is_delayed").first()["auc"]
    assert held_scores.count() == cur.where(holdout).count()
    assert model_auc >= base_auc


def test_regressor_beats_the_cohort_baseline(spark, folder):
    held = jobs.train_delay_regressor(spark, folder)
    d = TicketData(spark, folder)
    cur = d.current.where(F.col("delay_hours").isNotNull()).withColumn("target", evaluation.log_target(d.spec.shift))
    holdout = F.pmod("ticket_id", F.lit(5)) == 0
    baseline = _cohort_baseline(cur.where(~holdout), cur.where(holdout), F.col("target"))
    model_r2 = held.agg(r_squared("target", "pred_delay_log")).first()[0]
    base_r2 = baseline.agg(r_squared("target", "baseline")).first()[0]
    assert model_r2 >= base_r2


def test_contributions_add_up_to_the_margin(spark):
    d = TicketData(spark, data_dir("sf0.001"))
    contributions = jobs.ticket_feature_contributions(spark, data_dir("sf0.001"))
    sums = contributions.groupBy("ticket_id").agg(F.sum("contribution").alias("total"))
    model = d.models.classifier
    margins = with_building_code(d.current, d.spec).select(
        "ticket_id", model.margin(feature_vector(model.feature_names, d.spec)).alias("margin")
    )
    worst = sums.join(margins, "ticket_id").agg(F.max(F.abs(F.col("total") - F.col("margin")))).first()[0]
    assert sums.count() == d.current.count()
    assert worst < 1e-9


def test_every_labelled_ticket_is_tested_in_one_fold(spark):
    folder = data_dir("sf0.001")
    folds = jobs.cross_validate_breach_model(spark, folder).collect()
    labelled = TicketData(spark, folder).current.where(F.col("is_delayed").isNotNull()).count()
    assert sorted(r["fold"] for r in folds) == [0, 1, 2]
    assert sum(r["test_rows"] for r in folds) == labelled
    assert all(0.5 < r["auc"] <= 1 for r in folds)
