"""Approximate quantile jobs against exact ranks computed by brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from data_folders import data_dir
from slarisk import jobs
from slarisk.plans.context import TicketData
from slarisk.plans.portfolio import resolution_hours


def _below(values: np.ndarray, v: float) -> int:
    return int((values < v).sum())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_rps_quantiles_and_triage_ranks(spark, folder):
    path = data_dir(folder)
    scores = np.array([r["rps"] for r in jobs.risk_priority_score(spark, path).where("rps is not null").collect()])
    n = len(scores)
    for r in jobs.rps_quantiles(spark, path).collect():
        assert abs(_below(scores, r["rps"]) - r["quantile"] * n) <= 0.005 * n
        assert r["rps"] in set(scores.tolist())
    t = jobs.triage_top_fifth_by_rps(spark, path).first()
    assert abs(_below(scores, t["cutoff_rps"]) - 0.8 * n) <= 0.01 * n
    assert t["triaged"] == int((scores >= t["cutoff_rps"]).sum())
    assert t["ticket_share"] == pytest.approx(t["triaged"] / n)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_grouped_quantiles_ranks(spark, folder):
    path = data_dir(folder)
    current = TicketData(spark, path).current
    delays = current.where(F.col("macro_category").isNotNull() & F.col("delay_hours").isNotNull()).groupBy(
        "macro_category"
    ).agg(F.collect_list("delay_hours").alias("v"))
    by_cat = {r["macro_category"]: np.array(r["v"]) for r in delays.collect()}
    for r in jobs.delay_quantiles_by_category(spark, path).collect():
        v = by_cat[r["macro_category"]]
        assert r["n"] == len(v)
        for q, col in ((0.5, "p50_delay_hours"), (0.9, "p90_delay_hours")):
            assert abs(_below(v, r[col]) - q * len(v)) <= 0.01 * len(v) + 1
    hours = current.where(F.col("closed_at").isNotNull() & F.col("management").isNotNull()).groupBy("management").agg(
        F.collect_list(resolution_hours()).alias("v")
    )
    by_mgmt = {r["management"]: np.array(r["v"]) for r in hours.collect()}
    for r in jobs.resolution_time_by_contractor(spark, path).collect():
        v = by_mgmt[r["management"]]
        assert r["n"] == len(v)
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours")):
            assert abs(_below(v, r[col]) - q * len(v)) <= 0.01 * len(v) + 1
