"""Distributed running totals and the rank-sum AUC against brute force."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from slarisk.operators.ranking import mann_whitney_auc, running_totals


def test_running_totals_match_cumsum(spark):
    rng = np.random.default_rng(5)
    keys = rng.permutation(500).tolist()
    values = rng.integers(-5, 10, 500).tolist()
    df = spark.createDataFrame(list(zip(keys, values)), "k int, v bigint")
    got = dict(running_totals(df, "k", ["v"], partitions=7).select("k", "cum_v").collect())
    order = np.argsort(keys)
    expected = np.cumsum(np.array(values)[order])
    assert [got[int(k)] for k in np.array(keys)[order]] == expected.tolist()


def test_auc_counts_ties_as_half(spark):
    rng = np.random.default_rng(9)
    scores = rng.integers(0, 12, 400) / 4.0
    labels = rng.integers(0, 2, 400)
    rows = [(float(s), int(y)) for s, y in zip(scores, labels)] + [(None, 1), (0.5, None)]
    df = spark.createDataFrame(rows, "s double, y int")
    got = mann_whitney_auc(df, "s", "y").first()
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    assert got["positives"] == len(pos) and got["negatives"] == len(neg)
    assert got["auc"] == pytest.approx(wins / (len(pos) * len(neg)))


def test_auc_is_null_without_both_classes(spark):
    df = spark.createDataFrame([(0.3, 1), (0.4, 1)], "s double, y int")
    assert mann_whitney_auc(df, "s", "y").first()["auc"] is None
