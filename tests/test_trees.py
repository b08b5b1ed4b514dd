"""Both scoring backends agree with a plain per-row tree walk, missing values and ties included."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slarisk.operators.trees import TreeEnsemble


def random_ensemble(rng: np.random.Generator, n_trees: int, depth: int, n_features: int) -> TreeEnsemble:
    trees = []
    for _ in range(n_trees):
        left, right, feat, cond, dleft = [], [], [], [], []

        def grow(d):
            i = len(left)
            left.append(-1), right.append(-1), feat.append(0), cond.append(0.0), dleft.append(0)
            if d < depth and rng.random() < 0.8:
                feat[i] = int(rng.integers(n_features))
                cond[i] = float(rng.choice([0.5, 0.25, -1.0, 2.0]))
                dleft[i] = int(rng.integers(2))
                left[i] = grow(d + 1)
                right[i] = grow(d + 1)
            else:
                cond[i] = float(rng.integers(-8, 9)) / 16
            return i

        grow(0)
        trees.append({"left_children": left, "right_children": right, "split_indices": feat,
                      "split_conditions": cond, "default_left": dleft, "split_type": [0] * len(left)})
    header = {"model_name": "m", "version": 1, "objective": "reg:squarederror", "base_margin": 0.5,
              "feature_names": [f"x{i}" for i in range(n_features)]}
    return TreeEnsemble.from_document(header, trees)


def walk(ensemble: TreeEnsemble, row) -> float:
    total = ensemble.base_margin
    for root in ensemble.roots:
        g = int(root)
        while ensemble.left[g] >= 0:
            v = row[ensemble.feature[g]]
            if v is None or math.isnan(v):
                g = int(ensemble.left[g] if ensemble.default_left[g] else ensemble.right[g])
            else:
                g = int(ensemble.left[g] if np.float32(v) < ensemble.threshold[g] else ensemble.right[g])
        total += ensemble.leaf_value[g]
    return total


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_backends_match_a_plain_walk(spark, seed):
    rng = np.random.default_rng(seed)
    ensemble = random_ensemble(rng, n_trees=6, depth=3, n_features=4)
    values = [0.5, 0.25, -1.0, 2.0, 0.4999999, 0.0, None, float("nan"), 3.5, -5.0]
    rows = [tuple(values[int(rng.integers(len(values)))] for _ in range(4)) for _ in range(300)]
    df = spark.createDataFrame(rows, "x0 double, x1 double, x2 double, x3 double")
    cols = [F.col(f"x{i}") for i in range(4)]
    got = df.select(
        ensemble.margin(cols, "vectorized").alias("v"), ensemble.margin(cols, "expression").alias("e")
    ).collect()
    for row, r in zip(rows, got):
        expected = walk(ensemble, row)
        assert r["v"] == pytest.approx(expected, abs=1e-12)
        assert r["e"] == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("depth", [3, 6, 9])
def test_leaves_match_a_plain_walk_in_bounded_memory(depth):
    rng = np.random.default_rng(depth)
    ensemble = random_ensemble(rng, n_trees=20, depth=depth, n_features=5)
    x = rng.choice(np.array([0.5, 0.25, -1.0, 2.0, 0.3, np.nan, np.inf, -np.inf], np.float32), (40_000, 5))
    tracemalloc.start()
    got = ensemble.margins(x)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8_000_000
    assert got[:300] == pytest.approx([walk(ensemble, row) for row in x[:300]], abs=1e-12)
    assert got[-300:] == pytest.approx([walk(ensemble, row) for row in x[-300:]], abs=1e-12)


def test_equal_to_threshold_goes_right(spark):
    header = {"model_name": "m", "version": 1, "objective": "reg:squarederror", "base_margin": 0.0,
              "feature_names": ["x"]}
    tree = {"left_children": [1, -1, -1], "right_children": [2, -1, -1], "split_indices": [0, 0, 0],
            "split_conditions": [0.5, -1.0, 1.0], "default_left": [1, 0, 0], "split_type": [0, 0, 0]}
    ensemble = TreeEnsemble.from_document(header, [tree])
    df = spark.createDataFrame([(0.5,), (0.49,), (None,)], "x double")
    for backend in ("vectorized", "expression"):
        assert [r[0] for r in df.select(ensemble.margin([F.col("x")], backend)).collect()] == [1.0, -1.0, -1.0]


def test_categorical_splits_are_refused():
    header = {"model_name": "m", "version": 1, "objective": "reg:squarederror", "base_margin": 0.0,
              "feature_names": ["x"]}
    tree = {"left_children": [1, -1, -1], "right_children": [2, -1, -1], "split_indices": [0, 0, 0],
            "split_conditions": [0.5, -1.0, 1.0], "default_left": [1, 0, 0], "split_type": [1, 0, 0]}
    with pytest.raises(ValueError):
        TreeEnsemble.from_document(header, [tree])


_CELL = st.one_of(
    st.sampled_from([0.5, 0.25, -1.0, 2.0, 0.0]),
    st.floats(min_value=-4, max_value=4, allow_nan=False, width=32).map(float),
    st.just(float("nan")),
    st.none(),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), rows=st.lists(st.tuples(_CELL, _CELL, _CELL), min_size=1, max_size=40))
def test_backends_match_a_plain_walk_property(spark, seed, rows):
    ensemble = random_ensemble(np.random.default_rng(seed), n_trees=4, depth=3, n_features=3)
    df = spark.createDataFrame(rows, "x0 double, x1 double, x2 double")
    cols = [F.col(f"x{i}") for i in range(3)]
    got = df.select(
        ensemble.margin(cols, "vectorized").alias("v"), ensemble.margin(cols, "expression").alias("e")
    ).collect()
    for row, r in zip(rows, got):
        expected = walk(ensemble, row)
        assert r["v"] == pytest.approx(expected, abs=1e-12)
        assert r["e"] == pytest.approx(expected, abs=1e-12)
