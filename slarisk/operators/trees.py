"""Scoring with additive tree ensembles.

An ensemble's margin is its base margin plus one leaf value per tree.  Each tree is
walked from node 0: a missing (null or NaN) feature follows the node's default
direction; otherwise the walk goes left when ``value < threshold``, both compared as
32-bit floats, else right.

A model's trees are small and of a checked size (``MAX_NODES``): the parsed documents
(see :func:`slarisk.sources.models.parse_model_documents`) are brought to the driver once,
turned into flat arrays and shipped with the scoring expression.  Two backends compute
the same margin; the caller chooses:

* ``vectorized`` (the default): a scalar ``pandas_udf`` receives Arrow batches of feature
  columns and finds the leaves of all trees at once with NumPy, a block of rows at a time, so
  that its memory is bounded whatever the batch.  Each feature value rules out leaves, which
  are bits of a mask per tree; the first leaf left is the one reached.  Trees with more leaves than
  a mask has bits are walked level by level.
* ``expression``: each tree becomes a nested ``CASE WHEN``; the sum stays inside
  whole-stage code generation and needs no Python worker.  Best for a few dozen nodes;
  large sums outgrow the generated-method size limit and fall back to interpretation.

Both are per-row deterministic expressions, so scoring never shuffles the tickets and
Catalyst can still prune and push filters.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Refuse to ship a model larger than this to every task.
MAX_NODES = 2_000_000
# Rows whose leaves are looked for together.
BLOCK_ROWS = 1_024
# Leaf masks are used for trees of up to this many leaves, in models of up to this many nodes.
MASK_BITS = 64
MASKED_NODES = 20_000


@dataclass(frozen=True)
class TreeEnsemble:
    """A tree ensemble as flat NumPy arrays; node ``i`` of tree ``t`` is ``roots[t] + i``."""

    model_name: str
    version: int
    objective: str
    base_margin: float
    feature_names: tuple[str, ...]
    roots: np.ndarray  # int64, first global node of each tree
    feature: np.ndarray  # int64, feature index of split nodes, -1 for leaves
    threshold: np.ndarray  # float32
    left: np.ndarray  # int64 global index of the left child, -1 for leaves
    right: np.ndarray  # int64
    default_left: np.ndarray  # bool
    leaf_value: np.ndarray  # float64, 0 for split nodes
    depth: int

    @property
    def n_nodes(self) -> int:
        return int(self.feature.shape[0])

    @property
    def n_trees(self) -> int:
        return int(self.roots.shape[0])

    @staticmethod
    def from_document(header: dict, trees: list) -> TreeEnsemble:
        """Build from a parsed document: its header and its trees of parallel arrays."""
        sizes = [len(t["left_children"] or []) for t in trees]
        roots = np.cumsum([0] + sizes[:-1]).astype(np.int64)
        total = int(sum(sizes))
        feature = np.full(total, -1, dtype=np.int64)
        threshold = np.zeros(total, dtype=np.float32)
        left = np.full(total, -1, dtype=np.int64)
        right = np.full(total, -1, dtype=np.int64)
        default_left = np.zeros(total, dtype=bool)
        leaf_value = np.zeros(total, dtype=np.float64)
        for t, root in zip(trees, roots):
            if any(v for v in (t["split_type"] or []) if v):
                raise ValueError("categorical splits are not supported")
            lc = np.asarray(t["left_children"], dtype=np.int64)
            rc = np.asarray(t["right_children"], dtype=np.int64)
            cond = np.asarray(t["split_conditions"], dtype=np.float64)
            split = lc != -1
            sl = slice(int(root), int(root) + len(lc))
            feature[sl] = np.where(split, np.asarray(t["split_indices"], dtype=np.int64), -1)
            threshold[sl] = np.where(split, cond, 0.0).astype(np.float32)
            left[sl] = np.where(split, lc + root, -1)
            right[sl] = np.where(split, rc + root, -1)
            default_left[sl] = split & (np.asarray(t["default_left"], dtype=np.int64) == 1)
            leaf_value[sl] = np.where(split, 0.0, cond)
        return TreeEnsemble(
            model_name=header["model_name"],
            version=int(header["version"]),
            objective=header["objective"],
            base_margin=float(header["base_margin"]),
            feature_names=tuple(header["feature_names"]),
            roots=roots,
            feature=feature,
            threshold=threshold,
            left=left,
            right=right,
            default_left=default_left,
            leaf_value=leaf_value,
            depth=_max_depth(roots, left, right),
        )

    # -- vectorized backend -----------------------------------------------------

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """Global leaf index reached in every tree: an ``(n_rows, n_trees)`` array."""
        find = self._walked_leaves if self._masks is None else self._unmasked_leaves
        found = np.empty((x.shape[0], self.n_trees), dtype=np.int64)
        for start in range(0, x.shape[0], BLOCK_ROWS):
            found[start : start + BLOCK_ROWS] = find(x[start : start + BLOCK_ROWS])
        return found

    def _walked_leaves(self, x: np.ndarray) -> np.ndarray:
        node = np.broadcast_to(self.roots, (x.shape[0], self.n_trees)).copy()
        rows = np.arange(x.shape[0])[:, None]
        for _ in range(self.depth):
            feat = self.feature[node]
            split = feat >= 0
            if not split.any():
                break
            value = x[rows, np.where(split, feat, 0)]
            missing = np.isnan(value)
            go_left = np.where(missing, self.default_left[node], value < self.threshold[node])
            child = np.where(go_left, self.left[node], self.right[node])
            node = np.where(split, child, node)
        return node

    def _unmasked_leaves(self, x: np.ndarray) -> np.ndarray:
        by_feature, leaf_at = self._masks
        possible = np.full((x.shape[0], self.n_trees), ~np.uint64(0))
        for feature, thresholds, masks in by_feature:
            value = x[:, feature]
            at = np.where(np.isnan(value), len(thresholds) + 1, np.searchsorted(thresholds, value, side="right"))
            possible &= masks.take(at, axis=0)
        first = np.bitwise_count((possible & -possible) - np.uint64(1))
        return leaf_at[np.arange(self.n_trees), first]

    @cached_property
    def _masks(self) -> tuple[list[tuple[int, np.ndarray, np.ndarray]], np.ndarray] | None:
        """Per feature its thresholds and the leaves that a value leaves possible; and every tree's leaves.

        A feature's masks have a row for each number of thresholds that are not above the value, and a last
        one for a missing value.  None if a tree has too many leaves or the model too many nodes.
        """
        if self.n_nodes > MASKED_NODES or np.isnan(self.threshold).any():
            return None
        leaf_at = np.zeros((self.n_trees, MASK_BITS), dtype=np.int64)
        splits: dict[int, list[tuple[int, int, int, int]]] = {}
        for tree, root in enumerate(self.roots):
            order, first, stack = [], {}, [(int(root), False)]
            while stack:  # leaves from left to right; a split's right side starts where its left side ended
                node, left_done = stack.pop()
                if self.left[node] < 0:
                    order.append(node)
                elif left_done:
                    splits.setdefault(int(self.feature[node]), []).append((node, tree, first[node], len(order)))
                    stack.append((int(self.right[node]), False))
                else:
                    first[node] = len(order)
                    stack += [(node, True), (int(self.left[node]), False)]
            if len(order) > MASK_BITS:
                return None
            leaf_at[tree, : len(order)] = order
        by_feature = []
        for feature, nodes in splits.items():
            thresholds = np.unique(self.threshold[[n for n, *_ in nodes]])
            masks = np.full((len(thresholds) + 2, self.n_trees), ~np.uint64(0))
            for node, tree, start, end in nodes:
                not_left = ~np.uint64((1 << end) - (1 << start))
                masks[np.searchsorted(thresholds, self.threshold[node]) + 1 : -1, tree] &= not_left
                if not self.default_left[node]:
                    masks[-1, tree] &= not_left
            by_feature.append((feature, thresholds, masks))
        return by_feature, leaf_at

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Margins of the rows of a float32 feature matrix (NaN for missing)."""
        if x.shape[0] == 0:
            return np.zeros(0, dtype=np.float64)
        blocks = range(0, x.shape[0], BLOCK_ROWS)
        return self.base_margin + np.concatenate([self.leaf_value[self.leaves(x[b : b + BLOCK_ROWS])].sum(axis=1) for b in blocks])

    def margin_udf(self):
        """A scalar ``pandas_udf`` from a struct of features to the margin."""
        ensemble = self

        @F.pandas_udf("double")
        def ensemble_margin(features: pd.DataFrame) -> pd.Series:
            x = features.to_numpy(dtype=np.float32, na_value=np.nan)
            return pd.Series(ensemble.margins(x))

        return ensemble_margin

    # -- expression backend ------------------------------------------------------

    def tree_expression(self, tree: int, features: list[Column]) -> Column:
        """One tree as nested ``CASE WHEN`` over the feature columns."""

        def walk(g: int) -> Column:
            f = int(self.feature[g])
            if f < 0:
                return F.lit(float(self.leaf_value[g]))
            x = features[f].cast("float")
            thr = F.lit(float(self.threshold[g])).cast("float")
            # Each subtree appears once: the default direction is folded into the test.
            # A null comparison falls to ``otherwise`` and ``NaN < t`` is false, so a
            # missing value goes right unless the node sends it left.
            go_left = x < thr
            if self.default_left[g]:
                go_left = x.isNull() | F.isnan(x) | go_left
            return F.when(go_left, walk(int(self.left[g]))).otherwise(walk(int(self.right[g])))

        return walk(int(self.roots[tree]))

    def margin_expression(self, features: list[Column]) -> Column:
        """The margin as a sum of per-tree ``CASE`` expressions."""
        total = F.lit(self.base_margin)
        for t in range(self.n_trees):
            total = total + self.tree_expression(t, features)
        return total

    # -- common ------------------------------------------------------------------

    def margin(self, features: list[Column], backend: str = "vectorized") -> Column:
        """Margin column for feature columns given in model order."""
        if len(features) != len(self.feature_names):
            raise ValueError(f"{self.model_name} expects {len(self.feature_names)} features, got {len(features)}")
        if backend == "expression":
            return self.margin_expression(features)
        if backend == "vectorized":
            named = [c.alias(f"f{i}") for i, c in enumerate(features)]
            return self.margin_udf()(F.struct(*named))
        raise ValueError(f"unknown scoring backend {backend!r}")


def _max_depth(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> int:
    depth, frontier = 0, list(int(r) for r in roots)
    while frontier:
        nxt = []
        for g in frontier:
            if left[g] >= 0:
                nxt.append(int(left[g]))
                nxt.append(int(right[g]))
        if nxt:
            depth += 1
        frontier = nxt
    return depth


def margins_together(ensembles: list[TreeEnsemble], features: dict[str, Column]) -> Column:
    """An array of each ensemble's margin; features that they share go to Python once."""
    names = list(features)
    places = [np.array([names.index(n) for n in e.feature_names], np.int64) for e in ensembles]

    @F.pandas_udf("array<double>")
    def ensemble_margins(values: pd.DataFrame) -> pd.Series:
        x = values.to_numpy(dtype=np.float32, na_value=np.nan)
        return pd.Series(list(np.stack([e.margins(x[:, at]) for e, at in zip(ensembles, places)], axis=1)))

    return ensemble_margins(F.struct(*[c.alias(f"f{i}") for i, c in enumerate(features.values())]))


def sigmoid(margin: Column) -> Column:
    """Logistic link: ``1 / (1 + exp(-margin))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def collect_parsed_ensembles(parsed: DataFrame) -> dict[tuple[str, int], TreeEnsemble]:
    """Bring parsed model documents (header columns plus ``trees``) to the driver, after a size check.

    A document with more than ``MAX_NODES`` nodes fails the job where it is parsed, before its trees are
    sent anywhere.
    """
    nodes = F.aggregate(F.col("trees"), F.lit(0), lambda acc, t: acc + F.size(t["left_children"]))
    refused = F.raise_error(F.format_string(f"%s has more than {MAX_NODES} nodes; refusing to ship it to every task", "model_name"))
    trees = F.when(nodes > MAX_NODES, refused).otherwise(F.col("trees"))
    rows = parsed.select("model_name", "version", "objective", "base_margin", "feature_names", trees.alias("trees")).collect()
    out = {}
    for r in rows:
        out[(r["model_name"], int(r["version"]))] = TreeEnsemble.from_document(r.asDict(), r["trees"] or [])
    return out
