"""Rank texts by quality with a Bradley-Terry model.

Every text has a score w.x, linear in features of its text alone.  The model learns from
preference pairs, a text labelled good against one labelled bad: the log odds that the good
one wins are the difference of their scores, so the loss is the logistic loss on feature
differences.  A quantile of the scores of all labelled texts then parts texts to keep from
texts to drop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slarisk.llm.arrays import BETWEEN_SPACES, slices, words

#: Labelled texts that the model is fitted on at most, and the pairs drawn from them.
FIT_ROWS = 20_000
FIT_PAIRS = 60_000
KEEP_SCORE = 0.7

#: Parts that a range of scores is counted in, to find the one at a given place.
PARTS = 10_000

#: Kinds of bytes whose shares are features.
BYTE_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:?'\"()-",
    "shout": b"!",
    "bar": b"|",
    "markup": b"<>{}[]=/\\_~^`",
    "symbol": b"#$%&*+@",
    "line": b"\n",
    "control": bytes(b for b in range(32) if b not in (9, 10, 13)),
}
_KIND_OF = np.full(256, len(BYTE_KINDS), np.uint8)
for _i, _kind in enumerate(BYTE_KINDS.values()):
    _KIND_OF[list(_kind)] = _i


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of features for each whole text: shares of kinds of bytes, of repeated words and the like."""
    rows = []
    for part in slices(texts):
        kinds = _KIND_OF[part.data]
        found = words(part, BETWEEN_SPACES)
        repeated = np.concatenate([[0], np.cumsum(found.hashes[1:] == found.hashes[:-1])]) if len(found.hashes) else np.zeros(1)
        for i in range(len(part)):
            a, b = part.offsets[i : i + 2]
            c, d = found.first[i : i + 2]
            size, n = max(b - a, 1), max(d - c, 1)
            shares = np.bincount(kinds[a:b], minlength=len(BYTE_KINDS) + 1)[: len(BYTE_KINDS)] / size
            own = np.unique(found.hashes[c:d])
            lengths = found.ends[c:d] - found.starts[c:d]
            repeats = (repeated[d - 1] - repeated[c]) / n if d > c else 0.0
            rest = [repeats, len(own) / n**0.9, lengths.sum() / n / 10, lengths.std() / 10 if d > c else 0.0, np.log1p(n) / 10]
            rows.append(np.concatenate([np.sqrt(shares), shares > 0, [np.sqrt(repeats)], rest]))
    return np.array(rows, np.float32).reshape(len(texts), 2 * len(BYTE_KINDS) + 6)


def unit_scores(ranking: np.ndarray, threshold: float, scale: float) -> np.ndarray:
    """Between 0 and 1; KEEP_SCORE or more exactly where the ranking score reaches the threshold."""
    above = ranking - threshold
    with np.errstate(over="ignore"):
        score = 1 / (1 + np.exp(-above / scale) * (1 / KEEP_SCORE - 1))
    return np.where(above >= 0, np.maximum(score, KEEP_SCORE), np.minimum(score, np.nextafter(KEEP_SCORE, 0)))


def fit_ranking(features: np.ndarray, good: np.ndarray, pairs: int = FIT_PAIRS, seed: int = 7) -> np.ndarray:
    """Weights learnt from ``pairs`` random pairs of a good and a bad text.

    Without texts of both kinds there is nothing to prefer: all weights are then 0.
    """
    features = features.astype(np.float64)
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    weights = np.zeros(features.shape[1])
    if not len(better) or not len(worse):
        return weights
    random = np.random.default_rng(seed)
    gaps = features[random.choice(better, pairs)] - features[random.choice(worse, pairs)]
    for _ in range(25):  # Newton steps on the logistic loss with a small ridge
        lost = 1 / (1 + np.exp(np.clip(gaps @ weights, -30, 30)))
        slope = gaps.T @ lost / pairs - 1e-4 * weights
        curve = (gaps * (lost * (1 - lost))[:, None]).T @ gaps / pairs + 1e-4 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step / max(1.0, np.abs(step).max() / 10)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def value_at(values: DataFrame, column: str, place: int) -> float:
    """The value at ``place``, from 0, among all values in ascending order.

    Counts the values by equal parts of their range, then goes on within the part that holds the place.
    """
    low, high = values.agg(F.min(column), F.max(column)).first()
    while low < high:
        part = F.floor((F.col(column) - low) / (high - low) * PARTS)
        counts = values.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(counts.collect()):
            if place < row.n:
                break
            place -= row.n
        low, high = row.low, row.high
        values = values.where(F.col(column).between(low, high))
    return low


def score_quality(
    docs: DataFrame, labels: DataFrame, learn_from, fit_rows: int = FIT_ROWS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row of ``docs``: its id, ``score`` (0 to 1, higher is better) and ``predicted`` (1: keep).

    ``labels`` has the id and ``quality`` (1 good, 0 bad); rows for which the condition
    ``learn_from`` doesn't hold, or with a null, teach nothing.  The model is fitted on a sample of
    about ``fit_rows`` of the others, drawn by a hash of the id.  The score from which on a text is
    kept comes from all of the others: as many of them reach it as are labelled good.  Every text is
    scored, null and empty ones too; repeated rows each give a row; a null id stays null.
    """
    from slarisk.llm.storage import saved

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = text_features(batch.column(1))
            flat = pa.array(table.ravel(), pa.float32())
            places = pa.array(np.arange(len(table) + 1) * table.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(places, flat)], names=["id", "features"])

    id_type = docs.schema[id_column].dataType.simpleString()
    described = saved(docs.select(id_column, text_column).mapInArrow(describe, f"id {id_type}, features array<float>"), "quality-features")
    usable = labels.where(learn_from).where(F.col("quality").isNotNull() & F.col(id_column).isNotNull())
    usable = usable.select(F.col(id_column).alias("id"), (F.col("quality") == 1).alias("good"))
    share = min(1.0, fit_rows / max(1, usable.count()))
    sample = usable.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    known = described.join(sample, "id").select("features", "good").orderBy(F.xxhash64("features"), "good").toPandas()
    width = 2 * len(BYTE_KINDS) + 6
    weights = fit_ranking(np.array(known["features"].tolist(), np.float32).reshape(-1, width), known["good"].to_numpy(bool))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranking = batch.column(1).flatten().to_numpy().reshape(-1, width) @ weights
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ranking)], names=["id", "ranking"])

    ranked = saved(described.mapInArrow(rank, f"id {id_type}, ranking double"), "quality-ranking")
    threshold, scale = 0.0, 1.0
    if weights.any():
        labelled = saved(ranked.join(usable, "id").select("ranking", "good"), "labelled-ranking")
        n_bad, spread = labelled.agg(F.count_if(~F.col("good")), F.stddev_pop("ranking")).first()
        threshold, scale = value_at(labelled, "ranking", n_bad), max(spread / 2, 1e-9)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = unit_scores(batch.column(1).to_numpy(), threshold, scale)
            keep = pa.array((score >= KEEP_SCORE).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), keep], names=["id", "score", "predicted"])

    return ranked.mapInArrow(rate, f"id {id_type}, score double, predicted int").withColumnRenamed("id", id_column)
