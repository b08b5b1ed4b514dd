"""Find near-duplicate vectors through a pivot-permutation index.

A vector is described by its nearest reference points (pivots): close vectors share most of
them.  Inverted lists give the candidates: every two pivots that a vector has name a list, so
two vectors meet if they share two pivots at least.  Candidates are verified in double
precision.  A pair that shares more than two pivots meets in several lists and counts in the
first of them.

The number of pivots grows with the root of the number of vectors, which keeps the lists
equally long.  Among more pivots two close vectors share fewer of their nearest ones, so the
number of these grows too: it is found by trial on pairs right at the threshold.  A list that is long all the same, since it holds a large group of copies, is
compared in tiles by many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slarisk.llm.graph import components
from slarisk.llm.storage import saved

#: Vectors that pivots are drawn from at most.
SAMPLE = 20_000
#: Share of the pairs right at the threshold that must meet, and the pairs tried for it.
RECALL = 0.99
TRIALS = 4000
TILE = 1024


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the sample's unit vectors, no two of them close: a group of copies gives one.

    What is missing, if the sample holds too few such vectors, is filled with random directions.
    """
    chosen = np.zeros((0, sample.shape[1]))
    for row in sample:
        if len(chosen) == count:
            break
        if not len(chosen) or (chosen @ row).max() < 0.6:
            chosen = np.vstack([chosen, row])
    more = np.random.default_rng(11).normal(size=(count - len(chosen), sample.shape[1]))
    return np.vstack([chosen, more / np.linalg.norm(more, axis=1, keepdims=True)])


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Unit vectors in double precision."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def nearest_needed(pivots: np.ndarray, sample: np.ndarray, threshold: float) -> int:
    """How many nearest pivots two vectors must have for RECALL of the pairs at ``threshold`` to share two.

    The pairs are made up: a vector of the sample, and the same turned towards another one until
    their cosine is the threshold.
    """
    if not len(sample):
        return 2
    random = np.random.default_rng(12)
    needed = []
    for _ in range(0, TRIALS, 250):
        one, other = sample[random.integers(len(sample), size=(2, 250))]
        aside = other + random.normal(size=one.shape) * 0.01  # also leads away from a copy
        aside -= (aside * one).sum(axis=1, keepdims=True) * one
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
        turned = threshold * one + math.sqrt(max(0.0, 1 - threshold**2)) * aside
        near, far = one @ pivots.T, turned @ pivots.T
        itself = near > 1 - 1e-9  # few vectors are pivots, but many of the sample
        near[itself] = far[itself] = -2
        ranks = [np.argsort(np.argsort(-x, axis=1), axis=1) for x in (near, far)]
        needed.append(np.partition(np.maximum(*ranks), 1, axis=1)[:, 1] + 1)
    return int(np.quantile(np.concatenate(needed), RECALL, method="higher"))


def _indexer(shared, nearest: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                near = np.sort(np.argpartition(-(_matrix(part.column(2)) @ pivots.T), nearest - 1, axis=1)[:, :nearest], axis=1).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(near) + 1, dtype=np.int32) * nearest), pa.array(near.ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=["id", "copies", "vector", "pivots"])

    return index


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.RecordBatch]:
    """The rows of each group in turn, from rows sorted by their first ``keys`` columns."""
    held = None
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        if not batch.num_rows:
            continue
        by = np.stack([batch.column(i).to_numpy() for i in range(keys)])
        cuts = [0, *(np.flatnonzero((by[:, 1:] != by[:, :-1]).any(axis=0)) + 1).tolist()]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
        held = batch.slice(cuts[-1])
    if held is not None:
        yield held


def _comparer(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """columns: first pivot, second pivot, tile's row, tile's column, own part, id, copies, vector, pivots"""
        for rows in _groups(batches, 4):
            first, second, tile_row, tile_column = (rows.column(i)[0].as_py() for i in range(4))
            if rows.num_rows < 2:
                continue
            unit = _matrix(rows.column(7))
            part, ids, copies = (rows.column(i).to_numpy() for i in (4, 5, 6))
            a, b = np.nonzero(np.triu(unit @ unit.T >= threshold, 1))
            if tile_row != tile_column:
                across = part[a] != part[b]
                a, b = a[across], b[across]
            if not len(a):
                continue
            label = ids.copy()
            while True:  # the least id that links lead to
                before = label.copy()
                np.minimum.at(label, a, label[b])
                np.minimum.at(label, b, label[a])
                if (label == before).all():
                    break
            pivots = rows.column(8).flatten().to_numpy().reshape(len(ids), -1)
            links = np.zeros(len(ids), np.int64)
            for start in range(0, len(a), 50_000):
                x, y = a[start : start + 50_000], b[start : start + 50_000]
                both = (pivots[x][:, :, None] == pivots[y][:, None, :]).any(axis=2)
                least = np.argmax(both, axis=1)
                both[np.arange(len(x)), least] = False
                here = (pivots[x, least] == first) & (pivots[x, np.argmax(both, axis=1)] == second)
                np.add.at(links, x[here], copies[y[here]])
                np.add.at(links, y[here], copies[x[here]])
            linked = pa.array((links > 0) | (label != ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(label)], names=["id", "n_links", "root"]).filter(linked)

    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Per row: its id, ``n_links``, ``component_id`` (the least id that links lead to) and ``kept``.

    Vectors link if their cosine is ``threshold`` or more; ``n_links`` counts the others linked
    directly, copies included.  A vector that is null, empty, all zeros, or holds a null or a
    component that isn't finite links with nothing.  A shorter vector counts as ending in zeros.
    Repeated rows count as further copies.  A row without an id is kept and links with nothing.
    Ids must be whole numbers.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where("id is not null and vector is not null").where(~bad & F.exists("vector", lambda x: x != 0))
    width = usable.agg(F.max(F.size("vector"))).first()[0] or 1
    zeros = F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))
    usable = usable.withColumn("vector", F.concat("vector", zeros)).withColumns({"k1": F.xxhash64("vector"), "k2": F.hash("vector")})
    classes = usable.groupBy("k1", "k2").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    classes = saved(classes, "vectors")
    total = classes.count()

    sample = classes.orderBy(F.xxhash64("k1", "id")).limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    known = _matrix(sample) if len(sample) else np.zeros((0, width))
    chosen = choose_pivots(known, max(32, math.ceil(math.sqrt(total))))
    nearest = nearest_needed(chosen, known, threshold)
    pivots = vectors.sparkSession.sparkContext.broadcast(chosen)
    schema = "id long, copies long, vector array<double>, pivots array<int>"
    indexed = saved(classes.select("id", "copies", "vector").mapInArrow(_indexer(pivots, nearest), schema), "pivot-index")

    two = F.flatten(F.transform("pivots", lambda p: F.transform(F.filter("pivots", lambda q: q > p), lambda q: F.struct(p.alias("p"), q.alias("q")))))
    lists = indexed.select("id", F.explode(two).alias("l")).select("id", "l.p", "l.q")
    long = lists.groupBy("p", "q").agg(F.count("*").alias("n")).where("n > 1").withColumn("parts", F.ceil(F.col("n") / TILE).cast("int"))
    met = lists.join(saved(long, "pivot-lists"), ["p", "q"]).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    tiles = met.select("id", "p", "q", "part", F.explode(F.expr("sequence(0, parts - 1)")).alias("other"))
    tiles = tiles.select("p", "q", F.least("part", "other").alias("tile_row"), F.greatest("part", "other").alias("tile_column"), "part", "id")
    key = ["p", "q", "tile_row", "tile_column"]
    dealt = tiles.join(indexed, "id").select(*key, "part", "id", "copies", "vector", "pivots").repartition(*key).sortWithinPartitions(*key)
    found = saved(dealt.mapInArrow(_comparer(threshold), "id long, n_links long, root long"), "vector-links")

    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    direct = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    result = classes.select("k1", "k2", "id", "copies").join(direct, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    result = result.select("k1", "k2", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    linked = usable.select("id", "k1", "k2").join(result, ["k1", "k2"]).select("id", "n_links", "component_id")
    alone = rows.where(F.col("id").isNull() | F.col("vector").isNull() | F.coalesce(bad, F.lit(True)) | ~F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False)))
    every = linked.union(alone.select("id", F.lit(0).cast("long"), "id"))
    kept = F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))
    return every.select(F.col("id").alias(id_column), "n_links", "component_id", kept.alias("kept"))
