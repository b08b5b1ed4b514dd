"""Search for the vectors with the largest inner product, along a graph of near neighbours.

The graph grows by NN-descent: neighbours of a neighbour are likely to be neighbours.  Each
vector starts with the nearest ones of a few random blocks.  In every round the vectors that
share a neighbour are compared with each other, and each keeps the nearest it has met, until
hardly any list changes.  A search then walks the graph greedily: it looks at the neighbours of
the best vectors found so far, until these have no better ones.

The largest inner product isn't a distance.  So each vector gets one more component, which
makes all of them equally long; near neighbours in that space are good steps towards larger
products, and for vectors of equal length nothing changes.  Equal vectors are one node.  Walks
compare vectors rounded to 16 bits for each component; results are scored on the vectors
themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slarisk.llm.storage import saved

#: Neighbours that a vector keeps, and how many new and old ones of it are compared in a round.
DEGREE = 24
COMPARED = 5
#: Size of the random blocks, and how many of them a vector is in.
BLOCK, BLOCKS_EACH = 16_384, 4
#: Rounds end when fewer neighbours than this share are new.
SETTLED = 0.02
#: Vectors that a search may start from, and how many of these it takes.
ENTRIES, STARTS = 1024, 4
#: Bytes of queries that walk together: each task holds these.
QUERY_BYTES = 64 << 20


@dataclass(frozen=True)
class NeighbourGraph:
    """An index of vectors: ``rows`` (id, node), ``nodes`` (node, vector and its key), ``codes`` (node, code) and ``links`` (node, near)."""

    rows: DataFrame
    nodes: DataFrame
    codes: DataFrame
    links: DataFrame
    width: int


def _usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """id, vector and a key (k1, k2) of the vector, for distinct rows that can be compared."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where("id is not null and vector is not null").where(~bad & F.exists("vector", lambda x: x != 0))
    last = F.array_max(F.transform("vector", lambda x, i: F.when(x != 0, i + 1)))  # zeros at the end change no product
    rows = rows.withColumn("vector", F.transform(F.slice("vector", F.lit(1), last), lambda x: x + F.lit(0.0)))
    return rows.withColumns({"k1": F.xxhash64("vector"), "k2": F.hash("vector")})


def _pack(vectors: pa.Array, unit: float, width: int) -> pa.Array:
    """Each vector as 16-bit steps, after the length of a step and the squared length."""
    sizes = vectors.value_lengths().to_numpy()
    points = np.zeros((len(vectors), width))
    points[np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy() / unit
    step = np.maximum(np.abs(points).max(axis=1, keepdims=True) / 32767, 1e-30)
    steps = np.rint(points / step).astype("<i2")
    head = np.hstack([step, (steps.astype(float) ** 2).sum(axis=1, keepdims=True) * step**2]).astype("<f4")
    return pa.array(map(bytes, np.hstack([head.view(np.uint8), steps.view(np.uint8)])), pa.binary())


def _unpack(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The vectors, rounded, and their squared lengths."""
    if isinstance(codes, pa.ChunkedArray):
        codes = codes.combine_chunks()
    if not len(codes):
        return np.zeros((0, 1), np.float32), np.zeros(0, np.float32)
    _, places, data = codes.buffers()
    first, size = np.frombuffer(places, np.int32)[codes.offset : codes.offset + 2].tolist()
    size -= first
    data = np.frombuffer(data, np.uint8)[first : first + size * len(codes)].reshape(len(codes), size)
    head = np.ascontiguousarray(data[:, :8]).view("<f4")
    return np.ascontiguousarray(data[:, 8:]).view("<i2") * head[:, :1], head[:, 1]


def _level(codes: pa.Array, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """The vectors with one more component, and their squared lengths.

    The component would make all as long as the longest vector; here it counts from the longest
    possible one, which changes no distance and keeps short vectors exact.
    """
    points, squares = _unpack(codes)
    squares = np.minimum(squares.astype(float), longest)
    more = -squares / np.maximum(np.sqrt(longest - squares) + np.sqrt(longest), 1e-30)
    points = np.column_stack([points, more.astype(np.float32)])
    return points, np.einsum("ij,ij->i", points, points)


def _block_neighbours(longest: float):
    def nearest(block: pa.Table) -> pa.Table:
        """node, code -> pairs of a node and one of its nearest in the block"""
        points, squares = _level(block["code"], longest)
        ids = block["node"].to_numpy()
        filled = -len(ids) % 64
        others = np.vstack([-2 * np.pad(points, ((0, filled), (0, 0))).T, np.pad(squares, (0, filled), constant_values=np.inf)])
        found = []
        for at in range(0, len(ids), 256):
            part = points[at : at + 256]
            gaps = np.column_stack([part, np.ones(len(part), np.float32)]) @ others
            gaps[np.arange(len(part)), np.arange(at, at + len(part))] = np.inf
            # DEGREE parts of the block have a vector that near, so the nearest DEGREE are among these.
            least = gaps.reshape(len(part), 64, -1).min(axis=1)
            bound = np.partition(least, DEGREE - 1, axis=1)[:, DEGREE - 1] if least.shape[1] >= DEGREE else np.full(len(part), np.finfo(np.float32).max)
            a, b = np.nonzero(gaps <= bound[:, None])
            found.append((ids[a + at], ids[b], gaps[a, b] + squares[a + at]))
        node, other, gap = (np.concatenate(x) for x in zip(*found))
        return pa.table({"node": node, "id": other, "gap": gap})

    return nearest


def _comparer(longest: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """groups of (id, fresh, worst, code) that share a neighbour -> pairs closer than what one of them has"""
        for batch in (b.slice(i, 512) for b in batches for i in range(0, b.num_rows, 512)):
            members = batch.column(0)
            sizes = members.value_lengths().to_numpy()
            flat = members.flatten()
            row = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)

            def spread(values: np.ndarray, fill) -> np.ndarray:
                table = np.full((len(sizes), sizes.max(initial=0), *values.shape[1:]), fill, values.dtype)
                table[row, place] = values
                return table

            ids, fresh, worst = (spread(flat.field(i).to_numpy(zero_copy_only=False), fill) for i, fill in enumerate((-1, False, -np.inf)))
            points, squares = (spread(x, 0) for x in _level(flat.field(3), longest))
            gaps = squares[:, :, None] + squares[:, None, :] - 2 * (points @ points.transpose(0, 2, 1))
            better = (gaps < worst[:, :, None]) & (fresh[:, :, None] | fresh[:, None, :]) & (ids[:, None, :] >= 0) & (ids[:, :, None] != ids[:, None, :])
            group, a, b = np.nonzero(better)
            yield pa.RecordBatch.from_arrays([pa.array(ids[group, a]), pa.array(ids[group, b]), pa.array(gaps[group, a, b])], names=["node", "id", "gap"])

    return compare


def _first(rows: DataFrame, keys: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group; Spark keeps no more than these from any task."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def _nearest(found: DataFrame) -> DataFrame:
    """The nearest ones of each node, from rows (node, id, gap, fresh) that may repeat a pair; it is fresh if all of these are."""
    pairs = found.groupBy("node", "id").agg(F.min("gap").alias("gap"), F.min("fresh").alias("fresh"))
    best = _first(pairs, ["node"], [F.col("gap"), F.col("id")], DEGREE)
    return best.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("gap", "id", "fresh"))).alias("near"))


def _descend(graph: DataFrame, codes: DataFrame, longest: float, turn: int) -> DataFrame:
    """One round: compare vectors that share a neighbour, and keep the nearest of each."""
    chosen = graph.select(
        "node",
        F.transform(F.slice(F.filter("near", lambda x: x["fresh"]), 1, COMPARED), lambda x: x["id"]).alias("new"),
        F.transform(F.slice(F.filter("near", lambda x: ~x["fresh"]), 1, COMPARED), lambda x: x["id"]).alias("old"),
    )
    given = F.array(F.struct(F.lit(True).alias("fresh"), F.col("new").alias("ids")), F.struct(F.lit(False).alias("fresh"), F.col("old").alias("ids")))
    ahead = chosen.select(F.col("node").alias("center"), F.explode(given).alias("g")).select("center", "g.fresh", F.explode("g.ids").alias("node"))
    # A vector may be the neighbour of very many: some of these meet in each round, others in the next.
    back = ahead.select(F.col("node").alias("center"), "fresh", F.col("center").alias("node"))
    back = _first(back, ["center", "fresh"], [F.xxhash64("center", "node", F.lit(turn))], COMPARED).drop("rank")

    # A list with room takes anyone.
    worst = F.when(F.size("near") < DEGREE, F.lit(float("inf"))).otherwise(F.array_max("near")["gap"]).cast("float")
    vectors = graph.select("node", worst.alias("worst")).join(codes, "node")
    members = ahead.union(back).join(vectors, "node")
    met = members.groupBy("center").agg(F.collect_list(F.struct("node", "fresh", "worst", "code")).alias("members"))
    found = met.where(F.exists("members", lambda x: x["fresh"])).select("members").mapInArrow(_comparer(longest), "node long, id long, gap float")

    known = graph.join(chosen.select("node", "new"), "node").select("node", "new", F.explode("near").alias("x"))
    known = known.select("node", "x.id", "x.gap", (F.col("x.fresh") & ~F.array_contains("new", F.col("x.id"))).alias("fresh"))
    return _nearest(known.union(found.select("node", "id", "gap", F.lit(True))))


def build_graph(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> NeighbourGraph:
    """Index all vectors.

    Vectors that are null, empty, all zeros, or hold a null or a component that isn't finite take no
    part, nor do rows without an id.  A shorter vector counts as ending in zeros.  Ids must be whole numbers.
    """
    usable = _usable(vectors, id_column, vector_column)
    nodes = usable.groupBy("k1", "k2").agg(F.first("vector").alias("vector")).withColumn("node", F.monotonically_increasing_id())
    nodes = saved(nodes, "nodes")
    rows = usable.select("id", "k1", "k2").distinct().join(nodes.select("node", "k1", "k2"), ["k1", "k2"]).select("id", "node")
    total, width, unit = nodes.agg(F.count("*"), F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), _pack(batch.column(1), unit, width)], names=["node", "code"])

    codes = saved(nodes.select("node", "vector").mapInArrow(pack, "node long, code binary"), "vector-codes")
    longest = unit and nodes.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + (x / unit) ** 2))).first()[0]
    blocks = max(1, math.ceil(total / BLOCK))
    dealt = codes.withColumn("turn", F.explode(F.lit(list(range(min(blocks, BLOCKS_EACH)))))).withColumn("block", F.pmod(F.xxhash64("node", "turn"), F.lit(blocks)))
    met = dealt.groupBy("turn", "block").applyInArrow(_block_neighbours(longest), "node long, id long, gap float")
    graph = saved(_nearest(met.withColumn("fresh", F.lit(True))), "graph")
    turn, fresh = 0, F.sum(F.size(F.filter("near", lambda x: x["fresh"])))
    while (graph.agg(fresh).first()[0] or 0) > SETTLED * DEGREE * total:
        turn += 1
        graph = saved(_descend(graph, codes, longest, turn), "graph")

    ahead = graph.select("node", F.explode("near").alias("x")).select("node", "x.id", "x.gap")
    back = _first(ahead.select(F.col("id").alias("node"), F.col("node").alias("id"), "gap"), ["node"], [F.col("gap"), F.col("id")], DEGREE).drop("rank")
    links = ahead.union(back).groupBy("node").agg(F.collect_set("id").alias("near"))
    return NeighbourGraph(saved(rows, "vector-rows"), nodes, codes, saved(links, "links"), width or 1)


def _starter(entries: pa.Table, width: int):
    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """query, its node if any, vector -> query, code and the nodes that its walk starts from"""
        points, ids = _unpack(entries["code"])[0], entries["node"].to_numpy()
        for batch in batches:
            codes = _pack(batch.column(2), 1.0, width)
            products = _unpack(codes)[0] @ points.T
            count = min(STARTS, len(ids))
            best = np.argpartition(-products, count - 1, axis=1)[:, :count]
            nodes = [[*near, own] if own is not None else near for near, own in zip(ids[best].tolist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), codes, pa.array(nodes, pa.list_(pa.int64()))], names=["query", "code", "nodes"])

    return start


def _product_gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """query, node, code of either -> query, node and the negative inner product"""
    for batch in batches:
        gap = -np.einsum("ij,ij->i", _unpack(batch.column(2))[0], _unpack(batch.column(3))[0])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(gap)], names=["query", "node", "gap"])


def _walk(graph: NeighbourGraph, starts: DataFrame, breadth: int) -> DataFrame:
    """The best ``breadth`` nodes found for each query; the caller bounds the number of queries."""
    own = F.broadcast(starts.select("query", F.col("code").alias("own")))
    candidates = starts.select("query", F.explode("nodes").alias("node")).distinct()
    pool = None
    while pool is None or not pool.where("open").isEmpty():
        if pool is not None:
            ahead = pool.where("open").join(graph.links, "node").select("query", F.explode("near").alias("node"), F.lit(False).alias("known"))
            either = ahead.union(pool.select("query", "node", F.lit(True)))
            candidates = either.groupBy("query", "node").agg(F.max("known").alias("known")).where("not known").select("query", "node")
        pairs = candidates.join(graph.codes, "node").join(own, "query").select("query", "node", "own", "code")
        found = pairs.mapInArrow(_product_gaps, "query long, node long, gap float").withColumn("open", F.lit(True))
        if pool is not None:
            found = found.union(pool.withColumn("open", F.lit(False)))
        pool = saved(_first(found, ["query"], [F.col("gap"), F.col("node")], breadth).drop("rank"), "walks")
    return pool


def search(graph: NeighbourGraph, queries: DataFrame, k: int = 20, breadth: int | None = None, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank`` from 1, the vector's id and ``score``.

    The score is the inner product in double precision; equal ones go by ascending id.  Vectors
    with the query's own id are left out.  A walk keeps the best ``breadth`` vectors (six times ``k`` by default); more find
    more.  Queries need not be in the graph: a walk starts from the best of some entry points,
    and from the query's own vector if that is indexed.  Queries that can't be compared (see
    :func:`build_graph`) have no rows; repeated rows count once.
    """
    breadth = breadth or 6 * k
    asked = _usable(queries, id_column, vector_column).distinct()
    # Equal queries walk together.  Their length changes nothing.
    walks = asked.groupBy("k1", "k2").agg(F.first("vector").alias("vector")).join(graph.nodes.select("node", "k1", "k2"), ["k1", "k2"], "left")
    greatest = F.array_max(F.transform("vector", F.abs))
    scaled = F.transform(F.slice("vector", 1, graph.width), lambda x: x / greatest)
    walks = saved(walks.withColumns({"query": F.monotonically_increasing_id(), "scaled": scaled}), "walks")
    entries = graph.codes.orderBy(F.xxhash64("node"), "node").limit(ENTRIES).toArrow()
    starts = saved(walks.select("query", "node", "scaled").mapInArrow(_starter(entries, graph.width), "query long, code binary, nodes array<long>"), "walk-starts")

    blocks = math.ceil(starts.count() * (2 * graph.width + 8) / QUERY_BYTES)
    pools = [_walk(graph, starts.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == i), breadth) for i in range(max(1, blocks))]
    pool = reduce(DataFrame.union, pools)

    def product(total: Column, pair: Column) -> Column:
        return total + F.coalesce(pair["a"] * pair["b"], F.lit(0.0))

    zipped = F.zip_with("own", "vector", lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    scored = pool.select("query", "node").join(graph.nodes.select("node", "vector"), "node").join(walks.select("query", "k1", "k2", F.col("vector").alias("own")), "query")
    scored = scored.select("k1", "k2", "node", F.aggregate(zipped, F.lit(0.0), product).alias("score"))
    # Of equal vectors only the least ids can be among the results.
    ids = _first(graph.rows, ["node"], [F.col("id")], k + 1).drop("rank")
    best = _first(scored.join(ids, "node"), ["k1", "k2"], [F.desc("score"), F.col("id")], k + 1).select("k1", "k2", "id", "score")
    others = asked.select(F.col("id").alias("query_id"), "k1", "k2").join(best, ["k1", "k2"]).where("id <> query_id")
    ranked = _first(others, ["query_id"], [F.desc("score"), F.col("id")], k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_column), "score")
