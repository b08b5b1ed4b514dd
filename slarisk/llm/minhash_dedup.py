"""Group near-duplicate texts: MinHash bands find candidates, odd sketches sift them, full sets decide.

A text stands for the set of its word shingles.  Texts with equal sets are one class from
the start and only the class's first text goes on.  MinHash samples serve in two ways.  The
least values under many hash functions are, in bands of ROWS, the keys under which similar texts
meet.  The SAMPLES least values under one function each flip a bit of an odd sketch.  The XOR of
two sketches has at most one bit for each sample that only one text has, so more bits than the
threshold can explain rule a pair out.  The pairs that are left are compared by their full
shingle sets.

Texts that meet under a key aren't all paired with each other: each is paired with the one
there that meets most others anywhere, which in a group of changed copies is the original.
Groups that this leaves apart, though they share a key, are then compared text by text, in tiles
of bounded size that many tasks share.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slarisk.llm.arrays import BETWEEN_SPACES, Spans, mix, signed, slices, words
from slarisk.llm.graph import components
from slarisk.llm.storage import saved

ROWS = 8
#: The chance that a pair just at the threshold shares no band.
MISS = 1e-5
SAMPLES = 512
SKETCH_LONGS = 12
#: About how many texts under one key a task compares with as many others.
TILE = 1024


def band_count(threshold: float) -> int:
    """Bands needed to miss a pair at the threshold with a chance of MISS."""
    return math.ceil(math.log(MISS) / math.log(1 - min(threshold, 0.999) ** ROWS))


def odd_bits_limit(threshold: float, x: Column, y: Column) -> Column:
    """Bits in which the sketches of texts with ``x`` and ``y`` shingles can differ at the threshold.

    This is certain if the samples are the whole sets, else it allows for five deviations.
    """
    apart = 2 * SAMPLES * (1 - threshold)
    sampled = F.lit(math.ceil(apart + 5 * math.sqrt(2 * apart)))
    return F.when(F.greatest(x, y) <= SAMPLES, (x + y) * (1 - threshold) / (1 + threshold) + 1e-6).otherwise(sampled)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles of ``size`` words.

    A text of fewer words has one shingle, all its words; a text without words has none.
    """
    for part in slices(texts):
        found = words(part, BETWEEN_SPACES)
        runs = Spans(found.hashes)
        shingles = runs.windows(size)
        for a, b in zip(found.first[:-1], found.first[1:]):
            if b - a >= size:
                yield np.unique(shingles[a : b - size + 1])
            else:
                yield runs.hashes(np.array([a]), np.array([b])) if b > a else np.zeros(0, np.uint64)


def _sketcher(size: int, bands: int):
    samples = bands * ROWS
    random = np.random.default_rng(2024)
    factors = random.integers(0, 1 << 32, samples, np.uint32)[:, None] | np.uint32(1)
    offsets = random.integers(0, 1 << 32, samples, np.uint32)[:, None]
    salts = mix(np.arange(1, bands + 1, dtype=np.uint64))

    def describe(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Band keys and odd sketch."""
        low = np.full(samples, 0xFFFFFFFF, np.uint32)
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for start in range(0, len(short), 512):
            np.minimum(low, (short[start : start + 512] * factors + offsets).min(axis=1), out=low)
        keys = mix(Spans(low).sums[ROWS::ROWS] - Spans(low).sums[:-1:ROWS]) ^ salts
        bits = mix(shingles[:SAMPLES]) % np.uint64(64 * SKETCH_LONGS)
        odd = np.bincount(bits.astype(np.int64), minlength=64 * SKETCH_LONGS) & 1
        return keys, np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                sets = list(shingle_sets(part.column(1), size))
                counts = np.array([len(s) for s in sets], np.int64)
                totals = np.array([[s.sum(), mix(s).sum()] if len(s) else [0, 0] for s in sets], np.uint64).reshape(-1, 2)
                found = [describe(s) if len(s) else (np.zeros(0, np.uint64),) * 2 for s in sets]
                lists = [_lists([f[i] for f in found]) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts), *(pa.array(signed(np.ascontiguousarray(totals[:, i]))) for i in (0, 1)), *lists],
                    names=["id", "n_shingles", "set_1", "set_2", "bands", "odd"],
                )

    return sketch


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    places = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(places), pa.array(signed(np.concatenate([*values, np.zeros(0, np.uint64)]))))


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, threshold: float) -> DataFrame:
    """Those pairs (a, b) whose full shingle sets have a Jaccard similarity of ``threshold`` or more."""
    percent = round(threshold * 100)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                near = [
                    100 * (both := len(np.intersect1d(x, y, assume_unique=True))) >= percent * (len(x) + len(y) - both)
                    for x, y in zip(shingle_sets(part.column(2), size), shingle_sets(part.column(3), size))
                ]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1)], names=["a", "b"]).filter(pa.array(near))

    with_a = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_a.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _may_link(threshold: float, x: str, y: str) -> Column:
    """Whether two odd sketches (columns of n and bits) leave it open that their texts link."""
    x, y = F.col(x), F.col(y)
    bits = reduce(lambda a, b: a + b, [F.bit_count(F.get(x["bits"], F.lit(i)).bitwiseXOR(F.get(y["bits"], F.lit(i)))) for i in range(SKETCH_LONGS)])
    return bits <= odd_bits_limit(threshold, x["n"], y["n"])


def _across(apart: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) that may link, of texts that share a band but belong to different parts.

    The texts of a band are dealt into blocks.  Each two blocks, and each block with itself, are a
    tile with a join key of its own.
    """
    blocks = apart.groupBy("band").agg(F.ceil(F.count("*") / TILE).cast("int").alias("blocks"))
    dealt = apart.join(blocks, "band").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    own = F.col("block").alias("own")
    first = dealt.select("band", own, "id", "part", "odd", F.explode(F.sequence("block", F.col("blocks") - 1)).alias("other"))
    second = dealt.select("band", F.explode(F.sequence(F.lit(0), "block")).alias("own"), "id", "part", "odd", F.col("block").alias("other"))
    part_p, part_q = F.col("p.part"), F.col("q.part")
    once = (part_p < part_q) | ((part_p > part_q) & (F.col("p.own") < F.col("p.other")))
    same_tile = reduce(lambda a, b: a & b, [F.col(f"p.{c}") == F.col(f"q.{c}") for c in ("band", "own", "other")])
    met = first.alias("p").join(second.alias("q"), same_tile & once & _may_link(threshold, "p.odd", "q.odd"))
    return met.select(F.least("p.id", "q.id").alias("a"), F.greatest("p.id", "q.id").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row: its id, ``n_shingles``, ``component_id`` (the least id linked to it, over any steps) and ``kept``.

    Texts are linked if the Jaccard similarity of their shingle sets is ``threshold`` (in whole
    percent) or more.  Null and empty texts have no shingles and no links.  Rows with equal ids
    are one document whose texts all count.  A row with a null id is linked with nothing and
    kept, its component is null.  Ids must be whole numbers.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    bands = band_count(threshold)
    schema = "id long, n_shingles long, set_1 long, set_2 long, bands array<long>, odd array<long>"
    sketches = saved(docs.mapInArrow(_sketcher(shingle_words, bands), schema), "sketches")
    held = sketches.where("n_shingles > 0 and id is not null")
    classes = saved(
        held.groupBy("set_1", "set_2", "n_shingles").agg(F.min("id").alias("first"), F.min_by(F.struct("bands", F.struct(F.col("n_shingles").alias("n"), F.col("odd").alias("bits")).alias("odd")), "id").alias("s")),
        "classes",
    )
    firsts = classes.select(F.col("first").alias("id"), F.col("s.bands").alias("bands"), F.col("s.odd").alias("odd"))

    met = firsts.select("id", F.explode("bands").alias("band"))
    keys = met.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    met = saved(met.join(saved(keys, "bands"), "band"), "met")  # those that meet others
    degrees = met.groupBy("id").agg(F.sum("n").alias("degree"))
    texts = saved(docs.join(degrees, "id", "left_semi"), "near-texts")
    odd = saved(firsts.join(degrees, "id").select("id", "odd", "degree"), "near-sketches")
    told = met.join(odd, "id")
    centres = told.groupBy("band").agg(F.max(F.struct("degree", -F.col("id"), "id", "odd")).alias("c")).select("band", F.col("c.id").alias("a"), F.col("c.odd").alias("odd_a"))
    ordered = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    pairs = told.join(saved(centres, "centres"), "band").where((F.col("id") != F.col("a")) & _may_link(threshold, "odd", "odd_a"))
    pairs = saved(pairs.select(*ordered("id", "a")).distinct(), "pairs")
    links = saved(_confirmed(pairs, texts, shingle_words, threshold), "near-links")

    same = held.join(classes.select("set_1", "set_2", "n_shingles", "first"), ["set_1", "set_2", "n_shingles"])
    copies = same.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    groups = components(links)
    apart = met.join(groups.withColumnRenamed("node", "id"), "id", "left").select("band", "id", F.coalesce("component", "id").alias("part"))
    split = apart.groupBy("band").agg(F.min("part").alias("x"), F.max("part").alias("y")).where("x < y").select("band")
    apart = saved(apart.join(saved(split, "split-bands"), "band").join(odd, "id").select("band", "id", "part", "odd"), "apart")
    across = saved(_across(apart, threshold).join(pairs, ["a", "b"], "left_anti"), "pairs")
    more = _confirmed(across, texts, shingle_words, threshold)

    groups = components(links.union(more).union(copies)).withColumnRenamed("node", "id")
    result = sketches.select("id", "n_shingles").join(groups, "id", "left")
    component = F.coalesce("component", "id")
    kept = F.coalesce(component == F.col("id"), F.lit(True))
    return result.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), kept.alias("kept"))
