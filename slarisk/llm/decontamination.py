"""Find benchmark items in texts by a prefix-filtered join of word shingles.

A passage to look for (a whole item, or each run of so many words of it) is a set of word
shingles.  If a share t of its m shingles must be in a text, then any text that has them
holds one of the passage's m - ceil(t * m) + 1 rarest, its prefix.  So only these are looked
up in the texts, with rarity counted over all texts: shingles that half the corpus holds
bring up no candidates unless a passage has nothing rarer.  The shingle's place in the
passage and the passage's length bound where the passage can lie; there it is verified
in full.

Benchmarks are looked up in blocks of bounded size, each against all texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slarisk.llm.arrays import ALPHANUMERIC, Slice, Spans, Words, look_up, signed, slices, words
from slarisk.llm.storage import saved

#: Passages sent to the executors at a time.
BLOCK_PASSAGES = 200_000
PASSAGES = "item string, hash long, n int, shingles array<long>"


def passages(items: DataFrame, window_words: int | None, shingle_words: int, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The distinct passages of each item: every ``window_words`` words in a row, or (None) the whole item.

    An item of fewer words is one passage; one without words has none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part in slices(batch.column(1)):
                found = words(part, ALPHANUMERIC)
                for i in range(len(part)):
                    own = found.hashes[found.first[i] : found.first[i + 1]]
                    n = min(len(own), window_words or len(own))
                    if n:
                        runs, k = Spans(own), min(shingle_words, n)
                        shingles, item = signed(runs.windows(k)), batch.column(0)[part.first_row + i].as_py()
                        whole = signed(runs.windows(n))
                        rows += [(item, whole[j], n, shingles[j : j + n - k + 1]) for j in range(len(whole))]
            columns = list(zip(*rows)) or [[]] * 4
            kinds = [pa.string(), pa.int64(), pa.int32(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["item", "hash", "n", "shingles"])

    rows = items.select(F.col(id_column).cast("string"), text_column).where(F.col(id_column).isNotNull())
    return rows.mapInArrow(cut, PASSAGES).dropDuplicates(["item", "hash", "n"])


@dataclass
class Lookup:
    """One block of passages, found by their prefix shingles (sorted; one row per passage and shingle)."""

    share: float
    keys: np.ndarray
    passage: np.ndarray
    place: np.ndarray
    key_size: np.ndarray
    hash: np.ndarray
    n: np.ndarray
    shingles: list[np.ndarray]
    items: list[list[str]]


def _counted(docs: DataFrame, wanted: dict[int, np.ndarray]) -> dict[int, int]:
    """How often each wanted shingle (by its size in words) occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros(len(keys), np.int64) for size, keys in wanted.items()}
        for batch in batches:
            for part in slices(batch.column(0)):
                runs = Spans(words(part, ALPHANUMERIC).hashes)
                for size, keys in wanted.items():
                    _, which = look_up(runs.windows(size), keys)
                    totals[size] += np.bincount(which, minlength=len(keys))
        for size, keys in wanted.items():
            seen = totals[size] > 0
            yield pa.RecordBatch.from_arrays([pa.array(signed(keys[seen])), pa.array(totals[size][seen])], names=["shingle", "n"])

    counts = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return {r.shingle: r.n for r in counts.collect()}  # no more rows than the block has shingles


def _lookup(docs: DataFrame, block: list, shingle_words: int, share: float) -> Lookup:
    by_passage: dict[tuple[int, int], tuple[np.ndarray, list[str]]] = {}
    for row in block:
        by_passage.setdefault((row.hash, row.n), (np.array(row.shingles, np.int64), []))[1].append(row.item)
    sizes = np.array([min(shingle_words, n) for _, n in by_passage], np.int64)
    shingles = [s for s, _ in by_passage.values()]
    wanted = {int(k): np.unique(np.concatenate([s for s, z in zip(shingles, sizes) if z == k])).view(np.uint64) for k in set(sizes)}
    seen = _counted(docs, {k: np.sort(v) for k, v in wanted.items()})
    rows = []
    for p, own in enumerate(shingles):
        places = {s: j for j, s in reversed(list(enumerate(own.tolist())))}
        rarest = sorted(places, key=lambda s: (seen.get(s, 0), s))
        prefix = rarest[: len(rarest) - math.ceil(share * len(rarest) - 1e-9) + 1]
        if seen.get(rarest[0], 0) or share < 1:
            rows += [(s % (1 << 64), p, places[s], sizes[p]) for s in prefix if seen.get(s, 0)]
    rows.sort()
    keys, passage, place, key_size = (np.array(c, np.int64 if i else np.uint64) for i, c in enumerate(zip(*rows) if rows else [[]] * 4))
    return Lookup(
        share, keys, passage, place, key_size,
        np.array([h for h, _ in by_passage], np.int64).view(np.uint64), np.array([n for _, n in by_passage], np.int64),
        [np.unique(s.view(np.uint64)) for s in shingles], [i for _, i in by_passage.values()],
    )


def _found(found: Words, look: Lookup) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences of passages among the words of a slice: first word, word after the last, passage."""
    runs, out = Spans(found.hashes), []
    for size in np.unique(look.key_size):
        rows = np.flatnonzero(look.key_size == size)
        keys, first, times = np.unique(look.keys[rows], return_index=True, return_counts=True)
        windows = runs.windows(int(size))
        at, which = look_up(windows, keys)
        of = np.repeat(np.arange(len(at)), times[which])
        row = rows[first[which][of] + np.arange(len(of)) - np.repeat(np.cumsum(times[which]) - times[which], times[which])]
        at, passage = at[of], look.passage[row]
        doc = np.searchsorted(found.first, at, "right") - 1
        if look.share >= 1:
            start = at - look.place[row]
            stop = start + look.n[passage]
            fits = (start >= found.first[doc]) & (stop <= found.first[doc + 1])
            start, stop, passage = start[fits], stop[fits], passage[fits]
            same = runs.hashes(start, stop) == look.hash[passage]
            out.append((start[same], stop[same], passage[same]))
        else:
            for d, p in np.unique(np.stack([doc, passage], 1), axis=0).tolist():
                begin, end = int(found.first[d]), int(found.first[d + 1])
                out.append(_dense(windows[begin : max(begin, end - size + 1)], begin, int(size), p, look))
    return tuple(np.concatenate(c).astype(np.int64) for c in zip(*out, (np.zeros(0, np.int64),) * 3))


def _dense(windows: np.ndarray, begin: int, size: int, passage: int, look: Lookup) -> tuple[list, list, list]:
    """Stretches no longer than the passage that hold the needed share of its distinct shingles."""
    own, room = look.shingles[passage], int(look.n[passage]) - size + 1
    at, which = look_up(windows, own)
    need = math.ceil(look.share * len(own) - 1e-9)
    starts, stops, left, held, kinds = [], [], 0, np.zeros(len(own), np.int64), 0
    for right in range(len(at)):
        kinds += held[which[right]] == 0
        held[which[right]] += 1
        while at[right] - at[left] >= room:
            held[which[left]] -= 1
            kinds -= held[which[left]] == 0
            left += 1
        if kinds >= need:
            starts.append(begin + at[left])
            stops.append(begin + at[right] + size)
    return starts, stops, [passage] * len(starts)


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    window_words: int | None = None,
    shingle_words: int = 5,
    containment: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_passages: int = BLOCK_PASSAGES,
) -> DataFrame:
    """Per row of ``docs``: its id, ``n_words``, ``n_hit`` (words inside found passages) and ``items``.

    ``items`` (item_id, text) are looked for whole or, with ``window_words``, in every run of so
    many of their words.  A passage is found where a stretch of text no longer than it holds
    the share ``containment`` of its distinct shingles; at 1, where its words follow each other
    exactly.  ``items`` lists the distinct ids found, as sorted strings.

    Null and empty texts have no words, null and empty items are never found, items without an id
    are left out.  Repeated rows each give a row, a null id stays null.  ``docs`` must give its
    rows in the same order each time, as a table does.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    wanted = saved(passages(items, window_words, shingle_words), "passages")
    id_type = docs.schema["id"].dataType.simpleString()
    blocks = max(1, math.ceil(wanted.count() / block_passages))
    found = []
    for b in range(blocks):
        block = wanted.where(F.pmod(F.xxhash64("hash"), F.lit(blocks)) == b).collect()
        look = docs.sparkSession.sparkContext.broadcast(_lookup(docs, block, shingle_words, containment))
        schema = f"row long, id {id_type}, n_words long, n_hit long, starts array<long>, stops array<long>, items array<string>"
        rows = docs.mapInArrow(_scanner(look), schema)
        found.append(rows if blocks == 1 else saved(rows, "found-passages"))  # a job each, so that rows have the same numbers
    if blocks == 1:
        rows = found[0]
    else:
        merged = found[0]
        for more in found[1:]:
            merged = merged.union(more)
        spans = F.flatten(F.collect_list(F.arrays_zip("starts", "stops")))
        merged = merged.groupBy("row").agg(
            F.first("id").alias("id"), F.first("n_words").alias("n_words"), F.array_sort(spans).alias("spans"),
            F.flatten(F.collect_list("items")).alias("items"),
        )
        covered = F.aggregate(
            "spans",
            F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
            lambda a, s: F.struct(
                (a["n"] + F.greatest(F.lit(0), s["stops"] - F.greatest(a["end"], s["starts"]))).alias("n"), F.greatest(a["end"], s["stops"]).alias("end")
            ),
            lambda a: a["n"],
        )
        rows = merged.withColumn("n_hit", covered)
    return rows.select(F.col("id").alias(id_column), "n_words", "n_hit", F.array_sort(F.array_distinct("items")).alias("items"))


def _scanner(shared):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look, row = shared.value, TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch.column(1)):
                yield _scanned(batch.column(0).slice(part.first_row, len(part)), part, look, row)
                row += len(part)

    return scan


def _scanned(ids: pa.Array, part: Slice, look: Lookup, row: int) -> pa.RecordBatch:
    found = words(part, ALPHANUMERIC)
    start, stop, passage = _found(found, look)
    depth = np.bincount(start, minlength=len(found.hashes) + 1) - np.bincount(stop, minlength=len(found.hashes) + 1)
    hit = np.concatenate([[0], np.cumsum(np.cumsum(depth[:-1]) > 0)])
    texts = np.searchsorted(found.first, start, "right") - 1
    order = np.argsort(texts, kind="stable")
    start, stop, passage, texts = start[order], stop[order], passage[order], texts[order]
    cuts = np.searchsorted(texts, np.arange(len(part) + 1))
    places = pa.array(cuts.astype(np.int32))
    own = found.first[:-1][texts]
    items = [sorted({i for p in set(passage[a:b].tolist()) for i in look.items[p]}) if b > a else [] for a, b in zip(cuts, cuts[1:])]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.arange(row, row + len(part))), ids, pa.array(np.diff(found.first)), pa.array(np.diff(hit[found.first])),
            pa.ListArray.from_arrays(places, pa.array(start - own)), pa.ListArray.from_arrays(places, pa.array(stop - own)),
            pa.array(items, pa.list_(pa.string())),
        ],
        names=["row", "id", "n_words", "n_hit", "starts", "stops", "items"],
    )
