"""Remove passages of so many bytes that a corpus holds earlier, by a depth-limited radix sort.

Every byte starts a suffix; only its first ``length`` bytes, its window, matter.  Windows are
sorted digit by digit, most significant first, and leave the sort as soon as they are alone:

1. A window's first digit is its anchor, the piece of ANCHOR bytes in it with the least hash.
   Equal windows have equal anchors at the same place.  Neighbouring windows mostly share
   their anchor; such a run of windows is one row, so there are about 30 bytes to a row.
2. The second digit is the run's whole text.  Of equal runs, all but the first are repeats.
3. First runs whose anchor occurs in other runs too are cut into blocks of BLOCK windows.
   Their next digits are the bytes common to a block's windows, then the block's whole text.
4. Blocks that still share a digit with others are sorted to the full depth, window by
   window: groups of equals are then exactly the repeated windows.

Each sort deals out rows by ranges of digits and place, so a passage that a third of the
corpus holds spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slarisk.llm.arrays import Slice, Spans, mix, signed, slices
from slarisk.llm.storage import saved

ANCHOR = 32
BLOCK = 16
SLICE = 1 << 18
SECOND_BASE = 0xD1342543DE82EF95
#: A place packs the first window, how many follow it, and how far behind the last the anchor is.
RADIX = 1 << 12


def runs(part: Slice, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows that share their anchor: first window, last window, anchor, both digits.

    Windows lie within one text.  Places count bytes of the slice.
    """
    size = min(ANCHOR, length)
    spans = Spans(part.data)
    pieces = spans.windows(size)
    room = length - size + 1  # places that an anchor has in a window
    n = len(pieces) - room + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    # Hash above, place below: the least is the first of the pieces with the least hash.
    least = (pieces & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(pieces), dtype=np.uint64)
    span = 1
    while 2 * span <= room:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[room - span : room - span + n])
    anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = np.ones(n, bool)  # false for windows that cross the end of a text
    for end in part.offsets[1:-1]:
        whole[max(0, end - length + 1) : end] = False
    own = np.flatnonzero(whole)
    new = np.flatnonzero(np.diff(anchors[own], prepend=-1))
    first, last = own[new], own[np.append(new[1:], len(own))[: len(new)] - 1]
    at = anchors[first]
    return first, last, at, pieces[at], spans.hashes(first, last + length) + mix((at - first).astype(np.uint64))


def _run_rows(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1), SLICE):
                first, last, at, digit_1, digit_2 = runs(part, length)
                text = np.searchsorted(part.offsets, first, "right") - 1
                place = ((first - part.offsets[text]) * RADIX + last - first) * RADIX + at - last
                ids = batch.column(0).take(pa.array(text + part.first_row))
                yield pa.RecordBatch.from_arrays([pa.array(signed(digit_1)), pa.array(signed(digit_2)), ids, pa.array(place)], names=["digit_1", "digit_2", "id", "place"])

    return cut


def _in_order(rows: DataFrame) -> DataFrame:
    order = ["digit_1", "digit_2", "id", "place"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Part sorted rows into repeats and open cases; the others are unique and go.

    A repeat equals the row before it in both digits.  An open case is the first of its equals,
    but other rows share its first digit.  Where that can't be told, since the first digit
    may go on in the partition before or after, the case counts as open.
    """
    previous, pending, open_digit = None, None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(i).to_numpy() for i in range(4)])
        before = np.concatenate([keys[:, :1] ^ 1 if previous is None else previous, keys[:, :-1]], axis=1)
        previous = keys[:, -1:]
        new_1 = keys[0] != before[0]
        new_2 = new_1 | (keys[1] != before[1])
        repeat = ~new_2 & ((keys[2] != before[2]) | (keys[3] != before[3]))
        if pending is None and open_digit and before[0, 0] == keys[0, 0] ^ 1:
            new_1[0] = False  # the partition's first digit stays open
        group = np.cumsum(new_1)
        cases = np.bincount(group[new_2], minlength=group[-1] + 1)
        is_open = cases > 1
        if cases[0] and not new_1[0]:
            is_open[0] = True
            if pending is not None:
                yield pending.slice(0, 0), pending
                pending, open_digit = None, True
        if group[-1]:
            pending, open_digit = None, bool(is_open[-1])
            if not open_digit:
                pending = batch.slice(int(np.flatnonzero(new_2)[-1]), 1)
        yield batch.filter(pa.array(repeat)), batch.filter(pa.array(new_2 & is_open[group]))
    if pending is not None:
        yield pending.slice(0, 0), pending


MARKS = "id long, place long, open boolean"


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for kinds in _settled(batches):
        for rows, is_open in zip(kinds, (False, True)):
            yield pa.RecordBatch.from_arrays([rows.column(2), rows.column(3), pa.array(np.full(rows.num_rows, is_open))], names=["id", "place", "open"])


def _block_rows(length: int):
    """Cut the open runs of each text into blocks of windows whose anchors lie equally far on."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1), SLICE):
                lists = batch.column(2).slice(part.first_row, len(part))
                place = lists.flatten().to_numpy()
                text = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
                first = place // RADIX // RADIX + part.offsets[text]
                last = first + place // RADIX % RADIX
                at = last + place % RADIX
                low, high = (at - last) // BLOCK, (at - first) // BLOCK
                times = high - low + 1
                run = np.repeat(np.arange(len(first)), times)
                block = low[run] + np.arange(len(run)) - np.repeat(np.cumsum(times) - times, times)
                end = at[run] - block * BLOCK
                start = end - BLOCK + 1
                spans = Spans(part.data)
                common = spans.hashes(end, start + length)
                start, end = np.maximum(start, first[run]), np.minimum(end, last[run])
                whole = spans.hashes(start, end + length) + mix((at[run] - start).astype(np.uint64))
                texts = pa.array([part.data[a:b].tobytes() for a, b in zip(start, end + length)], pa.binary())
                own = text[run]
                ids = batch.column(0).take(pa.array(own + part.first_row))
                columns = [pa.array(signed(common)), pa.array(signed(whole)), ids, pa.array(start - part.offsets[own]), texts]
                yield pa.RecordBatch.from_arrays(columns, names=["digit_1", "digit_2", "id", "place", "text"])

    return cut


def _mark_blocks(length: int):
    """Repeated blocks as spans; the windows of open ones with hashes of their full text."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for repeats, cases in _settled(batches):
            start = repeats.column(3).to_numpy()
            stop = start + pa.compute.binary_length(repeats.column(4)).to_numpy()
            none = pa.nulls(len(start), pa.int64())
            yield pa.RecordBatch.from_arrays([repeats.column(2), pa.array(start), pa.array(stop), none, none], names=["id", "start", "stop", "hash_1", "hash_2"])
            for part in slices(cases.column(4), SLICE):
                windows = np.maximum(np.diff(part.offsets) - length + 1, 0)
                row = np.repeat(np.arange(len(part)), windows)
                step = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
                at = part.offsets[row] + step
                start = cases.column(3).to_numpy()[row + part.first_row] + step
                hashes = [pa.array(signed(Spans(part.data, base).hashes(at, at + length))) for base in (SECOND_BASE, SECOND_BASE ^ 0xFF0)]
                ids = cases.column(2).take(pa.array(row + part.first_row))
                yield pa.RecordBatch.from_arrays([ids, pa.array(start), pa.array(start + length), *hashes], names=["id", "start", "stop", "hash_1", "hash_2"])

    return mark


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1), SLICE):
            spans = batch.column(2).slice(part.first_row, len(part))
            flat = spans.flatten()
            text = np.repeat(np.arange(len(part)), np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
            depth = np.zeros(len(part.data) + 1, np.int32)
            ends = part.offsets[1:][text]
            np.add.at(depth, np.minimum(flat.field(0).to_numpy() + part.offsets[text], ends), 1)
            np.add.at(depth, np.minimum(flat.field(1).to_numpy() + part.offsets[text], ends), -1)
            gone = np.cumsum(depth[:-1]) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = part.offsets[:-1][np.diff(part.offsets) > 0]
            begins[inner] = gone[inner]
            removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[part.offsets]) for x in (gone, begins))
            kept = [part.data[a:b][~gone[a:b]].tobytes() if n else part.data[a:b].tobytes() for a, b, n in zip(part.offsets, part.offsets[1:], removed)]
            ids = batch.column(0).slice(part.first_row, len(part))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.diff(part.offsets)), pa.array(removed), pa.array(spans), pa.array(kept, pa.binary())],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept"],
            )


def remove_repeated_passages(docs: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: its id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (the bytes left).

    Texts are UTF-8 bytes.  A byte goes if it lies in a string of ``length`` bytes that also starts
    earlier: in a text with a smaller id, or earlier in the same text.  ``kept`` may end in the
    middle of a letter.  Null and empty texts are empty.  Rows without an id are kept whole.
    Rows with equal ids are one document: equal texts don't repeat each other, and of different
    texts each loses the places found in any of them.  Ids must be whole numbers.
    """
    if not 8 <= length < RADIX:
        raise ValueError(f"length must be from 8 to {RADIX - 1}")
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    digits = "digit_1 long, digit_2 long, id long, place long"
    rows = docs.where("id is not null").mapInArrow(_run_rows(length), digits)
    marks = saved(_in_order(rows).mapInArrow(_mark_runs, MARKS), "repeated-runs")

    cases = marks.where("open").groupBy("id").agg(F.collect_list("place").alias("places"))
    blocks = docs.join(cases, "id").select("id", "text", "places").mapInArrow(_block_rows(length), digits + ", text binary")
    spans = "id long, start long, stop long, hash_1 long, hash_2 long"
    found = saved(_in_order(blocks).mapInArrow(_mark_blocks(length), spans), "repeated-blocks")

    windows = found.where("hash_1 is not null")
    firsts = windows.groupBy("hash_1", "hash_2").agg(F.min(F.struct("id", "start")).alias("first"), F.max(F.struct("id", "start")).alias("last"))
    firsts = saved(firsts.where("first < last").drop("last"), "first-windows")
    later = windows.join(firsts, ["hash_1", "hash_2"]).where(F.struct("id", "start") > F.col("first"))

    start = F.expr(f"place div {RADIX * RADIX}")
    whole = marks.where("not open").select("id", start.alias("start"), (start + F.expr(f"place div {RADIX} % {RADIX}") + length).alias("stop"))
    gone = whole.union(found.where("hash_1 is null").select("id", "start", "stop")).union(later.select("id", "start", "stop"))
    gone = gone.groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    rows = docs.join(gone, "id", "left").select("id", "text", "spans")
    result = rows.mapInArrow(_cut_out, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return result.withColumnRenamed("id", id_column)
