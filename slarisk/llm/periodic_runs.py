"""Find stretches of text that repeat the same few words over and over (runs), and collapse them.

A run is a stretch with a period: words that far apart are equal.  Every run is a row of one
Lyndon word, smaller than all its own suffixes, under an order of the words or its reverse.
So the longest Lyndon word from each place, under both orders, names the period of every run.

These lengths come from the first phase of Baier's suffix sorter: places are grouped by their
first word and the groups taken from the greatest down.  A place whose word is followed by the
members of the group at hand absorbs them, and so moves to a new, greater group.  What a
place has absorbed in the end is its longest Lyndon word.  Comparing the text with itself one
period later then extends each such word to the whole run.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slarisk.llm.arrays import slices

SLICE_BYTES = 1 << 20
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def lyndon_lengths(values: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each place of ``values``."""
    n = len(values)
    order = np.argsort(values, kind="stable")
    first = np.flatnonzero(np.diff(values[order], prepend=values[order[:1]] - 1))
    members = [part.tolist() for part in np.split(order, first[1:])]
    group = np.repeat(np.arange(len(first)), np.diff(first, append=n))[np.argsort(order)].tolist()
    size = [1] * len(members)  # words that all members of a group have in common
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))  # groups by order
    left, right = list(range(-1, n)), list(range(1, n + 2))  # neighbours among the places not taken yet
    length = [1] * n

    at = len(members) - 1
    while at >= 0:
        absorbed: dict[int, int] = {}
        width = size[at]
        for i in members[at]:
            if group[i] == at:  # others have moved up since
                length[i] = width
                before, after = left[i], right[i]
                left[after] = before
                if before >= 0:
                    right[before] = after
                    absorbed[before] = absorbed.get(before, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for place, times in absorbed.items():
            moves.setdefault((times, group[place]), []).append(place)
        for times, old in sorted(moves, reverse=True) if len(moves) > 1 else moves:
            new, over = len(members), above[old]
            members.append(moves[times, old])
            size.append(size[old] + times * width)
            below.append(old)
            above.append(over)
            above[old] = below[over] = new
            for place in members[new]:
                group[place] = new
        at = below[at]
    return np.array(length, np.int64)


def _equal_until(values: np.ndarray, a: int, b: int, step: int) -> int:
    """How many values from ``a`` on equal those from ``b`` (> a) on, going forward or, with step -1, backward."""
    found, size = 0, 16
    room = len(values) - b if step > 0 else a + 1
    while found < room:
        size = min(size, room - found)
        if step > 0:
            same = values[a + found : a + found + size] == values[b + found : b + found + size]
        else:
            same = (values[a - found - size + 1 : a - found + 1] == values[b - found - size + 1 : b - found + 1])[::-1]
        if not same.all():
            return found + int(np.argmin(same))
        found, size = found + size, size * 2
    return found


def runs(values: np.ndarray, min_words: int = 6, min_periods: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run of ``values`` with so many words and periods (two at least)."""
    found = {}
    for ordered in (values, -values):
        length = lyndon_lengths(ordered)
        at = np.arange(len(values)) + length
        at, after = np.flatnonzero(at < len(values)), at[at < len(values)]
        # Of the two or more periods of a run, one more word at least follows the first whole Lyndon word.
        at = at[values[at] == values[after]]
        reached: dict[int, int] = {}
        for start, period in sorted(zip(at.tolist(), length[at].tolist())):
            if start < reached.get(period, 0):
                continue
            end = start + period + _equal_until(values, start, start + period, 1)
            begin = start - _equal_until(values, start - 1, start + period - 1, -1)
            reached[period] = end - period + 1
            if end - begin >= max(min_words, min_periods * period):
                found[begin, period] = end - begin
    return sorted((begin, size, period) for (begin, period), size in found.items())


def _stretches(values: np.ndarray, texts: np.ndarray, min_words: int, min_periods: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of words that may be in a run, and a number for each unbroken stretch of them.

    A run holds each of its words ``min_periods`` times.  So a word that its stretch holds less
    often parts the stretch, until none does.
    """
    places, stretch = np.arange(len(values)), texts
    while True:
        _, which, times = np.unique(stretch * (values.max(initial=0) + 1) + values[places], return_inverse=True, return_counts=True)
        often = times[which] >= min_periods
        stretch = np.cumsum(np.diff(places[often], prepend=-2) != 1) + np.cumsum(np.diff(stretch[often], prepend=-1) != 0)
        _, which, sizes = np.unique(stretch, return_inverse=True, return_counts=True)
        enough = sizes[which] >= min_words
        stretch, kept = which[enough], places[often][enough]
        if len(kept) == len(places):
            return places, stretch
        places = kept


def text_runs(texts: list[list[bytes]], min_words: int = 6, min_periods: int = 4) -> list[list[tuple[int, int, int]]]:
    """The runs of each of several texts, given as words."""
    number = defaultdict(count().__next__)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    values = np.fromiter((number[w] for t in texts for w in t), np.int64, sizes.sum())
    places, stretch = _stretches(values, np.repeat(np.arange(len(texts)), sizes), min_words, min_periods)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not len(places):
        return found
    # All stretches in one row, parted by numbers that occur once.
    gaps = np.flatnonzero(np.diff(stretch, prepend=stretch[0]))
    _, small = np.unique(values[places], return_inverse=True)
    row = np.insert(small + 1, gaps, small.max() + 2 + np.arange(len(gaps)))
    origin = np.insert(places, gaps, -1)
    first = np.cumsum(sizes) - sizes
    for start, length, period in runs(row, min_words, min_periods):
        text = int(np.searchsorted(first, origin[start], "right")) - 1
        found[text].append((int(origin[start] - first[text]), length, period))
    return found


def collapse(words: list[bytes], found: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run holds after its first period."""
    if not found:
        return words
    edges = Counter()
    for start, length, period in found:
        edges[start + period] += 1
        edges[start + length] -= 1
    kept, covered, before = [], 0, 0
    for place in sorted(edges):
        if not covered:
            kept += words[before:place]
        covered, before = covered + edges[place], place
    return kept + words[before:]


def collapse_runs(docs: DataFrame, min_words: int = 6, min_periods: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: its id, ``runs`` (start, length and period in words, in this order) and ``collapsed``.

    Words are parted by ASCII white space and compared exactly.  A run has at least
    ``min_words`` words and ``min_periods`` (two or more) periods, and neither neighbour
    continues it.  ``collapsed`` is the text as words joined by blanks, without those that a run holds after
    its first period.  A null, empty or blank text has no runs and an empty ``collapsed``; a
    null id stays null; repeated rows each give a row; other columns are ignored.  Nothing is shuffled.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1), SLICE_BYTES):
                data, cuts = part.data.tobytes(), part.offsets.tolist()
                texts = [data[a:b].split() for a, b in zip(cuts, cuts[1:])]
                found = text_runs(texts, min_words, min_periods)
                kept = [b" ".join(collapse(t, r)) for t, r in zip(texts, found)]
                rows = [[dict(zip(("start", "length", "period"), run)) for run in r] for r in found]
                ids = batch.column(0).slice(part.first_row, len(part))
                yield pa.RecordBatch.from_arrays([ids, pa.array(rows, RUNS), pa.array(kept, pa.binary()).cast(pa.string())], names=["id", "runs", "collapsed"])

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(id_column, text_column).mapInArrow(find, f"id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return rows.withColumnRenamed("id", id_column)
