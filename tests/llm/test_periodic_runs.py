"""Runs of repeated words against brute force."""

from __future__ import annotations

import random

import numpy as np
from odd_rows import documents
from pyspark.sql import functions as F

from slarisk.llm.jobs import repetition_report
from slarisk.llm.periodic_runs import collapse, collapse_runs, lyndon_lengths, runs, text_runs


def all_runs(words: list, min_words: int, min_periods: int) -> list[tuple[int, int, int]]:
    """Try every period at every place."""
    found = []
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[start : end + period]
            smaller = any(all(a == b for a, b in zip(stretch, stretch[q:])) for q in range(1, period))
            if end > start and len(stretch) >= max(min_words, min_periods * period) and not smaller:
                found.append((start, len(stretch), period))
            start = end + 1
    return sorted(found)


def longest_lyndon(values: list[int]) -> list[int]:
    n = len(values)
    return [max(j - i for j in range(i + 1, n + 1) if all(values[i:j] < values[k:j] for k in range(i + 1, j))) for i in range(n)]


def test_lyndon_lengths_and_runs_of_short_sequences():
    pick = random.Random(1)
    for _ in range(1500):
        values = pick.choices(range(pick.randint(1, 4)), k=pick.randint(1, 24))
        assert lyndon_lengths(np.array(values)).tolist() == longest_lyndon(values)
        assert runs(np.array(values), 2, 2) == all_runs(values, 2, 2)


def test_runs_of_several_texts():
    pick = random.Random(2)
    for _ in range(400):
        texts = []
        for _ in range(pick.randint(1, 5)):
            parts = [pick.choices([b"a", b"b", b"c", b"d"], k=pick.randint(1, 5)) * pick.randint(1, 7) for _ in range(pick.randint(0, 4))]
            texts.append([w for part in parts for w in part])
        assert text_runs(texts) == [all_runs(t, 6, 4) for t in texts]


def test_collapse_keeps_each_first_period():
    words = b"x a b a b a b a b a y".split()
    assert collapse(words, all_runs(words, 6, 4)) == b"x a b y".split()


def test_odd_documents(spark):
    texts = [None, "", " \n ", "one", "no  no\tno no no no", "a b " * 20_000, "a b c d e f", "A a A a A a A a"]
    rows = {r.doc_id: r for r in collapse_runs(documents(spark, texts).withColumn("runs", F.lit(1))).collect()}
    assert [rows[i].collapsed for i in range(8)] == ["", "", "", "one", "no", "a b", "a b c d e f", "A a"]
    assert [[tuple(r) for r in rows[i].runs] for i in (4, 5, 6, 7)] == [[(0, 6, 1)], [(0, 40_000, 2)], [], [(0, 8, 2)]]
    assert collapse_runs(documents(spark, []).repartition(1)).count() == 0
    report = repetition_report(documents(spark, texts + texts)).where("doc_id in (5, 13)").drop("doc_id").distinct().collect()
    assert len(report) == 1 and report[0][:5] == (1, 0, 40_000, 2, 20_000_000)


def test_rows_without_id_and_repeated_rows_stay(spark):
    rows = spark.createDataFrame([(None, "a a a a a a"), (1, "b"), (1, "b")], "doc_id long, text string")
    assert sorted(r.collapsed for r in collapse_runs(rows).collect()) == ["a", "b", "b"]
