"""Lexical and vector search against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from odd_rows import documents, texts

from slarisk.llm import lexical_search, nearest_neighbours
from slarisk.llm.lexical_search import rank_documents, share_sums


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def ranked(rows: list, queries: list, k: int) -> list[tuple]:
    """Score every document for every query."""
    held = [(i, Counter(w), len(w)) for i, w in ((i, terms(t)) for i, t in rows) if w]
    length, having = sum(n for *_, n in held), Counter(w for _, c, _ in held for w in c)
    found = []
    for name, text in queries:
        scores = []
        for i, counts, n in held:
            size = 75 + 25 * n * len(held) // length
            score = sum(
                times * math.floor(1000 * math.log((2 * len(held) + 2) / (2 * having[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 12 * size))
                for w, times in Counter(terms(text)).items() if w in counts
            )
            if score > 0:
                scores.append((-score, i is None, i))
        found += [(name, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.fixture(scope="module")
def asked() -> list[tuple[str | None, str | None]]:
    rows = [t for t in texts(3, 30) if t]
    shared = rows[0][:200]
    return [("a", shared), ("b", shared + " " + rows[1][:80]), ("c", rows[1][:80] + " x x x"), ("c", "word"), (None, rows[4]), ("d", None), ("e", " ,"), ("f", "unheardof"), ("g", shared)]


@pytest.mark.parametrize("pass_terms", [500_000, 40])
def test_ranks_equal_brute_force(spark, asked, monkeypatch, pass_terms):
    monkeypatch.setattr(lexical_search, "PASS_TERMS", pass_terms)
    rows = list(enumerate(texts(3, 30)))
    queries = spark.createDataFrame(asked, "item_id string, text string")
    got = [tuple(r) for r in rank_documents(documents(spark, [t for _, t in rows]), queries, 7).collect()]
    assert Counter(got) == Counter(ranked(rows, asked, 7))


def test_no_documents_or_no_queries(spark, asked):
    queries = spark.createDataFrame(asked, "item_id string, text string")
    assert rank_documents(documents(spark, []), queries).count() == 0
    assert rank_documents(documents(spark), queries.where("false")).count() == 0


def test_shared_sums_need_fewer_additions_and_give_the_same():
    pick = random.Random(5)
    common = [pick.sample(range(50), 8) for _ in range(4)]
    queries = [dict.fromkeys([*pick.choice(common), *pick.choice(common), pick.randrange(50)], 1) | {pick.randrange(50): 3} for _ in range(40)]
    plan = share_sums(queries)
    values = np.random.default_rng(1).integers(0, 1000, (50, 9))
    expected = [sum(values[t] * n for t, n in q.items()) for q in queries]
    assert (plan.scores(values[plan.terms]) == np.array(expected)).all()
    assert sum(map(len, plan.sums)) + len(plan.parts) < sum(map(len, queries)) / 2


def vectors(spark, rows: list):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, score string").repartition(3)


def nearest(rows: dict[int, np.ndarray], query: int, k: int) -> list[int]:
    return sorted((i for i in rows if i != query), key=lambda i: (-float(rows[i] @ rows[query]), i))[:k]


@pytest.mark.parametrize("lengths", ["equal", "varied"])
def test_recall_with_several_blocks(spark, monkeypatch, lengths):
    monkeypatch.setattr(nearest_neighbours, "BLOCK", 300)
    random_numbers = np.random.default_rng(3)
    points = random_numbers.normal(size=(1500, 12)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    if lengths == "varied":
        points *= random_numbers.uniform(0.5, 2, size=(1500, 1)).astype(np.float32)
    frame = vectors(spark, list(enumerate(points.tolist())))
    rows = {i: v.astype(float) for i, v in enumerate(points)}
    got: dict[int, list] = {}
    for r in nearest_neighbours.search(nearest_neighbours.build_graph(frame), frame.where("vec_id % 20 = 0"), 10).collect():
        assert r.score == pytest.approx(float(rows[r.query_id] @ rows[r.vec_id]), abs=1e-12)
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    assert all([rank for rank, _ in sorted(found)] == list(range(1, 11)) for found in got.values()) and len(got) == 75
    assert np.mean([len({i for _, i in got[q]} & set(nearest(rows, q, 10))) / 10 for q in got]) > 0.95


def test_copies_ties_and_vectors_that_take_no_part(spark):
    odd = [(100, None), (101, []), (102, [0.0, 0.0]), (103, [1.0, None]), (104, [float("nan"), 1.0]), (105, [float("inf"), 1.0]), (None, [1.0, 0.0])]
    copies = [(i, [1.0, 0.0]) for i in range(40)]
    frame = vectors(spark, [*odd, *copies, copies[3], (50, [0.5]), (51, [-1.0, 2.0])])
    graph = nearest_neighbours.build_graph(frame)
    found = nearest_neighbours.search(graph, frame.where("vec_id in (5, 50, 100, 102)"), 6).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(5, i) for i in (0, 1, 2, 3, 4, 6)] + [(50, i) for i in range(6)]
    unknown = vectors(spark, [(999, [0.0, 1.0])])
    assert [r.vec_id for r in nearest_neighbours.search(graph, unknown, 2).orderBy("rank").collect()] == [51, 0]
    empty = nearest_neighbours.build_graph(frame.where("false"))
    assert nearest_neighbours.search(empty, frame, 3).count() == 0
