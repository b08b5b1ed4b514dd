"""Rank documents for many queries at once, by the weights of the words that they share.

Queries have words in common, and often the same sets of words.  These sets are mined first:
two terms (or sets found before) that occur together in several queries become a set of their
own, until no two do.  So the sum over a query's words turns into a graph of partial sums
that queries share.  For each document the partial sums are worked out once, and every query
adds up the few that it needs.

The corpus is read once.  What it holds of the queries' terms is stored, counts and document
frequencies come from there, and so do the scores.  Every task keeps its best documents of
each query only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slarisk.llm.arrays import ALPHANUMERIC, look_up, signed, slices, words
from slarisk.llm.storage import saved

#: Terms of queries (repeats within a query aside) that are looked for in one pass over the corpus.
PASS_TERMS = 500_000
#: Terms of the queries whose common terms are mined together.
MINED_TERMS = 10_000
#: Partial sums that a task holds at once.
HELD_SUMS = 4_000_000
NO_ID = np.iinfo(np.int64).max


@dataclass
class SharedSums:
    """Partial sums for some queries: first one per term, then multiples of these, then sums of two earlier ones."""

    terms: np.ndarray  # the terms' numbers
    multiples: np.ndarray  # (place, times)
    sums: list[np.ndarray]  # rounds of (place, place)
    parts: np.ndarray  # the places that each query adds up, one query after the other
    first: np.ndarray  # where a query starts in ``parts``

    @property
    def size(self) -> int:
        return len(self.terms) + len(self.multiples) + sum(map(len, self.sums)) + len(self.parts)

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Queries by documents, from terms by documents."""
        held = [values, values[self.multiples[:, 0]] * self.multiples[:, 1:]]
        table = np.concatenate(held)
        for pairs in self.sums:
            table = np.concatenate([table, table[pairs[:, 0]] + table[pairs[:, 1]]])
        return np.add.reduceat(table[self.parts], self.first, axis=0)


def share_sums(queries: list[dict[int, int]]) -> SharedSums:
    """Mine what the queries have in common; each maps the numbers of its terms (one at least) to their repeats."""
    terms = np.unique([t for q in queries for t in q])
    place = {t: i for i, t in enumerate(terms.tolist())}
    multiples = sorted({(place[t], n) for q in queries for t, n in q.items() if n > 1})
    node = {(p, 1): p for p in range(len(terms))} | {m: len(terms) + i for i, m in enumerate(multiples)}
    has = np.zeros((len(queries), len(node)), bool)
    for i, query in enumerate(queries):
        has[i, [node[place[t], n] for t, n in query.items()]] = True
    sums = []
    while True:
        shared = np.flatnonzero(has.sum(axis=0) > 1)
        together = np.triu(has[:, shared].T.astype(np.float32) @ has[:, shared].astype(np.float32), 1)
        a, b = np.nonzero(together > 1)
        free, pairs, columns = np.ones(len(shared), bool), [], []
        for at in np.argsort(-together[a, b], kind="stable").tolist():
            if free[a[at]] and free[b[at]]:
                free[[a[at], b[at]]] = False
                x, y = shared[a[at]], shared[b[at]]
                both = has[:, x] & has[:, y]
                has[both, x] = has[both, y] = False
                pairs.append((x, y))
                columns.append(both)
        if not pairs:
            break
        sums.append(np.array(pairs))
        has = np.column_stack([has, *columns])
    which, parts = np.nonzero(has)
    return SharedSums(terms, np.array(multiples, np.int64).reshape(-1, 2), sums, parts, np.searchsorted(which, np.arange(len(queries))))


def _groups(queries: list[dict[int, int]]) -> Iterator[list[dict[int, int]]]:
    """Neighbouring queries with up to MINED_TERMS terms; a longer one stays alone."""
    group, terms = [], 0
    for query in queries:
        if group and terms + len(query) > MINED_TERMS:
            yield group
            group, terms = [], 0
        group.append(query)
        terms += len(query)
    yield group


def _tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """id, text -> id and the text's terms with their repeats"""
    for batch in batches:
        for part in slices(batch.column(1)):
            found = words(part, ALPHANUMERIC)
            rows = [np.unique(signed(found.hashes[a:b]), return_counts=True) for a, b in zip(found.first, found.first[1:])]
            ids = batch.column(0).slice(part.first_row, len(part))
            columns = [pa.array([r[i] for r in rows], pa.list_(pa.int64())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([ids, *columns], names=["id", "terms", "repeats"])


def _finder(shared):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """id, text -> id, number of words, and which of the terms it holds how often"""
        terms = shared.value
        for batch in batches:
            for part in slices(batch.column(1)):
                found = words(part, ALPHANUMERIC)
                at, which = look_up(found.hashes, terms)
                row = np.searchsorted(found.first, at, "right") - 1
                pairs, times = np.unique(row * len(terms) + which, return_counts=True)
                row, term = np.divmod(pairs, len(terms))
                cuts = pa.array(np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32))
                ids = batch.column(0).slice(part.first_row, len(part))
                columns = [pa.ListArray.from_arrays(cuts, pa.array(x.astype(np.int32))) for x in (term, times)]
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(found.first)), *columns], names=["id", "n", "terms", "times"])

    return find


def _best(query: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best documents of each query, equal scores by id."""
    order = np.lexsort((doc, -score, query))
    query, score, doc = query[order], score[order], doc[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], score[rank < k], doc[rank < k]


def _scorer(shared, weights: np.ndarray, documents: int, length: int, k: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans = shared.value
        total = sum(len(p.first) for p in plans)
        held = (np.zeros(0, np.int64),) * 3
        least = np.ones(total, np.int64)  # a lower score can't be among the best any more
        step = max(1, HELD_SUMS // max(p.size for p in plans))
        for batch in (b.slice(i, step) for b in batches for i in range(0, b.num_rows, step)):
            doc = batch.column(0).fill_null(NO_ID).to_numpy()
            n = batch.column(1).to_numpy()
            if 25 * documents * int(n.max()) >= 1 << 63:
                n = n.astype(object)
            size = (75 + 25 * documents * n // length).astype(np.int64)
            row = np.repeat(np.arange(len(n)), batch.column(2).value_lengths().to_numpy())
            term, times = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            values = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * size[row]))
            first = 0
            for plan in plans:
                table = np.zeros((len(plan.terms), len(n)), np.int64)
                place = np.minimum(np.searchsorted(plan.terms, term), len(plan.terms) - 1)
                known = plan.terms[place] == term
                table[place[known], row[known]] = values[known]
                scores = plan.scores(table)
                query, at = np.nonzero(scores >= least[first : first + len(scores), None])
                held = tuple(np.concatenate(x) for x in zip(held, (query + first, scores[query, at], doc[at])))
                first += len(scores)
            held = _best(*held, k)
            full = np.flatnonzero(np.bincount(held[0], minlength=total) == k)
            least[full] = held[1][np.searchsorted(held[0], full, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], names=["query", "score", "doc"])

    return score


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "doc_id", query_column: str = "item_id", text_column: str = "text"
) -> DataFrame:
    """The ``k`` best documents of each query: its id, ``rank`` from 1, the document's id and ``score``.

    Terms are runs of letters, digits and non-ASCII characters, A-Z in lower case.  The score sums,
    over the query's words with their repeats, the word's weight (1000 ln of how rare it is among
    documents) times a share of a million that grows with its count in the document and shrinks
    with the document's length; all in whole numbers.  Equal scores go by ascending id.

    Documents without any word (null, empty) count for nothing, and documents that score 0 have
    no row, so a query may have fewer than ``k`` or none.  Each row of ``queries`` is ranked on its own,
    repeated ones too; each row of ``docs`` counts as a document.  A document without an id comes
    last among equals.  Ids of documents must be whole numbers; other columns are ignored.
    """
    spark = docs.sparkSession
    id_type = queries.schema[query_column].dataType.simpleString()
    tokenised = queries.select(query_column, text_column).mapInArrow(_tokenise, f"id {id_type}, terms array<long>, repeats array<long>")
    asked = saved(tokenised.where(F.size("terms") > 0), "queries")
    passes = math.ceil((asked.agg(F.sum(F.size("terms"))).first()[0] or 0) / PASS_TERMS)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), text_column)
    parts = (asked.where(F.pmod(F.xxhash64("terms"), F.lit(passes)) == i).toArrow() for i in range(passes))
    results = [_rank(spark, texts, part, k) for part in parts if part.num_rows]
    found = results[0] if results else spark.createDataFrame([], f"id {id_type}, rank int, doc long, score long")
    for more in results[1:]:
        found = found.union(more)
    return found.select(F.col("id").alias(query_column), "rank", F.col("doc").alias(id_column), "score")


def _rank(spark, texts: DataFrame, asked: pa.Table, k: int) -> DataFrame:
    """The results of the queries in ``asked``, which the caller keeps to about PASS_TERMS terms."""
    rows = list(zip(asked["terms"].to_pylist(), asked["repeats"].to_pylist()))
    terms = np.unique(np.array([t for r in rows for t in r[0]], np.int64).view(np.uint64))
    finder = _finder(spark.sparkContext.broadcast(terms))
    held = saved(texts.mapInArrow(finder, "id long, n long, terms array<int>, times array<int>").where("n > 0"), "query-terms")

    documents, length = held.agg(F.count("*"), F.sum("n")).first()
    holding = np.zeros(len(terms), np.int64)
    for term, count in held.select(F.explode("terms").alias("t")).groupBy("t").count().toLocalIterator():
        holding[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * d + 1))) for d in holding.tolist()])

    numbers = [dict(zip(np.searchsorted(terms, np.array(t, np.int64).view(np.uint64)).tolist(), n)) for t, n in rows]
    plans = [share_sums(group) for group in _groups(numbers)]
    scorer = _scorer(spark.sparkContext.broadcast(plans), weights, documents, length or 1, k)
    best = held.where(F.size("terms") > 0).mapInArrow(scorer, "query long, score long, doc long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))
    best = best.withColumn("rank", rank).where(F.col("rank") <= k)
    ids = asked.select(["id"]).append_column("query", pa.array(np.arange(len(rows)), pa.int64()))
    named = best.join(F.broadcast(spark.createDataFrame(ids)), "query")
    return named.select("id", F.col("rank").cast("int").alias("rank"), F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc"), "score")
