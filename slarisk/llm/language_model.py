"""Score texts with a log-bilinear neural language model over word classes.

The most frequent words are classes of their own, all others fall into classes by their last
letters.  The class of a token is predicted from the two classes before it: their vectors are
added and compared with the vector of each class.  The model learns by noise-contrastive
estimation, telling the corpus's class triples from triples whose last class is drawn from the
classes' own distribution; since triples are counted first, the noise enters by its expected
counts.  Afterwards matrix products give the normalised log-probabilities of all classes in all
contexts.  Within its class, a word has its share of the training tokens.

Counts cover all training texts.  Words with a share of the tokens of 1 / FREQUENT or more, of
which there can't be more than FREQUENT, are sent to all tasks; the others meet their counts in
a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slarisk.llm.arrays import BETWEEN_SPACES, LOWER, Slice, look_up, mix, signed, slices, words
from slarisk.llm.storage import saved

FREQUENT = 300_000
OWN_CLASSES = 64
ENDING_CLASSES = 64
CLASSES = OWN_CLASSES + ENDING_CLASSES
#: The token at the end of each text, always class 0.
END = np.uint64(0x1D8E4E27C47D124F)


def _tokens(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts in turn: word hash (END after each text), ending class, text."""
    found = words(part, BETWEEN_SPACES)
    last = found.ends - 1
    ending = np.zeros(len(last), np.uint64)
    for back in range(3):
        at = np.maximum(last - back, found.starts)
        ending = ending * np.uint64(257) + LOWER[part.data[at]]
    kinds = (mix(ending) % np.uint64(ENDING_CLASSES)).astype(np.int64) + OWN_CLASSES
    hashes, kinds = np.insert(found.hashes, found.first[1:], END), np.insert(kinds, found.first[1:], 0)
    return hashes, kinds, np.repeat(np.arange(len(part)), np.diff(found.first) + 1)


@dataclass
class Vocabulary:
    """Frequent words (sorted hashes) with counts and classes; the totals of all words and of classes."""

    words: np.ndarray
    counts: np.ndarray
    kinds: np.ndarray
    tokens: int
    distinct: int
    class_tokens: np.ndarray
    class_distinct: np.ndarray

    def classes(self, hashes: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The class of each token; which tokens are frequent words, and which words these are."""
        at, which = look_up(hashes, self.words)
        kinds = kinds.copy()
        kinds[at] = self.kinds[which]
        return kinds, at, which


def _word_counts(docs: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def merged() -> pa.RecordBatch:
            hashes, kinds, counts = (np.concatenate(c) for c in zip(*held)) if held else (np.zeros(0, np.int64),) * 3
            own, first, back = np.unique(hashes, return_index=True, return_inverse=True)
            totals = np.bincount(back, counts, len(own)).astype(np.int64)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(kinds[first].astype(np.int32)), pa.array(totals)], names=["word", "kind", "n"])

        for batch in batches:
            for part in slices(batch.column(0)):
                hashes, kinds, _ = _tokens(part)
                own, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                held.append((own, kinds[first], counts))
                if sum(len(h[0]) for h in held) > 3_000_000:
                    yield merged()
        yield merged()

    found = docs.select("text").mapInArrow(count, "word long, kind int, n long")
    return found.groupBy("word").agg(F.min("kind").alias("kind"), F.sum("n").alias("n"))


def _vocabulary(counts: DataFrame) -> Vocabulary:
    totals = {r.kind: r for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
    tokens, distinct = sum(r.n for r in totals.values()), sum(r.v for r in totals.values())
    frequent = counts.where(F.col("n") * FREQUENT >= tokens).toPandas().sort_values(["n", "word"], ascending=[False, True])
    hashes, numbers, kinds = frequent["word"].to_numpy(np.int64).view(np.uint64), frequent["n"].to_numpy(np.int64), frequent["kind"].to_numpy(np.int64)
    class_tokens, class_distinct = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    for kind, row in totals.items():
        class_tokens[kind], class_distinct[kind] = row.n, row.v
    own = np.flatnonzero(hashes != END)[: OWN_CLASSES - 1]
    np.subtract.at(class_tokens, kinds[own], numbers[own])
    np.subtract.at(class_distinct, kinds[own], 1)
    kinds[own] = np.arange(1, len(own) + 1)
    class_tokens[kinds[own]], class_distinct[kinds[own]] = numbers[own], 1
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], numbers[order], kinds[order], tokens, distinct, class_tokens, class_distinct)


def _contexts(kinds: np.ndarray) -> np.ndarray:
    """Each token's class with the two before it, as one number; a text starts after two ends."""
    one = np.concatenate([[0], kinds[:-1]])
    two = np.where(one == 0, 0, np.concatenate([[0], one[:-1]]))
    return (two * CLASSES + one) * CLASSES + kinds


def _triples(docs: DataFrame, shared) -> np.ndarray:
    """How often each class follows each two classes in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                hashes, kinds, _ = _tokens(part)
                codes, counts = np.unique(_contexts(shared.value.classes(hashes, kinds)[0]), return_counts=True)
                totals[codes] += counts
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(totals[seen])], names=["code", "n"])

    found = docs.select("text").mapInArrow(count, "code int, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(CLASSES**3, np.float32)  # CLASSES**3 rows at most
    totals[found["code"].to_numpy()] = found["n"].to_numpy()
    return totals.reshape(CLASSES * CLASSES, CLASSES)


def train(triples: np.ndarray, size: int = 24, noise: float = 8.0, steps: int = 200, seed: int = 3) -> np.ndarray:
    """Log10 probabilities of each class after each two classes, learnt from their counts.

    ``size`` is the length of the class vectors, ``noise`` the number of noise tokens for each token.
    """
    k = triples.shape[1]
    total = max(float(triples.sum()), 1.0)
    share = (triples.sum(axis=0) + 0.5) / (triples.sum() + 0.5 * k)
    used = np.flatnonzero(triples.sum(axis=1))
    data = triples[used] / total
    expected = noise * data.sum(axis=1, keepdims=True) * share
    shift = np.log(noise * share).astype(np.float32)
    random = np.random.default_rng(seed)
    before_2, before_1, after = (random.normal(0, 0.1, (k, size)).astype(np.float32) for _ in range(3))
    bias = np.log(share).astype(np.float32)
    weights = [before_2, before_1, after, bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    two, one = used // k, used % k
    for step in range(1, steps + 1 if len(used) else 1):
        context = before_2[two] + before_1[one]
        real = 1 / (1 + np.exp(np.clip(shift - context @ after.T - bias, -30, 30)))
        slope = expected * real - data * (1 - real)
        back = slope @ after
        slopes = [np.zeros_like(before_2), np.zeros_like(before_1), slope.T @ context, slope.sum(axis=0)]
        np.add.at(slopes[0], two, back)
        np.add.at(slopes[1], one, back)
        rate = 0.05 * (1 - step / (steps + 1))
        for w, g, m, s in zip(weights, slopes, means, squares):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-10)
    first, second = (before_2 @ after.T).astype(np.float64), (before_1 @ after.T + bias).astype(np.float64)
    scale = np.log(np.exp(first) @ np.exp(second).T)
    return ((first[:, None, :] + second[None, :, :] - scale[:, :, None]) / np.log(10)).astype(np.float32).reshape(-1)


def _scorer(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with all that frequent words tell, and one for each other word."""
        known, model = shared.value
        row = TaskContext.get().partitionId() << 33
        base = np.log10((known.counts + 0.5) / (known.tokens + 0.5 * (known.distinct + 1)))
        inside = np.log10((known.counts + 0.5) / (known.class_tokens + 0.5 * (known.class_distinct + 1))[known.kinds])
        inside[known.kinds < OWN_CLASSES] = 0
        for batch in batches:
            for part in slices(batch.column(1)):
                hashes, kinds, text = _tokens(part)
                kinds, at, which = known.classes(hashes, kinds)
                n, size = len(part), np.bincount(text, minlength=len(part))
                sums = [np.bincount(text[at], x[which], n).astype(float) for x in (base, inside)]
                sums[1] += np.bincount(text, model[_contexts(kinds)].astype(np.float64), n)
                rest = np.ones(len(hashes), bool)
                rest[at] = False
                rows = np.arange(row, row + n)
                row += n
                ids = pa.concat_arrays([batch.column(0).slice(part.first_row, n), pa.nulls(int(rest.sum()), batch.column(0).type)])
                fill = np.zeros(int(rest.sum()), np.int64)
                columns = [
                    (rows, rows[text[rest]]), (signed(mix(rows.astype(np.uint64))), signed(hashes[rest])), (np.full(n, -1), kinds[rest]),
                    (size, fill), (np.bincount(text[at], minlength=n), fill), (sums[0], fill.astype(float)), (sums[1], fill.astype(float)),
                ]
                names = ["id", "row", "word", "kind", "n_tokens", "n_known", "base_score", "score"]
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(np.concatenate(c)) for c in columns)], names=names)

    return score


def score_texts(docs: DataFrame, learn_from: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: its id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Tokens are the words between white space, A-Z in lower case, and one end.  The models learn from
    the texts for which ``learn_from`` holds.  ``n_known`` counts the tokens seen there, of
    ``train_tokens`` in all.  ``base_score`` is the text's log10 probability by smoothed word counts,
    ``score`` by the neural model.  A null or empty text is one end.  Repeated rows each give a row
    and count each time; a null id stays null.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), learn_from.alias("learn"))
    counts = saved(_word_counts(texts.where("learn")), "word-counts")
    context = docs.sparkSession.sparkContext
    known = _vocabulary(counts)
    model = train(_triples(texts.where("learn"), context.broadcast(known)))

    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, row long, word long, kind long, n_tokens long, n_known long, base_score double, score double"
    rows = texts.select("id", "text").mapInArrow(_scorer(context.broadcast((known, model))), schema)
    rare = counts.where(F.col("n") * FREQUENT < known.tokens).select("word", "n")
    rows = rows.join(rare, "word", "left")
    n, is_word = F.coalesce("n", F.lit(0)), F.col("kind") >= 0
    inside = F.array(*(F.lit(float(t + 0.5 * (v + 1))) for t, v in zip(known.class_tokens, known.class_distinct)))
    base = F.when(is_word, F.log10((n + 0.5) / F.lit(known.tokens + 0.5 * (known.distinct + 1)))).otherwise(F.col("base_score"))
    score = F.when(is_word, F.log10((n + 0.5) / F.get(inside, F.col("kind").cast("int")))).otherwise(F.col("score"))
    result = rows.groupBy("row").agg(
        F.max("id").alias(id_column),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.when(is_word, (n > 0).cast("long")).otherwise(F.col("n_known"))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        F.sum(base).alias("base_score"),
        F.sum(score).alias("score"),
    )
    return result.drop("row")
