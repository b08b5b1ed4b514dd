"""Count the tokens of texts under a unigram vocabulary of scored pieces.

The best segmentation of a word has the highest sum of piece scores.  Words are taken in
sorted order, which is a walk through their trie: the forward scores of a prefix are
computed once and serve all words that share it; the count at a word's last letter is
kept for the word's next occurrences.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

WORD_START = "▁"
#: A worker forgets its words when it holds so many; they are then counted anew.
KEPT_WORDS = 500_000
SLICE_ROWS = 256


def rank_scores(pieces: Iterable[str]) -> dict[str, float]:
    """Log probabilities of pieces listed by falling frequency, by Zipf's law."""
    pieces = list(pieces)
    total = math.log(sum(1 / (i + 1) for i in range(len(pieces))))
    return {p: -math.log(i + 1) - total for i, p in reversed(list(enumerate(pieces)))}


def count_tokens(words: Iterable[str], scores: dict[str, float]) -> dict[str, int]:
    """The number of pieces in the best segmentation of each word.

    A letter that no piece holds becomes one token for each of its UTF-8 bytes, at a score
    of 10 below the least for each.  Of equally good segmentations the one with fewer
    tokens counts.
    """
    longest = max(map(len, scores), default=0)
    unknown = min(scores.values(), default=0.0) - 10
    counts: dict[str, int] = {}
    best, fewest, previous = [0.0], [0], ""
    for word in sorted(set(words)):
        shared = 0
        for a, b in zip(previous, word):
            if a != b:
                break
            shared += 1
        del best[shared + 1 :], fewest[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "surrogatepass"))
            top, tokens = best[end - 1] + size * unknown, fewest[end - 1] + size
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None:
                    score += best[start]
                    if score > top or score == top and fewest[start] + 1 < tokens:
                        top, tokens = score, fewest[start] + 1
            best.append(top)
            fewest.append(tokens)
        counts[word] = fewest[-1]
        previous = word
    return counts


def with_token_counts(docs: DataFrame, scores: dict[str, float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: its id, ``n_words`` and ``n_tokens`` of its whole text.

    Words lie between white space and are counted with a leading word-start sign.  A null or
    empty text has no words and no tokens; a null id stays null; repeated rows each give a
    row.  Nothing is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                texts = [(t or "").split() for t in part.column(1).to_pylist()]
                new = set().union(*texts).difference(known)
                if len(known) + len(new) > KEPT_WORDS:
                    known, new = {}, set().union(*texts)
                known.update((w[1:], n) for w, n in count_tokens((WORD_START + w for w in new), shared.value).items())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(map(len, texts), pa.int64()), pa.array((sum(map(known.__getitem__, t)) for t in texts), pa.int64())],
                    names=["id", "n_words", "n_tokens"],
                )

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(id_column, text_column).mapInArrow(count, f"id {id_type}, n_words long, n_tokens long")
    return rows.withColumnRenamed("id", id_column)
