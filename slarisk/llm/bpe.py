"""Encode texts with byte-pair tokens by tree concatenation, and decode them again.

A long text is cut in halves, these again, down to leaves of a few thousand letters; the
leaves of many texts are encoded together.  Where two encoded halves meet, a window of
tokens around the join is encoded anew and grows until it holds, on either side, a token
that the half has too.  From such a token on, the half's own tokens are right: whether two
neighbouring tokens may follow each other depends on those two alone.  Words may be cut
too, so texts without any white space are no special case; but letters stay together with the
marks on them, which tokenizers put in order and join first.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

LEAF_CHARS = 4096
#: A worker forgets its words when it holds so many; they are then encoded anew.
KEPT_WORDS = 800_000
SLICE_CHARS = 1 << 20
#: id, start and end of a token; places count letters of the text.
TOKEN = np.dtype([("id", "<u4"), ("start", "<u4"), ("end", "<u4")])


class TreeEncoder:
    """Encodes whole texts as ``tokenizer`` does, without special tokens, truncation or padding."""

    def __init__(self, tokenizer, leaf_chars: int = LEAF_CHARS):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer, self.leaf_chars = tokenizer, leaf_chars
        self.words: dict[str, bytes] = {"": b""}
        #: Blanks then part words for good, and each word needs to be encoded once only.
        self.drops_blanks = not tokenizer.encode(" \n ", add_special_tokens=False).ids
        self.longest_added = max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
        size = max(tokenizer.get_vocab(with_added_tokens=True).values(), default=-1) + 1
        pieces = [tokenizer.id_to_token(i) or "" for i in range(size)]
        self.pieces = [p.encode() for p in pieces]
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
        self.sizes = np.array([len(p.removesuffix(suffix)) for p in pieces] or [0], np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The tokens of each text."""
        cuts = [self._cuts(t, 0, len(t)) for t in texts]
        leaves = [t[a:b] for t, c in zip(texts, cuts) for a, b in zip(c, c[1:])]
        if self.drops_blanks:
            words = [_words(leaf) for leaf in leaves]
            self._learn(set().union(*words))
            encoded = iter([self._leaf(w) for w in words])
        else:
            encoded = iter([_tokens(got, 0) for got in self.tokenizer.encode_batch(leaves, add_special_tokens=False)])
        return [self._tree(t, 0, len(t), encoded) for t in texts]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of the tokens in UTF-8, special tokens included."""
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False).encode()
        return b" ".join(map(self.pieces.__getitem__, ids.tolist()))

    def _middle(self, text: str, start: int, end: int) -> int | None:
        """Where to cut text[start:end]; None for a leaf."""
        if end - start <= self.leaf_chars:
            return None
        half = (start + end) // 2
        return next((i for i in chain(range(half, start, -1), range(half + 1, end)) if _parts_marks(text, i)), None)

    def _cuts(self, text: str, start: int, end: int) -> list[int]:
        middle = self._middle(text, start, end)
        if middle is None:
            return [start, end]
        return self._cuts(text, start, middle)[:-1] + self._cuts(text, middle, end)

    def _learn(self, words: set[str]) -> None:
        new = words.difference(self.words)
        if len(self.words) + len(new) > KEPT_WORDS:
            self.words, new = {"": b""}, words
        new = list(new)
        for start in range(0, len(new), 20_000):
            part = new[start : start + 20_000]
            other = [w for w in part if not w.isascii()] + self._learn_plain([w for w in part if w.isascii()])
            for word, got in zip(other, self.tokenizer.encode_batch(other, add_special_tokens=False)):
                self.words[word] = _tokens(got, 0).tobytes()

    def _learn_plain(self, words: list[str]) -> list[str]:
        """Learn ASCII words, whose places follow from the pieces' lengths; return those that don't fit them."""
        ids = [got.ids for got in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        ends = np.cumsum([0, *map(len, ids)])
        tokens = np.empty(ends[-1], TOKEN)
        tokens["id"] = np.fromiter(chain.from_iterable(ids), np.uint32, ends[-1])
        places = np.concatenate([[0], np.cumsum(self.sizes[tokens["id"]])])
        shift = np.repeat(places[ends[:-1]], np.diff(ends))
        tokens["start"], tokens["end"] = places[:-1] - shift, places[1:] - shift
        fits = np.diff(places[ends]) == np.fromiter(map(len, words), np.int64, len(words))
        data, cuts, odd = tokens.tobytes(), (ends * TOKEN.itemsize).tolist(), []
        for word, a, b, fit in zip(words, cuts, cuts[1:], fits.tolist()):
            if fit:
                self.words[word] = data[a:b]
            else:
                odd.append(word)
        return odd

    def _leaf(self, words: list[str]) -> np.ndarray:
        found = [self.words[w] for w in words]
        tokens = np.frombuffer(bytearray().join(found), TOKEN)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        shift = np.repeat(np.cumsum(sizes) - sizes, np.fromiter(map(len, found), np.int64, len(found)) // TOKEN.itemsize)
        tokens["start"] += shift.astype(np.uint32)
        tokens["end"] += shift.astype(np.uint32)
        return tokens

    def _tree(self, text: str, start: int, end: int, leaves: Iterator[np.ndarray]) -> np.ndarray:
        """The tokens of text[start:end]; their places count from ``start``."""
        middle = self._middle(text, start, end)
        if middle is None:
            return next(leaves)
        left, right = self._tree(text, start, middle, leaves), self._tree(text, middle, end, leaves)
        right["start"] += middle - start
        right["end"] += middle - start
        if self.drops_blanks and (text[middle - 1] in " \n" or text[middle] in " \n"):
            return np.concatenate([left, right])
        return self._join(text[start:end], middle - start, left, right)

    def _join(self, text: str, cut: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        size = 4
        while True:
            near, far = left[-size:], right[:size]
            whole_left, whole_right = len(near) == len(left), len(far) == len(right)
            begin = 0 if whole_left else int(near["start"][0])
            stop = len(text) if whole_right else int(far["end"][-1])
            if not (whole_left or begin <= cut - self.longest_added) or not (whole_right or stop >= cut + self.longest_added):
                size *= 2  # an added token may lie across the cut, and its parts may look like any others
                continue
            if not (_parts_marks(text, begin) and _parts_marks(text, stop)):
                size *= 2
                continue
            window = _tokens(self.tokenizer.encode(text[begin:stop], add_special_tokens=False), begin)
            places = {token: i for i, token in enumerate(window.tolist())}
            # The last token on the left and the window's own last one end at a cut, not at a word's end.
            a = 0 if whole_left else next((i for i, t in enumerate(near[:-1].tolist()) if t in places), None)
            b = len(far) if whole_right else next((i for i, t in reversed(list(enumerate(far.tolist()))) if places.get(t, len(window)) < len(window) - 1), None)
            if a is not None and b is not None:
                first = 0 if whole_left else places[near[a].item()]
                last = len(window) if whole_right else places[far[b].item()]
                if first <= last:
                    return np.concatenate([left[: len(left) - len(near) + a], window[first:last], right[b:]])
            size *= 2


def _parts_marks(text: str, place: int) -> bool:
    """Whether no letter before ``place`` can be joined or change places with one after it."""
    if place <= 0 or place >= len(text) or text[place] < "\u0300":
        return True
    kind = unicodedata.category(text[place])
    return kind[0] != "M" and kind != "Cn" and not "\u1160" <= text[place] <= "\u11ff"  # vowels and ends of Korean syllables


def _words(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


def _tokens(encoding, shift: int) -> np.ndarray:
    tokens = np.empty(len(encoding.ids), TOKEN)
    tokens["id"] = encoding.ids
    places = np.array(encoding.offsets, np.uint32).reshape(-1, 2)
    tokens["start"], tokens["end"] = places[:, 0] + shift, places[:, 1] + shift
    return tokens


_encoders: dict[str, TreeEncoder] = {}


def encoder(tokenizer_json: str) -> TreeEncoder:
    """The worker's encoder for a tokenizer given as JSON; it outlives a task."""
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    if key not in _encoders:
        from tokenizers import Tokenizer

        _encoders.clear()
        _encoders[key] = TreeEncoder(Tokenizer.from_str(tokenizer_json))
    return _encoders[key]


def encode_documents(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: its id, ``ids`` (the whole text's tokens as little-endian 32-bit integers) and ``decoded``.

    ``decoded`` is the text of these tokens in UTF-8.  Both are empty for a null or empty
    text; a null id stays null; repeated rows each give a row.  Nothing is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = encoder(shared.value)
        for part in _parts(batches):
            ids = [np.ascontiguousarray(t["id"]) for t in tree.encode([t or "" for t in part.column(1).to_pylist()])]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([i.tobytes() for i in ids], pa.binary()), pa.array(map(tree.decode, ids), pa.binary())],
                names=["id", "ids", "decoded"],
            )

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(id_column, text_column).mapInArrow(encode, f"id {id_type}, ids binary, decoded binary")
    return rows.withColumnRenamed("id", id_column)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of about SLICE_CHARS bytes of text at a time."""
    from slarisk.llm.arrays import slices

    for batch in batches:
        for part in slices(batch.column(1), SLICE_CHARS):
            yield batch.slice(part.first_row, len(part))
