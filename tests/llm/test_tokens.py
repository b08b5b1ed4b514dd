"""Token counts and BPE encoding against plain versions and the tokenizer itself."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from odd_rows import documents, texts
from tokenizers import Tokenizer

from slarisk.llm.bpe import TreeEncoder, encode_documents
from slarisk.llm.jobs import tokenizer_json
from slarisk.llm.token_counts import count_tokens, rank_scores, with_token_counts


def best_by_trying_all(word: str, scores: dict[str, float]) -> int:
    """The token count of the best segmentation, by recursion over all of them."""
    if not word:
        return 0
    unknown = min(scores.values()) - 10

    def all_from(start: int):
        if start == len(word):
            yield 0.0, 0
        for end in range(start + 1, len(word) + 1):
            piece, size = word[start:end], len(word[start:end].encode())
            steps = [(scores[piece], 1)] if piece in scores else []
            steps += [(size * unknown, size)] if end == start + 1 else []
            for score, tokens in all_from(end) if steps else ():
                for more, n in steps:
                    yield score + more, tokens + n

    return min(all_from(0), key=lambda x: (-round(x[0], 9), x[1]))[1]


def test_counts_match_the_best_of_all_segmentations():
    pick = random.Random(2)
    pieces = list(dict.fromkeys("".join(pick.choices("abc", k=pick.randint(1, 4))) for _ in range(30)))
    scores = rank_scores(pieces)
    words = {"".join(pick.choices("abcdé", k=pick.randint(0, 9))) for _ in range(200)}
    assert count_tokens(words, scores) == {w: best_by_trying_all(w, scores) for w in words}


def test_token_counts_of_odd_texts(spark):
    rows = {r.doc_id: r for r in with_token_counts(documents(spark), {"▁x": -1.0, "▁word": -2.0, "a": -3.0, "b": -3.0, "▁": -4.0}).collect()}
    odd = {t: rows[i] for i, t in enumerate(texts()) if i >= 160}
    assert len(rows) == len(texts())
    assert [(odd[t].n_words, odd[t].n_tokens) for t in (None, "", " \n\t ", "x", "word " * 3000, "ab" * 5000)] == [(0, 0), (0, 0), (0, 0), (1, 1), (3000, 3000), (1, 10001)]


@pytest.mark.parametrize("leaf_chars", [7, 40, 4096])
def test_tree_encoding_equals_the_tokenizer(leaf_chars):
    tokenizer = Tokenizer.from_str(tokenizer_json())
    rows = [t or "" for t in texts()]
    pick = random.Random(4)
    rows += ["".join(pick.choices("thequickbrown'sé12!?", k=2000)), "it's" * 500, "the<|endoftext|>end" * 30]
    plain = tokenizer.encode_batch(rows, add_special_tokens=False)
    tree = TreeEncoder(Tokenizer.from_str(tokenizer_json()), leaf_chars)
    for text, want, got in zip(rows, plain, tree.encode(rows)):
        assert got["id"].tolist() == want.ids, text[:80]
        assert tree.decode(got["id"]).decode() == tokenizer.decode(want.ids, skip_special_tokens=False)


@pytest.mark.parametrize("leaf_chars", [8, 4096])
def test_long_texts_with_combining_marks(leaf_chars):
    tokenizer, pick = Tokenizer.from_str(tokenizer_json()), random.Random(5)
    alphabets = ["e\u0301\u0323", "eq\u0301\u0323\u0315 a", "\u1100\u1161\u11a8a", "\u0995\u09c7\u09be", "\u0323\u0301"]
    rows = ["".join(pick.choices(letters, k=n)) for letters in alphabets for n in (30, 5000, 9000)]
    tree = TreeEncoder(Tokenizer.from_str(tokenizer_json()), leaf_chars)
    for text, got in zip(rows, tree.encode(rows)):
        assert got["id"].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text[:40])


def test_byte_level_tokenizer_round_trip(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        rows = {r.doc_id: r for r in encode_documents(documents(spark), file.read()).collect()}
    for i, text in enumerate(texts()):
        assert rows[i].decoded.decode() == (text or "")
        assert len(np.frombuffer(rows[i].ids, "<u4")) > 0 or not text
