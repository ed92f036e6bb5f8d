"""Encoding against the tokeniser library, and the exact round trip."""

from __future__ import annotations

import base64
import os
import random
import time

import numpy as np
import tiktoken

from event_tally.llm import bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def library_encoding():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(RANKS, "rb"))}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts() -> list[str | None]:
    rng = random.Random(7)
    alphabet = "aaabcdeé '\n\t  ßñ12²½,.!?漢字 ̀😀<|endoftext|>"
    drawn = ["".join(rng.choices(alphabet, k=rng.randrange(80))) for _ in range(300)]
    return [None, "", " ", "\n\n  x", "it's we'll 'd've", "<|endoftext|>", "a\0b", "x" * 5000, "hello" * 300, "word " * 3000, "same", "same", *drawn]


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "kept out", "kept out") for i, t in enumerate(texts)], "doc_id long, text string, ids string, decoded string")
    own = library_encoding()
    coded = bpe.encode(docs, RANKS)
    rows = {r.doc_id: r for r in coded.collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == own.encode_ordinary(t or ""), t
        assert bytes(rows[i].decoded) == (t or "").encode()
    again = {r.doc_id: bytes(r.decoded) for r in bpe.decode(coded, RANKS).collect()}
    assert again == {i: (t or "").encode() for i, t in enumerate(texts)}


def test_no_documents_give_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode(empty, RANKS).count() == 0


def test_ids_stay_the_same_when_words_are_forgotten(monkeypatch):
    monkeypatch.setattr(bpe, "WORDS_KEPT", 60)
    monkeypatch.setattr(bpe, "WORDS_AT_ONCE", 25)
    coder, own, texts = bpe.Coder(bpe.read_ranks(RANKS)), library_encoding(), [t or "" for t in odd_texts()]
    for _ in range(2):
        for i in range(0, len(texts), 40):
            some = texts[i : i + 40]
            assert [np.frombuffer(x, "<u4").tolist() for x in coder.code(some)] == [own.encode_ordinary(t) for t in some]


def test_a_worker_without_texts_gives_its_tables_back(monkeypatch):
    monkeypatch.setattr(bpe, "IDLE_SECONDS", 0.2)
    for _ in range(2):
        with bpe._coding(bpe.read_ranks(RANKS)) as coder:
            time.sleep(0.4)
            assert coder.code(["text"]) and bpe._coder.cache_info().currsize == 1
    time.sleep(1)
    assert bpe._coder.cache_info().currsize == 0
