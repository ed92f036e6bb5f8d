"""Scores against a plain bigram model, the trie against a dictionary, and odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from event_tally.llm import ngram_model as lm


def words(text: str | None) -> list[str]:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", low), "</s>"]


def test_scores_equal_a_plain_model(spark):
    rng = random.Random(4)
    texts = [None, "", " ", "A a É é", "word " * 3000, "tick tock tick talk " * 60_000] + [" ".join(rng.choices(["The", "cat", "sat", "Äh", "x,", "y"], k=rng.randrange(60))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string").repartition(6)
    train = [words(t) for i, t in enumerate(texts) if i % 3]
    one = Counter(w for t in train for w in t)
    two = Counter(p for t in train for p in zip(["<s>", *t], t, strict=False))
    total, one["<s>"] = one.total(), len(train)
    room = total + len(one)  # "<s>" isn't a token; the place it takes is that of unknown words
    rows = lm.scores(docs, docs.doc_id % 3 != 0).collect()
    assert len(rows) == len(texts)
    for r in rows:
        t = words(texts[r.doc_id])
        base = [(one[w] + 1) / room for w in t]
        mix = [lm.MIX * two[p] / one[p[0]] + (1 - lm.MIX) * b if one[p[0]] else b for p, b in zip(zip(["<s>", *t], t, strict=False), base, strict=False)]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(one[w] > 0 for w in t), total)
        assert math.isclose(r.base_score, sum(map(math.log10, base)), rel_tol=1e-9)
        assert math.isclose(r.score, sum(map(math.log10, mix)), rel_tol=1e-3), (r, t[:9])


def test_trie_finds_every_pair_and_no_other():
    rng = np.random.default_rng(1)
    pairs = np.unique(np.stack([rng.integers(0, 300, 4000) * 2**54, rng.integers(0, 2**32, 4000)]), axis=1).astype(np.uint64)
    chance = rng.random(pairs.shape[1]) * 0.99 + 0.01
    trie = lm.Trie(*pairs, chance)
    assert np.allclose(10.0 ** (-trie.find(*pairs).astype(float) / lm.STEPS), chance, rtol=1e-3)
    assert (trie.find(pairs[0] + np.uint64(1), pairs[1]) == 65535).all() and (trie.find(pairs[0], pairs[1] ^ np.uint64(2**31)) == 65535).mean() > 0.99


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert sorted(tuple(r) for r in lm.scores(docs, docs.doc_id > 5).collect()) == [(1, 3, 0, 0, 0.0, 0.0), (2, 1, 0, 0, 0.0, 0.0)]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lm.scores(docs, docs.doc_id > 0).count() == 0
