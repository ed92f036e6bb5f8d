"""Bag similarities and signatures against brute force, and the classes of planted copies."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

import corpus_pipeline
from event_tally.llm import near_dedup, shingles


def bag(text: str | None) -> Counter:
    words = (text or "").encode().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def jaccard(a: str | None, b: str | None) -> float:
    x, y = bag(a), bag(b)
    return (x & y).total() / (x | y).total()


def made_up_texts(rng: random.Random) -> list[str | None]:
    """Made-up texts: originals, copies with a few changed words, repeated lines and odd ones."""
    words = ["".join(rng.choices("abcdeé", k=rng.randrange(1, 7))) for _ in range(400)]
    texts: list[str | None] = [None, "", " \n", "one", "one", "one two", "a b c d", "a b c d e", "so so so so so so so so", "a\tb c  d e"]
    for _ in range(25):
        original = rng.choices(words, k=rng.randrange(60, 300)) + ["same", "line"] * rng.randrange(9)
        texts.append(" ".join(original))
        for _ in range(rng.randrange(6)):
            copy = original[:]
            for _ in range(rng.randrange(1, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts


def test_similarities_equal_brute_force():
    texts = made_up_texts(random.Random(1))
    pairs = [(a, b) for a in texts[:40] for b in texts[:40]]
    got = shingles.similarities(*(pa.array(x, pa.string()) for x in zip(*pairs, strict=True)))
    assert np.allclose(got, [jaccard(a, b) for a, b in pairs])


def test_similarities_of_pairs_of_rows_equal_brute_force(monkeypatch):
    texts = made_up_texts(random.Random(4))
    monkeypatch.setattr(shingles, "BYTES_AT_ONCE", 2000)
    monkeypatch.setattr(shingles, "ENTRIES_AT_ONCE", 300)
    one, other = np.array([(i, j) for i in range(40) for j in range(40) if (i + j) % 3]).T
    got = shingles.similarities_within(pa.array(texts, pa.string()), one, other)
    assert np.allclose(got, [jaccard(texts[i], texts[j]) for i, j in zip(one, other, strict=True)])
    assert not len(shingles.similarities_within(pa.array(texts), one[:0], other[:0]))


def test_registers_agree_with_the_probability_of_the_similarity():
    texts = made_up_texts(random.Random(2))
    _, n, data, offsets = next(shingles.portions(pa.array(texts, pa.string())))
    keys, counts, _ = shingles.bags(data, offsets)
    registers = near_dedup.signatures(keys, counts, n)
    errors = [(registers[i] == registers[j]).mean() - jaccard(texts[i], texts[j]) for i in range(n) for j in range(i)]
    assert abs(np.mean(errors)) < 0.01 and np.max(np.abs(errors)) < 0.35


def test_classes_equal_brute_force_components(spark):
    texts = made_up_texts(random.Random(3))
    texts += [texts[12]] * 30
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(12, texts[12], "x"), (None, "alone", "x")], "doc_id long, text string, key string")
    first = [*range(len(texts))]
    for i in range(len(texts)):
        for j in range(i):
            if first[i] != first[j] and jaccard(texts[i], texts[j]) >= near_dedup.THRESHOLD:
                low, high = sorted((first[i], first[j]))
                first = [low if x == high else x for x in first]
    got = near_dedup.near_classes(docs).collect()
    assert len(got) == len(texts) + 2
    assert {r.doc_id: r.class_id for r in got if r.doc_id is not None} == dict(enumerate(first))
    kept = near_dedup.keep_first(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*first, None}


def test_a_large_group_of_edited_copies_is_one_class(spark):
    """Made-up copies that are each like their original, but not like each other."""
    rng = random.Random(5)
    original = [f"w{rng.randrange(10**6)}" for _ in range(260)]
    texts = [" ".join(original)]
    for i in range(1000):
        copy = original[:]
        for at in rng.sample(range(5, 255, 10), 4):
            copy[at] = f"edit{i}"
        texts.append(" ".join(copy))
    assert min(jaccard(texts[0], t) for t in texts) > near_dedup.THRESHOLD > jaccard(texts[1], texts[2])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.class_id, r.class_size) for r in near_dedup.near_classes(docs).collect()} == {(0, len(texts))}


def test_copies_of_copies_equal_brute_force_components(spark):
    """Made-up texts that each change an earlier one, so no text is like most of the others."""
    rng = random.Random(6)
    texts = [[f"w{rng.randrange(10**6)}" for _ in range(200)]]
    for i in range(150):
        texts.append(rng.choice(texts)[:])
        for at in rng.sample(range(200), rng.choice([3, 3, 12])):
            texts[-1][at] = f"edit{i}"
    texts = [" ".join(t) for t in texts]
    first = [*range(len(texts))]
    for i in range(len(texts)):
        for j in range(i):
            if first[i] != first[j] and jaccard(texts[i], texts[j]) >= near_dedup.THRESHOLD:
                low, high = sorted((first[i], first[j]))
                first = [low if x == high else x for x in first]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_dedup.near_classes(docs).collect()} == dict(enumerate(first))


def test_every_pair_in_a_crowd_of_related_texts_is_found(spark, monkeypatch):
    """Made-up texts that are all somewhat alike, and forty pairs among them that are near-duplicates."""
    monkeypatch.setattr(near_dedup, "BLOCK", 100)
    rng = random.Random(7)
    original = [f"w{rng.randrange(10**6)}" for _ in range(300)]

    def edited(words: list[str], places: list[int]) -> list[str]:
        words = words[:]
        for at in places:
            words[at] = f"edit{rng.randrange(10**9)}"
        return words

    texts = []
    for i in range(400):
        places = rng.sample(range(5, 295, 5), 6)
        texts.append(edited(original, places))
        if i < 40:
            texts.append(edited(texts[-1], places))
    rng.shuffle(texts)
    texts = [" ".join(t) for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sizes = Counter(r.class_size for r in near_dedup.near_classes(docs).collect())
    assert sizes == {1: 360, 2: 80}
    assert corpus_pipeline.without_near_copies(spark, docs, "").count() == 400


def test_no_documents(spark):
    assert near_dedup.near_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bags_of_few_cells_are_held_at_once(monkeypatch):
    """Pairs of 60 cells with made-up texts, each cell's texts apart from the others'."""
    rng, read = random.Random(5), []
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=400)) for _ in range(60)]
    rows = pa.array([t + end for t in texts for end in ("", " end", " " + t)])
    cell, one = np.repeat(np.arange(60), 3), np.arange(0, 180, 3)
    pairs = np.concatenate([one, one]), np.concatenate([one + 1, one + 2])
    compare = near_dedup.shingles.similarities_within
    monkeypatch.setattr(near_dedup, "CELLS_BYTES", 50_000)
    monkeypatch.setattr(near_dedup.shingles, "similarities_within", lambda t, a, b: read.append(len({*a, *b})) or compare(t, a, b))
    assert near_dedup._near_in_cells(rows, cell, *pairs).tolist() == [True] * 60 + [False] * 60
    assert sum(read) == 180 and max(read) < 30
