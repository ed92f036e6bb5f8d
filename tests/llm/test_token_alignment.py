"""Token alignment against brute force with the tokenisers' own libraries."""

from __future__ import annotations

import hashlib
import os
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from event_tally.llm import token_alignment
from event_tally.llm.queries import aligned_tokens, tokenisers
from event_tally.llm.shingles import portions
from event_tally.session import written


def brute_force(rows: list[tuple]) -> dict:
    """Every value of every document, from the definitions."""
    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = token_alignment._byte_letters()
    links, groups, sizes = {}, {}, {}
    for doc, text in rows:
        a = a_side.encode(" " + (text or ""), add_special_tokens=False)
        a = [(i, bytes(letters[c] for c in t)) for i, t in zip(a.ids, a.tokens, strict=True)]
        b = [(i, bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode()) for i in b_side.encode(text or "") for p in [b_side.id_to_piece(i)]]
        spelt = b" " + (text or "").encode()
        if not text or any(b"".join(s for _, s in side) != spelt for side in (a, b)):
            a = b = []
        ends = [np.cumsum([len(s) for _, s in side]).tolist() for side in (a, b)]
        owner = [[k for k, (_, s) in enumerate(side) for _ in s] for side in (a, b)]
        links[doc] = [(a[x][0], b[y][0]) for x, y in sorted({*zip(*owner, strict=True)})]
        borders = sorted({*ends[0]} & {*ends[1]})
        parts = [([], []) for _ in borders]
        for k, (side, end) in enumerate(zip((a, b), ends, strict=True)):
            for (i, _), e in zip(side, end, strict=True):
                parts[bisect_left(borders, e)][k].append(str(i))
        groups[doc] = ";".join("|".join(",".join(ids) for ids in part) for part in parts)
        sizes[doc] = len(a), len(b), len(borders)
    pairs = Counter(p for found in links.values() for p in {*found})
    highest = defaultdict(int)
    for (a, _), n in pairs.items():
        highest[a] = max(highest[a], n)
    return {
        d: (*sizes[d], len(found), sum(pairs[p] == highest[p[0]] for p in found), sum(pairs[p] for p in found), hashlib.sha256(groups[d].encode()).hexdigest() if found else "")
        for d, found in links.items()
    }


def values(rows: list) -> dict:
    return {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in rows}


def test_equals_brute_force(spark, small_tables, odd_tables):
    for folder in (small_tables, odd_tables):
        docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        assert values(aligned_tokens(spark, folder).collect()) == brute_force(docs)


def test_odd_rows_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 50)
    texts = [None, "", " ", "  two  spaces ", "a▁b", "<|endoftext|> <s> <0x41>", "é中\U0001f600 \x00\x01", "tab\tand\nline", "x" * 3000, "same words again"] * 2
    rows = [*enumerate(texts)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id int, text string, n_a int")
    assert values(token_alignment.aligned(docs, tokenisers).collect()) == brute_force(rows)
    assert token_alignment.aligned(docs.limit(0), tokenisers).count() == 0


def test_no_file_holds_two_blocks(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 1)
    monkeypatch.setattr(token_alignment, "portions", lambda texts: portions(texts, 1))
    monkeypatch.setattr(token_alignment, "written", lambda *a, **b: kept.append(written(*a, **b)) or kept[-1])
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(12)], "doc_id long, text string").coalesce(1)
    assert token_alignment.aligned(docs, tokenisers).count() == 12
    assert len(kept[0].inputFiles()) == kept[0].count() == 12


def test_products_of_incidence_matrices():
    rng = np.random.default_rng(2)
    left, right = (rng.random(size) < 0.3 for size in ((20, 30), (30, 25)))
    sparse = [(np.concatenate([[0], np.cumsum(m.sum(axis=1))]), np.nonzero(m)[1]) for m in (left, right)]
    dense = np.zeros((20, 25), int)
    rows, columns, counts = token_alignment.product(*sparse[0], *sparse[1])
    dense[rows, columns] = counts
    assert (dense == left.astype(int) @ right.astype(int)).all()


def test_links_within_a_group():
    found, _, _ = token_alignment.align(["unbelievable spellings", None], *tokenisers())
    of_a, of_b = found.groups()
    assert {*zip(*found.shared_groups(), strict=True)} == {(i, j) for i, x in enumerate(of_a) for j, y in enumerate(of_b) if x == y}
