"""The filter's promise, and the copies found against a plain grouping."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest

from event_tally.llm import exact_dedup as dedup


@pytest.mark.parametrize("n", [0, 1, 2, 3, 10, 100, 5000, 60000])
def test_filter_holds_every_key_and_few_others(n):
    keys = np.random.default_rng(n).integers(0, 2**63, n + 20000, np.uint64)
    built = dedup.build_filter(keys[:n])
    assert dedup.may_contain(built, keys[:n]).all()
    assert dedup.may_contain(built, keys[n:]).mean() < 0.02
    assert n < 5000 or len(built) < 1.35 * n + 9000


def test_copies_equal_a_plain_grouping(spark):
    texts = ["a b", "a  b", "a\t\nb", " a b", None, "", "c", "c", "c", "long " * 5000, "long  " * 5000, "only"] + ["hot"] * 40
    rows = [(i * 7 % 101, t, "x") for i, t in enumerate(texts)] + [(3000, "only", "x"), (3000, "only", "x"), (None, "c", "x"), (None, "n", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    for split in (dedup.older_half(docs), docs.doc_id < 0, docs.doc_id >= 0):
        got = dedup.find_copies(docs, split).collect()
        assert len(got) == len(rows)
        assert sum(r.kept for r in got) == len(groups)
        expected = {i: (min((j for j in ids if j is not None), default=None), len(ids)) for ids in groups.values() for i in ids if i is not None}
        assert {r.doc_id: (r.keep_id, r.group_size) for r in got if r.doc_id is not None} == expected
        assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert dedup.find_copies(docs, dedup.older_half(docs)).count() == 0


def test_one_row_of_each_text_stays_with_all_its_columns(spark):
    rows = [(1, "a b", 1, 1), (2, "a  b", 2, 2), (None, "a b", 3, 3), (None, "n", 4, 4), (None, "n", 5, 5), (3, None, 6, 6), (4, "", 7, 7), (5, "c", 8, 8), (5, "c", 8, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key long, maybe long")
    left = dedup.keep_first(docs, docs.doc_id < 3)
    assert left.columns == docs.columns
    got = left.collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in got) == [(0, "n"), (1, "a b"), (3, ""), (5, "c")]
    assert {tuple(r) for r in got} <= {*rows}
