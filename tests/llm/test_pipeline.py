"""The corpus stages one after the other on the small tables."""

from __future__ import annotations

import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

import corpus_pipeline
from event_tally.llm.queries import documents


def test_every_stage_keeps_its_promise(spark, tables):
    docs = first = documents(spark, tables)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.written(stage(spark, docs, tables), "test")
        assert after.columns == first.columns
        if name == "exact dedup":
            assert after.count() == after.select("text").distinct().count() < docs.count()
        elif name == "mixing":
            assert 0.8 * docs.count() < after.count() < 1.2 * docs.count()
            assert after.select("doc_id").distinct().count() > 0.8 * docs.count()
        else:
            assert 0.7 * docs.count() < after.count() < docs.count()
        docs = after
    assert corpus_pipeline.STAGES[-1][1](spark, docs, tables).count() == docs.count()


def test_stages_take_odd_tables(spark, odd_tables):
    """Nulls, repeated rows and empty tables go through every stage."""
    docs = documents(spark, odd_tables)
    for rows in (docs.limit(0), docs):
        for _, stage in corpus_pipeline.STAGES:
            rows = corpus_pipeline.written(stage(spark, rows, odd_tables), "test")
    assert rows.where("text_sha256 IS NULL").count() == 0 < rows.count()
