"""The filter audit against brute-force SQL, and the matrix behind it against plain counting."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import duckdb
import pandas as pd

from event_tally.llm import filter_audit
from event_tally.llm.queries import filter_interactions
from event_tally.session import written

SQL = (Path(filter_audit.__file__).parent / "filter_interactions.sql").read_text()


def expected(documents: pd.DataFrame, labels: pd.DataFrame) -> list[tuple]:
    con = duckdb.connect()
    con.register("documents", documents)
    con.register("labels", labels)
    return sorted(con.execute(SQL).fetchall())


def test_equals_brute_force(spark, tables, odd_tables):
    for folder in (tables, odd_tables):
        got = sorted(tuple(r) for r in filter_interactions(spark, folder).collect())
        assert got == expected(pd.read_parquet(f"{folder}/documents.parquet"), pd.read_parquet(f"{folder}/labels.parquet"))


def test_odd_rows(spark):
    plain = " ".join(f"w{i}" for i in range(100))
    rows = [(1, plain, "en"), (2, plain, "en"), (3, plain, None), (4, None, "en"), (5, "", "en"), (6, "A B & C " * 200_000, "de"), (7, " \x0b\t ", "")]
    docs = pd.DataFrame(rows, columns=["doc_id", "text", "lang"])
    labels = pd.DataFrame({"doc_id": [1, 1, 2, 6], "quality": [1, 0, 1, None], "toxic": [0, 0, 1, 1]}).astype("Int64")
    failed = filter_audit.failures(spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, n_words int, digest string"))
    got = filter_audit.interactions(failed, spark.createDataFrame([(1, 1, 0), (1, 0, 0), (2, 1, 1), (6, None, 1)], "doc_id long, quality int, toxic int"))
    assert sorted(tuple(r) for r in got.collect()) == expected(docs, labels)
    assert got.where("part = 'en'").count() == 600


def test_without_documents_there_is_no_row(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.interactions(filter_audit.failures(docs), labels).count() == 0


def test_matrix_needs_no_other_import():
    # Workers that use Arrow alone have imported nothing else.
    code = "import pyarrow as pa; from event_tally.llm import term_matrix as t; print(t._renumbered.__globals__['pc'].sum(pa.array([1, 2])))"
    assert subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout == "3\n"
