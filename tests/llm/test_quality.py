"""Measures against a plain count, and the verdicts on labelled and odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

from event_tally.llm import quality
from event_tally.llm.queries import quality_verdicts


def plain_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "\n\n", "a", "a b c d e", "a b c d e a b c d e", "x " * 4000, "é ü\n\né ü\r\n\x0bé ü", "    b"]
    texts += ["".join(rng.choices(["a", "b", " ", " ", "\n", "|", "É", "\t"], k=rng.randrange(120))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, None, "s", "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, kept string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality.judged(docs).collect()}
    assert got == {i: plain_measures(t) for i, t in enumerate(texts)}


def test_labelled_junk_goes_and_clean_documents_stay(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = quality_verdicts(spark, tables).where("NOT base_failed").join(labels, "doc_id").collect()
    clean, junk = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert sum(clean) >= 0.97 * len(clean)
    assert not junk or sum(junk) <= 0.5 * len(junk)


def test_no_documents(spark):
    assert quality.judged(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
