"""How document filters interact: what each removes alone, after others, and in every order.

Five filters judge whole texts: A too few words, B too few distinct words, C too
many capitals, D a symbol of markup or code, E a copy of an earlier text.  Word
counts come from the rows of the document-term matrix.  Documents that fail the
same filters behave alike, so the orders are worked out on counts of such
patterns, never on documents.

A null text is empty.  A document without doc_id comes after all others, so it
is a copy if any other has its text.  Documents without a row in ``labels`` are
neither good nor toxic.  Without documents there is no row.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from event_tally.llm.term_matrix import row_totals, term_matrix
from event_tally.session import written

FILTERS = "ABCDE"
#: A: fewest words.  B: fewest distinct words in 100.  C: most capitals in 100 characters.
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 100, 80, 10
SYMBOLS = "[#$%&*|]"
_ORDERS = ["".join(p) for p in permutations(FILTERS)]


def failures(docs: DataFrame) -> DataFrame:
    """doc_id, lang and, for each filter, whether the document fails it (columns A to E)."""
    text = F.coalesce("text", F.lit(""))
    capitals = 100 * F.regexp_count(text, F.lit("[A-Z]")) > MOST_CAPITALS * F.length(text)
    looks = docs.select("text", "doc_id", "lang", capitals.alias("c"), text.rlike(SYMBOLS).alias("d"), F.unhex(F.sha2(text, 256)).alias("digest"))
    matrix, _ = term_matrix(looks, "doc_id", "lang", "c", "d", "digest")
    judged = written(row_totals(matrix), "filter_audit")
    first = judged.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id")).alias("f"))
    first = first.select(F.col("digest").alias("first_digest"), F.col("f.doc_id").alias("first_id"))
    # By document and text, not by text alone: the copies of one text spread over all tasks.
    met = judged.join(first, (F.col("digest") == F.col("first_digest")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
    return met.select(
        "doc_id", "lang",
        (F.col("n_words") < LEAST_WORDS).alias("A"), (100 * F.col("n_distinct") < LEAST_DISTINCT * F.col("n_words")).alias("B"),
        F.col("c").alias("C"), F.col("d").alias("D"), F.col("first_digest").isNull().alias("E"),
    )


def interactions(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """What each step of each order of the filters does, per language.

    Counts documents: ``kept`` after the step, ``removed`` by it, ``redundant``
    (fail its filter but were gone), ``unique_fails`` (fail no other filter),
    ``good_lost`` and ``toxic_lost`` (of the removed ones), and ``shapley``, what
    its filter removes over all orders together.
    """
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    bits = [F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(FILTERS)]
    pattern = sum(bits[1:], bits[0]).alias("pattern")
    alike = (
        failed.join(known, "doc_id", "left")
        .groupBy(F.coalesce("lang", F.lit("")).alias("part"), pattern, F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
        .agg(F.count("*").alias("n"))
    )
    steps = F.explode(F.transform(F.lit(_ORDERS), lambda order: F.struct(order.alias("filter_order"))))
    step = F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step")
    laid = alike.select("*", steps.alias("o")).select("*", "o.filter_order", step)

    def fails(filters: F.Column) -> F.Column:
        """How many of the named filters the pattern fails."""
        return F.bit_count(F.col("pattern").bitwiseAND(_mask(filters)))

    def _mask(filters: F.Column) -> F.Column:
        found = [F.when(F.contains(filters, F.lit(f)), 1 << i).otherwise(0) for i, f in enumerate(FILTERS)]
        return sum(found[1:], found[0])

    laid = laid.withColumn("now", fails(F.substr("filter_order", "step", F.lit(1))) > 0)
    laid = laid.withColumn("gone", fails(F.substr("filter_order", F.lit(1), F.col("step") - 1)) > 0)
    laid = laid.withColumn("fails", F.bit_count("pattern"))

    def count(which: F.Column, name: str) -> F.Column:
        return F.sum(F.when(which, F.col("n")).otherwise(0)).alias(name)

    now, gone = F.col("now"), F.col("gone")
    return laid.groupBy("part", "filter_order", "step").agg(
        count(~now & ~gone, "kept"), count(now & ~gone, "removed"), count(now & gone, "redundant"), count(now & (F.col("fails") == 1), "unique_fails"),
        count(now & ~gone & F.col("good"), "good_lost"), count(now & ~gone & F.col("toxic"), "toxic_lost"),
        # Of the filters that a document fails, each comes first in an equal share of the orders.
        F.sum(F.when(now, F.col("n") * F.lit(len(_ORDERS)) / F.col("fails")).otherwise(0)).cast("long").alias("shapley"),
    )
