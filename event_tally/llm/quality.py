"""Quality rules whose cutoffs follow each language and source.

Every text is measured once.  Mergeable quantile sketches of the measures, one
for each language and source, give that group's own bounds; a group with few
documents takes those of its language, whose sketches are merged, or of all.
Documents join their group's bounds and must lie within all of them.

A null text has no words; a null language or source is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from event_tally.session import written

WHITE = r"[\x20\x09-\x0D]"
WHITE_CHARS = " \t\n\x0b\f\r"
WINDOW = 5
#: A group of fewer documents takes the bounds of a larger one.
LEAST_GROUP = 100
#: Bounds lie so many interquartile ranges outside the quartiles.
REACH = 4.0
#: Measures with bounds, and the least range that their bounds allow around the quartiles.
MEASURES = {"mark_share": 0.02, "capital_share": 0.1, "repeat_share": 0.1, "word_length": 2.0}


def _without(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "")


def words_of(text: Column) -> Column:
    """The words of a text, runs of other characters than white space."""
    return F.filter(F.split(text, WHITE + "+"), lambda w: w != "")


def _repeated_words(hashes: str, windows: str) -> Column:
    """How many words lie in windows that occur twice or more.

    Only a text that repeats a window at all sorts its windows.
    """
    sql = f"""
    CASE WHEN size(array_distinct({windows})) = size({windows}) THEN 0L ELSE
      aggregate(
        sort_array(flatten(transform(
          array(sort_array(transform({windows}, (x, i) -> struct(x AS x, i AS i)))),
          s -> filter(transform(s, (e, k) ->
            CASE WHEN e.x = get(s, k - 1).x OR e.x = get(s, k + 1).x THEN e.i END), i -> i IS NOT NULL)))),
        struct(0L AS n, 0L AS next),
        (a, i) -> struct(a.n + i + {WINDOW} - greatest(a.next, CAST(i AS BIGINT)) AS n, CAST(i + {WINDOW} AS BIGINT) AS next),
        a -> a.n) END"""
    return F.expr(sql)


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the measures of every whole text."""
    text = F.coalesce("text", F.lit(""))
    hashed = docs.select(
        "doc_id", "lang", "source", text.alias("text"), F.transform(words_of(text), lambda w: F.xxhash64(w)).alias("h"),
        F.filter(F.split(text, "\n"), lambda line: F.length(_without(line, WHITE_CHARS)) > 0).alias("lines"),
    )
    windows = F.when(F.size("h") < WINDOW, F.expr("array()").cast("array<bigint>")).otherwise(
        F.expr(f"transform(sequence(0, greatest(size(h) - {WINDOW}, 0)), i -> xxhash64({', '.join(f'get(h, i + {k})' for k in range(WINDOW))}))")
    )
    counted = hashed.withColumn("windows", windows).select(
        "doc_id", "lang", "source", F.size("h").cast("long").alias("n_words"),
        F.length(_without(F.col("text"), WHITE_CHARS)).cast("long").alias("word_chars"),
        (F.length("text") - F.length(_without(F.col("text"), "#*$%&|<>"))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words("h", "windows").cast("long").alias("n_repeat_words"),
        (F.length("text") - F.length(_without(F.col("text"), "#*$%&|<>!=+~^_@{}[]\\"))).alias("marks"),
        (F.length("text") - F.length(F.regexp_replace("text", r"\p{Lu}+", ""))).alias("capitals"),
    )
    chars, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return counted.select(
        "*", (F.col("marks") / chars).alias("mark_share"), (F.col("capitals") / chars).alias("capital_share"),
        (F.col("n_repeat_words") / words).alias("repeat_share"), (F.col("word_chars") / words).alias("word_length"),
        ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed"),
    ).drop("marks", "capitals")


def _bounds(sketches: DataFrame, keys: list[str], label: str) -> DataFrame:
    """Lower and upper bound of each measure by ``keys``, from merged sketches."""
    merged = sketches.groupBy(*keys).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES))
    bounds = []
    for m, least in MEASURES.items():
        low, high = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (0.25, 0.75))
        reach = REACH * (high - low) + least
        bounds.append(F.struct((low - reach).alias("low"), (high + reach).alias("high")).alias(m))
    return merged.where(F.col("n") >= (LEAST_GROUP if keys else 0)).select(*keys, F.struct(*bounds).alias(label))


def judged(docs: DataFrame) -> DataFrame:
    """The measures of every document, base_failed and kept."""
    rows = written(measured(docs).withColumns({f"_{c}": F.coalesce(F.to_json(F.struct(c)), F.lit("")) for c in ("lang", "source")}), "quality")
    sketches = written(
        rows.where("NOT base_failed").groupBy("_lang", "_source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)), "quality"
    )
    groups = sketches.select("_lang", "_source")
    everywhere = _bounds(sketches, [], "all_bounds").withColumn("_any", F.lit(1))
    bounds = (
        groups.withColumn("_any", F.lit(1)).join(everywhere, "_any", "left")
        .join(_bounds(sketches, ["_lang"], "lang_bounds"), "_lang", "left")
        .join(_bounds(sketches, ["_lang", "_source"], "own_bounds"), ["_lang", "_source"], "left")
        .select("_lang", "_source", F.coalesce("own_bounds", "lang_bounds", "all_bounds").alias("bounds"))
    )
    within = F.lit(True)
    for m in MEASURES:
        within &= F.col(m).between(F.col(f"bounds.{m}.low"), F.col(f"bounds.{m}.high"))
    return rows.join(bounds, ["_lang", "_source"], "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False))).drop("_lang", "_source", "bounds")
