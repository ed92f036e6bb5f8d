"""Removal of repeated byte strings by distributed prefix doubling.

A string's name comes from the names of its two halves, so names of 1, 2, 4, ...
bytes grow to those of HALF and then 2 * HALF bytes.  Sorting every byte position
of a corpus at each length would move many times the corpus, so each window of
2 * HALF bytes is held by one position, where its name of HALF bytes is least.
Equal windows have equal holders at equal distances.

1. Holders' names are counted; a window with a unique holder is unique.
2. The windows of one holder overlap.  Such runs are ranked as a whole: a run that
   occurred before goes entirely.
3. First runs that share a holder's name with other runs meet there with their
   bytes, and are ranked window by window, by pairs of names HALF bytes apart.

All three compare whole names on the executors; what leaves a task grows with
the text and never with the square of a group.  Names have 64 bits.  Earlier
means a smaller doc_id (null last), then an earlier row, then an earlier start.
A null text is empty, and shorter texts than a window lose nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from event_tally.llm.exact_dedup import in_bitmap
from event_tally.llm.shingles import mixed, portions
from event_tally.session import written

HALF = 50
WINDOW = 2 * HALF
#: Bits of the map of holders' names that occur twice or more, and of one part of it.
HOLDER_BITS, PART_BITS = 1 << 27, 1 << 19


def _paired(names: np.ndarray, apart: int) -> np.ndarray:
    """Names of the strings that two equally long ones, ``apart`` bytes from each other, cover."""
    return mixed(names[: len(names) - apart] * np.uint64(0x9E3779B97F4A7C15) ^ names[apart:], apart)


def _half_names(data: np.ndarray) -> np.ndarray:
    """The name of the HALF bytes from each position on."""
    names, length = data.astype(np.uint64), 1
    while 2 * length <= HALF:
        names, length = _paired(names, length), 2 * length
    return _paired(names, HALF - length)


def _holders(names: np.ndarray) -> np.ndarray:
    """For each window, the position in it whose name is least; the first of several."""
    bits = np.uint64(max(1, len(names)).bit_length())
    least, length = names >> bits << bits | np.arange(len(names), dtype=np.uint64), 1
    while 2 * length <= HALF + 1:
        least, length = np.minimum(least[:-length], least[length:]), 2 * length
    apart = HALF + 1 - length
    least = np.minimum(least[: len(least) - apart], least[apart:])
    return (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last window of each holder, the holder's name, and the names of all positions."""
    if len(data) < WINDOW:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
    names = _half_names(data)
    holders = _holders(names)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    windows = np.flatnonzero(text[: len(holders)] == text[WINDOW - 1 :])
    if not len(windows):
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
    held = holders[windows]
    new = np.flatnonzero(np.concatenate([[True], held[1:] != held[:-1]]))
    return windows[new], windows[np.append(new[1:], len(windows)) - 1], names[held[new]], names


def _holder_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in portions(batch.column(0)):
            names, counts = np.unique(_runs(data, offsets)[2], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(counts > 1)], ["name", "often"])


def _frequent(docs: DataFrame) -> np.ndarray:
    """A bitmap, of a fixed size, of the holders' names that occur twice or more."""
    def part(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(PART_BITS, bool)
        bits[rows["bit"].to_numpy()] = True
        return pd.DataFrame({"part": [key[0]], "bits": [np.packbits(bits).tobytes()]})

    names = docs.select("text").mapInArrow(_holder_names, "name long, often boolean").groupBy("name").agg(F.count("*").alias("n"), F.max("often").alias("often"))
    place = F.pmod("name", F.lit(HOLDER_BITS))
    places = names.where("n > 1 OR often").select((place / PART_BITS).cast("int").alias("part"), (place % PART_BITS).cast("int").alias("bit")).distinct()
    table = np.zeros(HOLDER_BITS // 8, np.uint8)
    for row in places.groupBy("part").applyInPandas(part, "part int, bits binary").toLocalIterator():
        table[row.part * PART_BITS // 8 : (row.part + 1) * PART_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return table


def _firsts(rows: pa.Array, ids: pa.Array, text: np.ndarray, run: np.ndarray) -> np.ndarray:
    """Whether a run is the earliest of its name among these, which are in the order of their texts and starts."""
    order = pc.sort_indices(pa.table({"id": ids, "row": rows}), sort_keys=[("id", "ascending"), ("row", "ascending")]).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    earliest = np.argsort(rank[text], kind="stable")
    first = np.zeros(len(run), bool)
    first[earliest[np.unique(run[earliest], return_index=True)[1]]] = True
    return first


def _repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs whose holder's name may occur elsewhere: row, doc_id, start, last, name and run (the name of all its bytes).

    ``again`` is the row if an earlier text or start nearby has the same run, else
    null.  Such runs need not meet the others of their name.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(docs))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in portions(batch.column(2)):
                start, last, name, names = _runs(data, offsets)
                place = (name.view(np.int64) % HOLDER_BITS)
                known = (frequent.value[place // 8] >> (7 - place % 8).astype(np.uint8)) & 1 == 1
                start, last, name = start[known], last[known], name[known]
                # A run has up to HALF + 1 windows: two names of WINDOW bytes, and its length, cover it.
                ends = [names[x] for x in (start, start + HALF, last, last + HALF)] if len(start) else [np.empty(0, np.uint64)] * 4
                run = (last - start).astype(np.uint64)
                for e in ends:
                    run = mixed(run * np.uint64(0xD6E8FEB86659FD93) ^ e, 3)
                text = np.searchsorted(offsets, start, "right") - 1
                rows, ids = batch.column(0)[a:b], batch.column(1)[a:b]
                again = pa.array(~_firsts(rows, ids, text, run))
                rows = rows.take(pa.array(text))
                yield pa.RecordBatch.from_arrays(
                    [rows, ids.take(pa.array(text)), pa.array(start - offsets[text]), pa.array(last - offsets[text]), pa.array(name.view(np.int64)), pa.array(run.view(np.int64)), pc.if_else(again, rows, None)],
                    ["row", "doc_id", "start", "last", "name", "run", "again"],
                )

    return docs.mapInArrow(found, f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, last long, name long, run long, again long")


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each listed run with the bytes that its windows cover."""
    for batch in batches:
        texts = batch.column(2).cast(pa.large_binary())
        runs = [(i, r["start"], r["name"], t[r["start"] : r["last"] + WINDOW]) for i, parts in enumerate(batch.column(3).to_pylist()) for t in [texts[i].as_py()] for r in parts]
        text, start, name, data = zip(*runs, strict=True) if runs else [()] * 4
        text = pa.array(text, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(name, pa.int64()), batch.column(0).take(text), batch.column(1).take(text), pa.array(start, pa.int64()), pa.array(data, pa.binary())], ["name", "row", "doc_id", "start", "data"]
        )


def _met_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that occurred before, neighbours together, from runs (name, row, start, data) in the order of names and places.

    Equal windows have equal holders, so only windows of the last holder's name are kept from batch to batch.
    """
    holder, known = None, np.empty(0, np.uint64)
    for batch in batches:
        if not len(batch):
            continue
        name, row, start = (batch.column(i).to_numpy() for i in range(3))
        data = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8)
        sizes = pc.binary_length(batch.column(3)).to_numpy().astype(np.int64)
        names, many, offsets = _half_names(data), sizes - WINDOW + 1, np.cumsum(sizes) - sizes
        run = np.repeat(np.arange(len(many)), many)
        at = np.arange(len(run)) - np.repeat(np.cumsum(many) - many, many)
        window = mixed(names[offsets[run] + at] * np.uint64(0x9E3779B97F4A7C15) ^ names[offsets[run] + at + HALF], HALF)
        again = np.ones(len(window), bool)
        again[np.unique(window, return_index=True)[1]] = False
        if name[0] == holder:
            again |= np.isin(window, known)
        own = window[name[run] == name[-1]]
        holder, known = name[-1], np.unique(np.concatenate([known, own]) if name[-1] == holder else own)
        found = np.flatnonzero(again)
        new = np.flatnonzero(np.concatenate([[True], (np.diff(found) > 1) | (np.diff(run[found]) > 0)])) if len(found) else found
        first, last = found[new], found[np.append(new[1:], len(found)) - 1] if len(found) else found
        yield pa.RecordBatch.from_arrays([pa.array(row[run[first]]), pa.array(start[run[first]] + at[first]), pa.array(start[run[last]] + at[last])], ["row", "start", "last"])


def _with_lists(docs: DataFrame, parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The texts that may have rows in ``parts``, with the list of these or null, and all other texts."""
    lists = written(parts.groupBy("row").agg(F.collect_list(F.struct(*(c for c in parts.columns if c != "row"))).alias("parts")), "passages")
    marked = docs.withColumn("maybe", in_bitmap(lists.select(F.col("row").alias("digest")))(F.col("row")))
    none = F.lit(None).cast(lists.schema["parts"].dataType).alias("parts")
    columns = "row", "doc_id", "text"
    return marked.where("maybe").join(lists, "row", "left").select(*columns, "parts"), marked.where("NOT maybe").select(*columns, none)


def _cut(text: str | None, parts: list | None) -> tuple[int, int, int, bytes]:
    """Bytes, removed bytes, removed spans, and the bytes that stay."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    edges = np.zeros(len(data) + 1, np.int32)
    for p in parts if parts is not None else ():
        edges[p["start"]] += 1
        edges[p["last"] + WINDOW] -= 1
    gone = np.cumsum(edges[:-1]) > 0
    spans = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(gone) else 0
    return len(data), int(gone.sum()), spans, data[~gone].tobytes()


def _cut_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cut = [_cut(t.as_py(), p.as_py()) for t, p in zip(batch.column(1), batch.column(2), strict=True)]
        columns = [*zip(*cut, strict=True)] or [()] * 4
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """Every row's doc_id, n_bytes, n_removed, n_spans and kept (binary): its text without bytes in windows that occurred before."""
    docs = written(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text")), "passages")
    place = F.col("doc_id").isNull(), "doc_id", "row", "start"
    # A very common run spreads over tasks: only its first in each portion of texts shares a group.
    turn = F.row_number().over(Window.partitionBy("run", "again").orderBy(*place))
    runs = written(_repeated_runs(docs).select("row", "start", "last", "name", (F.col("again").isNotNull() | (turn > 1)).alias("later")), "passages")
    sharing = F.count("*").over(Window.partitionBy("name"))
    open_runs = runs.where("NOT later").withColumn("runs", sharing).where("runs > 1").select("row", "start", "last", "name")
    ids = docs.schema["doc_id"].dataType.simpleString()
    contexts = _with_lists(docs, open_runs)[0].where("parts IS NOT NULL").mapInArrow(_contexts, f"name long, row long, doc_id {ids}, start long, data binary")
    ordered = contexts.repartition("name").sortWithinPartitions("name", *place).select("name", "row", "start", "data")
    again = ordered.mapInArrow(_met_before, "row long, start long, last long")
    cut, whole = _with_lists(docs, runs.where("later").select("row", "start", "last").unionByName(again))
    every = cut.unionByName(whole).select("doc_id", "text", "parts")
    return every.mapInArrow(_cut_all, f"doc_id {ids}, n_bytes long, n_removed long, n_spans long, kept binary")
