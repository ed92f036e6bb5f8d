"""Aligning the tokens of two tokenisers over the same bytes.

Both tokenisers cut a text into byte ranges.  A token-by-byte incidence matrix
has a row per token and a column per byte.  The product of one tokeniser's
matrix with the other's transpose has an entry for each pair of tokens that
overlap: an overlap link.  Bytes where both end a token cut the text into
groups, the smallest stretches that both spell with whole tokens; the product of
the token-by-group matrices has an entry for each pair that shares a group.
Matrices are compressed sparse rows, and products go row by row after Gustavson.

How often a pair of ids is linked is counted over the corpus.  Texts are taken
in blocks, and a block counts, and later asks for, each of its pairs once, so
neither a common pair nor a long text gathers links in one task.

Null and empty texts have no tokens.  Nor have texts that a tokeniser doesn't
spell byte for byte, such as those that hold its mark for a space.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from event_tally.llm.shingles import portions
from event_tally.session import written

#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A block takes texts of about so many bytes together, one text at least.
BLOCK_BYTES = 16_000_000
#: Bits of a token id within the number of a pair of ids.
ID_BITS = 22


@dataclass(frozen=True)
class Side:
    """One tokeniser: how it encodes texts, and the bytes of each id."""

    encode: Callable[[list[str]], list[list[int]]]
    spelling: list[bytes]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.array([len(s) for s in self.spelling], np.int64)


def _byte_letters() -> dict[str, int]:
    """The byte behind each letter in which byte-level vocabularies write their tokens."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(2)
def byte_level(path: str) -> Side:
    """A byte-level vocabulary (JSON), given each text after a space; special tokens are ordinary text."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    letters, vocabulary = _byte_letters(), stored["model"]["vocab"]
    special = {t["content"] for t in stored.get("added_tokens", ())}
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in stored["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: ids are not in the order of the merges")
    coder = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    spelling = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        spelling[i] = token
    return Side(lambda texts: [coder.encode_ordinary(" " + t) for t in texts], spelling)


@lru_cache(2)
def pieces(path: str) -> Side:
    """A sentencepiece model, which puts a space before each text itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [(i, model.id_to_piece(i)) for i in range(model.get_piece_size())]
    spelling = [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode() for i, name in names]
    return Side(lambda texts: model.encode(texts, num_threads=1), spelling)


def product(starts: np.ndarray, columns: np.ndarray, other_starts: np.ndarray, other_columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of each entry of the product of two 0/1 matrices in compressed sparse rows.

    Each row gathers the rows of the other matrix that its columns name and adds up equal columns.
    """
    widths = np.diff(other_starts)[columns]
    rows = np.repeat(np.repeat(np.arange(len(starts) - 1), np.diff(starts)), widths)
    ends = np.cumsum(widths)
    gathered = other_columns[np.arange(len(rows)) + np.repeat(other_starts[columns] - (ends - widths), widths)]
    keys = rows << 32 | gathered
    if np.any(keys[1:] < keys[:-1]):
        keys = np.sort(keys)
    new = np.flatnonzero(np.concatenate([keys[:1] == keys[:1], keys[1:] != keys[:-1]]))
    return keys[new] >> 32, keys[new] & 0xFFFFFFFF, np.diff(np.append(new, len(keys)))


@dataclass(frozen=True)
class Alignment:
    """The tokens of several texts, one after the other, and the byte offsets where they end."""

    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray

    def overlaps(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of the tokens of each overlap link."""
        size = int(self.a_ends[-1]) if len(self.a_ends) else 0
        bytes_of_a = np.concatenate([[0], self.a_ends])
        token_of_byte = np.repeat(np.arange(len(self.b)), np.diff(self.b_ends, prepend=0))
        rows, columns, _ = product(bytes_of_a, np.arange(size), np.arange(size + 1), token_of_byte)
        return rows, columns

    @cached_property
    def borders(self) -> np.ndarray:
        """Where both end a token: the ends of the groups."""
        return np.intersect1d(self.a_ends, self.b_ends, assume_unique=True)

    def groups(self) -> tuple[np.ndarray, np.ndarray]:
        """The group of each token."""
        return np.searchsorted(self.borders, self.a_ends), np.searchsorted(self.borders, self.b_ends)

    def shared_groups(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of the tokens of each pair in one group; a long group has very many."""
        of_a, of_b = self.groups()
        tokens_of_group = np.searchsorted(of_b, np.arange(len(self.borders) + 1))
        rows, columns, _ = product(np.arange(len(self.a) + 1), of_a, tokens_of_group, np.arange(len(self.b)))
        return rows, columns


def align(texts: list[str | None], one: Side, other: Side) -> tuple[Alignment, np.ndarray, np.ndarray]:
    """The alignment of all texts, and how many tokens of either side each text has."""
    coded = []
    for text, a, b in zip(texts, one.encode([t or "" for t in texts]), other.encode([t or "" for t in texts]), strict=True):
        spelt = b" " + (text or "").encode()
        whole = text and b"".join(map(one.spelling.__getitem__, a)) == spelt == b"".join(map(other.spelling.__getitem__, b))
        coded.append((a, b) if whole else ((), ()))
    n = np.array([(len(a), len(b)) for a, b in coded], np.int64).reshape(-1, 2)
    a, b = (np.fromiter((i for c in coded for i in c[k]), np.int64, n[:, k].sum()) for k in (0, 1))
    return Alignment(a, b, np.cumsum(one.lengths[a]), np.cumsum(other.lengths[b])), n[:, 0], n[:, 1]


def _written_groups(found: Alignment, n_a: np.ndarray, n_b: np.ndarray, digits: np.ndarray) -> Iterator[bytes]:
    """Each text's groups in decimal ids, as in ``1,2|7;3|8,9``."""
    of_a, of_b = found.groups()
    last_a, last_b = (np.diff(g, append=-1) != 0 for g in (of_a, of_b))
    order = np.empty(len(found.a) + len(found.b), object)
    order[np.arange(len(found.a)) + np.searchsorted(of_b, of_a)] = digits[found.a, np.where(last_a, 1, 0)]
    order[np.arange(len(found.b)) + np.searchsorted(of_a, of_b, "right")] = digits[found.b, np.where(last_b, 2, 0)]
    at, parts = 0, order.tolist()
    for n in (n_a + n_b).tolist():
        yield b"".join(parts[at : at + n])[:-1]
        at += n


class _Block:
    """Documents under construction: their measures, and a matrix of documents by pairs of ids."""

    def __init__(self) -> None:
        self.ids: list[pa.Array] = []
        self.measures: list[np.ndarray] = []
        self.digests: list[str] = []
        self.entries, self.pairs, self.counts, self.size = [], [], [], 0

    def add(self, ids: pa.Array, texts: list[str | None], size: int, sides: tuple[Side, Side], digits: np.ndarray) -> None:
        found, n_a, n_b = align(texts, *sides)
        row, column = found.overlaps()
        document = np.repeat(np.arange(len(texts)), n_a)[row]
        keys, counts = np.unique(document << 2 * ID_BITS | found.a[row] << ID_BITS | found.b[column], return_counts=True)
        ends = np.concatenate([[0], found.a_ends])[np.cumsum(n_a)]
        groups = np.diff(np.searchsorted(found.borders, ends, "right"), prepend=0)
        self.measures.append(np.stack([n_a, n_b, groups, np.bincount(document, minlength=len(texts))], axis=1))
        self.digests += [hashlib.sha256(g).hexdigest() if n else "" for g, n in zip(_written_groups(found, n_a, n_b, digits), n_a, strict=True)]
        self.entries.append(np.bincount(keys >> 2 * ID_BITS, minlength=len(texts)))
        self.pairs.append(keys & (1 << 2 * ID_BITS) - 1)
        self.counts.append(counts.astype(np.int32))
        self.ids.append(ids)
        self.size += size

    def batch(self, number: int) -> pa.RecordBatch:
        measures = np.concatenate(self.measures)
        columns = {"doc_id": pa.concat_arrays(self.ids), **{n: pa.array(measures[:, i]) for i, n in enumerate(("n_a", "n_b", "n_groups", "n_links"))}, "groups_sha256": pa.array(self.digests, pa.string())}
        pairs, codes, documents = np.unique(np.concatenate(self.pairs), return_inverse=True, return_counts=True)
        lists = {
            "rows": pa.StructArray.from_arrays([*columns.values()], [*columns]),
            "starts": pa.array(np.concatenate([[0], np.cumsum(np.concatenate(self.entries))]).astype(np.int32)),
            "codes": pa.array(codes.astype(np.int32)), "counts": pa.array(np.concatenate(self.counts)),
            "pairs": pa.array(pairs), "documents": pa.array(documents.astype(np.int32)),
        }
        arrays = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists.values()]
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *arrays], ["shard", *lists])


def _blocks(load: Callable[[], tuple[Side, Side]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = load()
        digits = np.array([[b"%d%s" % (i, end) for end in (b",", b"|", b";")] for i in range(max(len(s.spelling) for s in sides))], object)
        number, block = TaskContext.get().partitionId() << 32, _Block()
        for batch in batches:
            for a, b, data, _ in portions(batch.column(1)):
                if block.ids and block.size + len(data) > BLOCK_BYTES:
                    yield block.batch(number)
                    number, block = number + 1, _Block()
                block.add(batch.column(0)[a:b], batch.column(1)[a:b].to_pylist(), len(data), sides, digits)
        if block.ids:
            yield block.batch(number)

    return blocks


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up, over each document's links, the counts of their pairs and whether those are the highest."""
    for batch in batches:
        for i in range(len(batch)):
            one = {name: batch.column(name)[i].values for name in batch.schema.names}
            entry, times = one["codes"].to_numpy(), one["counts"].to_numpy().astype(np.int64)
            found = one["found"].to_numpy()[entry]
            totals = (np.concatenate([[0], np.cumsum(times * x)]) for x in (found & 1, found >> 1))
            best, count = (np.diff(t[one["starts"].to_numpy()]) for t in totals)
            rows = one["rows"]
            yield pa.RecordBatch.from_arrays([*rows.flatten(), pa.array(best), pa.array(count)], [*(f.name for f in rows.type), "n_best", "count_sum"])


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shard with the array of its values, from rows sorted by shard and place; a row without a place has no value."""
    shard, parts = None, []

    def row() -> pa.RecordBatch:
        values = np.concatenate(parts)
        return pa.RecordBatch.from_arrays([pa.array([shard], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)], ["shard", "found"])

    for batch in batches:
        shards, values, placed = batch.column(0).to_numpy(), batch.column(2).fill_null(0).to_numpy(), batch.column(1).is_valid().to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.diff(shards, prepend=shards[:1] - 1))
        for a, b in zip(starts, np.append(starts[1:], len(shards)), strict=True):
            if parts and shards[a] != shard:
                yield row()
                parts = []
            shard = shards[a]
            parts.append(values[a:b][placed[a:b]])
    if parts:
        yield row()


def _looked_up(shards: DataFrame, counted: DataFrame) -> DataFrame:
    """shard and ``found``: what ``counted`` (pair, found) has for each of its ``pairs``, in their order.

    Every shard gets a row.  A task puts one shard together at a time.
    """
    asked = shards.select("shard", F.posexplode_outer("pairs").alias("place", "pair"))
    answers = asked.join(counted, "pair", "left").select("shard", "place", "found")
    return answers.repartition("shard").sortWithinPartitions("shard", "place").mapInArrow(_gathered, "shard long, found array<long>")


def aligned(docs: DataFrame, load: Callable[[], tuple[Side, Side]]) -> DataFrame:
    """Per document how its tokens of both sides lie against each other.

    ``load`` gives the two tokenisers inside a task.  Returns doc_id, the
    numbers of tokens (n_a, n_b), groups and overlap links, groups_sha256 (of the
    groups' ids as text), n_best (links of the pair that their first id has in most
    documents) and count_sum (over the links: in how many documents their pair is linked).
    """
    ids = docs.schema["doc_id"].dataType.simpleString()
    rows = f"struct<doc_id: {ids}, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string>"
    blocks = written(docs.select("doc_id", "text").mapInArrow(_blocks(load), f"shard long, rows array<{rows}>, starts array<int>, codes array<int>, counts array<int>, pairs array<long>, documents array<int>"), "token_alignment", rows_per_file=1)
    held = blocks.select(F.explode(F.arrays_zip("pairs", "documents")).alias("h")).groupBy(F.col("h.pairs").alias("pair")).agg(F.sum("h.documents").alias("n"))
    # An id has a row for each id of the other side at most.
    highest = F.max("n").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))
    counted = written(held.select("pair", (2 * F.col("n") + (F.col("n") == highest).cast("long")).alias("found")), "token_alignment")
    answers = _looked_up(blocks, counted)
    summed = blocks.select("shard", "rows", "starts", "codes", "counts").join(answers, "shard").drop("shard")
    return summed.mapInArrow(_summed, f"doc_id {ids}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
