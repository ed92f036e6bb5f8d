"""A bigram language model in sharded Elias-Fano tries.

Texts are held in blocks.  Each block sends its distinct words, then its distinct
word pairs, with their training counts, to shards; a shard adds up the counts of
all blocks and answers every block in the order of its request.  So requests are
combined before the shuffle, no task holds the vocabulary, and what is gathered
grows with the corpus.  Pairs travel by context: its name and count once, then its
followers.  A pair with a word that training doesn't have is never asked for.

A shard's pairs form a trie of two levels: sorted contexts, monotone pointers to
their successors, and the sorted successors, all Elias-Fano coded, with
quantised log-probabilities beside them in one memory-mapped file.  A pair is
found by a search for its context and then, within that context's range only,
for its successor.

The probability of a word after another is MIX times its share of the context's
training followers plus 1 - MIX times its add-one share of all tokens; after a
context that training doesn't have, it is that share alone.  Words are
runs of other bytes than white space, A-Z in lower case; each text ends with an
end token, which is all that a null or empty text has.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from event_tally.llm.shingles import mixed, portions, word_hashes
from event_tally.session import written

MIX = 0.15
END, START = np.uint64(1), np.uint64(2)
#: Blocks whose requests one shard answers, on average over all shards.
BLOCKS_PER_SHARD = 4
#: Bytes of text in a block: the more, the fewer words and pairs are asked for twice.
BLOCK_BYTES = 4_000_000
#: A context's followers go to one shard for each so many times that it occurs.
OCCURRENCES_PER_SHARD = 100_000
#: Probabilities are kept as so many steps for each factor of ten.
STEPS = 5000


class EliasFano:
    """A sorted sequence of numbers: low bits as they are, high parts in unary."""

    def __init__(self, low: np.ndarray, high: np.ndarray, bits: int):
        self.low, self.high, self.bits = low, high, bits
        self.ones = np.flatnonzero(np.unpackbits(high))[: len(low)]

    @staticmethod
    def coded(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Low bits, packed high parts and the number of low bits (a multiple of 8) of sorted ``values``."""
        room = int(values[-1]) // max(1, len(values)) if len(values) else 0
        bits = next(b for b in (8, 16, 32, 56) if b >= room.bit_length() - 8 or b == 56)
        kind = {8: np.uint8, 16: np.uint16, 32: np.uint32, 56: np.uint64}[bits]
        tops = (values >> np.uint64(bits)).astype(np.int64)
        unary = np.zeros(int(tops[-1]) + len(values) + 1 if len(values) else 0, bool)
        unary[tops + np.arange(len(values))] = True
        return (values & np.uint64((1 << bits) - 1)).astype(kind), np.packbits(unary), bits

    def at(self, i: np.ndarray) -> np.ndarray:
        return (self.ones[i] - i).astype(np.uint64) << np.uint64(self.bits) | self.low[i].astype(np.uint64)

    def successor(self, wanted: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The first place from ``first`` on, before ``end``, whose number is ``wanted`` or more."""
        first, end = first.copy(), end.copy()
        while (open_ := first < end).any():
            middle = (first + end) // 2
            less = np.zeros(len(wanted), bool)
            less[open_] = self.at(middle[open_]) < wanted[open_]
            first, end = np.where(less, middle + 1, first), np.where(open_ & ~less, middle, end)
        return first


class Trie:
    """Contexts, pointers and successors of one shard, with quantised log-probabilities."""

    def __init__(self, context: np.ndarray, successor: np.ndarray, probability: np.ndarray):
        """Distinct pairs sorted by context and successor."""
        new = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]])) if len(context) else np.empty(0, np.int64)
        place = np.cumsum(np.isin(np.arange(len(context)), new)) - 1
        codes = np.minimum(np.round(-np.log10(probability) * STEPS), 65535).astype(np.uint16)
        levels = [EliasFano.coded(x) for x in (context[new], np.append(new, len(context)).astype(np.uint64), place.astype(np.uint64) << np.uint64(32) | successor)]
        with tempfile.TemporaryFile() as file:
            where = []
            for part in (*(x for low, high, _ in levels for x in (low, high)), codes):
                file.write(b"\0" * (-file.tell() % 8))
                where.append((file.tell(), part.dtype, len(part)))
                file.write(part.tobytes())
            file.flush()
            parts = [np.memmap(file, kind, "r", at, n) if n else np.empty(0, kind) for at, kind, n in where]
        self.contexts, self.pointers, self.successors = (EliasFano(parts[2 * i], parts[2 * i + 1], levels[i][2]) for i in range(3))
        self.codes = parts[6]

    def find(self, context: np.ndarray, successor: np.ndarray) -> np.ndarray:
        """The codes of pairs; 65535 for those that the trie doesn't have."""
        n = len(self.contexts.low)
        at = self.contexts.successor(context, np.zeros(len(context), np.int64), np.full(len(context), n))
        known = at < n
        known[known] = self.contexts.at(at[known]) == context[known]
        at, out = at[known], np.full(len(context), 65535, np.uint16)
        first, end = self.pointers.at(at).astype(np.int64), self.pointers.at(at + 1).astype(np.int64)
        wanted = at.astype(np.uint64) << np.uint64(32) | successor[known]
        place = self.successors.successor(wanted, first, end)
        here = place < end
        here[here] = self.successors.at(place[here]) == wanted[here]
        out[np.flatnonzero(known)[here]] = self.codes[place[here]]
        return out


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows as one row each, named by their first row's number, their texts compressed together."""
    for batch in batches:
        for a, b, data, offsets in portions(batch.column("text"), BLOCK_BYTES):
            part = batch.slice(a, b - a)
            lists = [pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), x) for x in (part.column("doc_id"), part.column("learn"), pa.array(np.diff(offsets)))]
            yield pa.RecordBatch.from_arrays([part.column("row").slice(0, 1), *lists, pa.array([pa.compress(data.tobytes(), "zstd", asbytes=True)])], ["block", "doc_id", "learn", "sizes", "texts"])


class _Tokens:
    """Words, their contexts, texts and training flags of a block."""

    def __init__(self, texts: bytes, sizes: list[int], learn: list[bool]):
        offsets = np.cumsum([0, *sizes])
        data = np.frombuffer(pa.decompress(texts, int(offsets[-1]), "zstd", asbytes=True), np.uint8)
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        words, self.counts = word_hashes(data, offsets)
        self.counts = self.counts + 1
        ends = np.cumsum(self.counts)
        self.words = np.full(ends[-1], END, np.uint64)
        inner = np.ones(len(self.words), bool)
        inner[ends - 1] = False
        self.words[inner] = words
        self.before = np.concatenate([[START], self.words[:-1]])
        self.before[ends - self.counts] = START
        self.text = np.repeat(np.arange(len(sizes)), self.counts)
        self.learn = np.array(learn, bool)[self.text]
        self.distinct, self.place = np.unique(self.words, return_inverse=True)
        _, first, pair = np.unique(mixed(self.before, 5) ^ self.words, return_index=True, return_inverse=True)
        # Pairs of one context lie together, which makes them small when compressed.
        order = np.argsort(self.before[first], kind="stable")
        self.first, self.pair = first[order], np.argsort(order)[pair]


def _dealt(shard: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each shard, the places of its items in their order."""
    order = np.argsort(shard, kind="stable")
    bounds = np.searchsorted(shard[order], np.arange(shards + 1))
    for s in np.flatnonzero(np.diff(bounds)):
        yield int(s), order[bounds[s] : bounds[s + 1]]


def _packed(numbers: np.ndarray) -> bytes:
    return pa.compress(numbers.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, n: int, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, n * np.dtype(kind).itemsize, "zstd", asbytes=True), kind)


def _word_shard(words: np.ndarray, shards: int) -> np.ndarray:
    return (mixed(words, 6) % np.uint64(shards)).astype(np.int64)


def _put_back(shard: np.ndarray, shards: int, answers: dict[int, bytes], kind: type) -> np.ndarray:
    """The answers of all shards in the order of what was asked."""
    out = np.zeros(len(shard), kind)
    for s, places in _dealt(shard, shards):
        out[places] = _unpacked(answers[s], len(places), kind)
    return out


class _Pairs:
    """A block's distinct pairs of words that training has, and the shard of each."""

    def __init__(self, t: _Tokens, answers: list[dict] | None, shards: int):
        #: Training counts of the block's distinct words.
        self.known = _put_back(_word_shard(t.distinct, shards), shards, {a["shard"]: a["answer"] for a in answers or ()}, np.int64)
        before, words = t.before[t.first], t.words[t.first]
        # START comes before each text's first word: its total is the number of texts, END's.
        total = self.known[np.searchsorted(t.distinct, np.where(before == START, END, before))]
        self.asked = np.flatnonzero((total > 0) & (self.known[t.place[t.first]] > 0))
        self.before, self.words, self.total = before[self.asked], words[self.asked], total[self.asked]
        way = self.words % (self.total // OCCURRENCES_PER_SHARD + 1).astype(np.uint64)
        self.shard = (mixed(self.before + mixed(way, 8), 7) % np.uint64(shards)).astype(np.int64)


def _ask_words(shards: int):
    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, *block_texts in zip(*(batch.column(c).to_pylist() for c in ("block", "texts", "sizes", "learn")), strict=True):
                t = _Tokens(*block_texts)
                counts = np.bincount(t.place[t.learn], minlength=len(t.distinct)).astype(np.int64)
                for s, at in _dealt(_word_shard(t.distinct, shards), shards):
                    yield pa.RecordBatch.from_pydict({"shard": [s], "block": [block], "words": [t.distinct[at].tobytes()], "counts": [_packed(counts[at])]})

    return asked


def _count_words(requests: pd.DataFrame) -> pd.DataFrame:
    words = [np.frombuffer(x, np.uint64) for x in requests["words"]]
    distinct, place = np.unique(np.concatenate(words), return_inverse=True)
    totals = np.bincount(place, np.concatenate([_unpacked(x, len(w), np.int64) for x, w in zip(requests["counts"], words, strict=True)]), len(distinct)).astype(np.int64)
    answers = np.split(totals[place], np.cumsum([*map(len, words)])[:-1])
    sums = [int(totals.sum())] + [0] * (len(words) - 1), [int((totals > 0).sum())] + [0] * (len(words) - 1)
    return pd.DataFrame({"block": requests["block"], "shard": requests["shard"], "answer": [*map(_packed, answers)], "tokens": sums[0], "known": sums[1]})


def _ask_pairs(shards: int):
    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, answers, *block_texts in zip(*(batch.column(c).to_pylist() for c in ("block", "answers", "texts", "sizes", "learn")), strict=True):
                t = _Tokens(*block_texts)
                pairs = _Pairs(t, answers, shards)
                counts = np.bincount(t.pair[t.learn], minlength=len(t.first)).astype(np.uint32)[pairs.asked]
                for s, at in _dealt(pairs.shard, shards):
                    before = pairs.before[at]
                    new = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
                    followers = np.diff(np.append(new, len(at))).astype(np.uint32)
                    yield pa.RecordBatch.from_pydict({
                        "shard": [s], "block": [block], "contexts": [before[new].tobytes()], "followers": [_packed(followers)], "totals": [_packed(pairs.total[at[new]])],
                        "words": [(pairs.words[at] >> np.uint64(32)).astype(np.uint32).tobytes()], "counts": [_packed(counts[at])],
                    })

    return asked


def _answer_pairs(requests: pd.DataFrame) -> pd.DataFrame:
    """Build the shard's trie from all requests and look every request up in it."""
    asked = []
    for r in requests.itertuples():
        contexts, words = np.frombuffer(r.contexts, np.uint64), np.frombuffer(r.words, np.uint32)
        followers = _unpacked(r.followers, len(contexts), np.uint32)
        asked.append((np.repeat(contexts, followers), words, _unpacked(r.counts, len(words), np.uint32), np.repeat(_unpacked(r.totals, len(contexts), np.int64), followers)))
    before, words, counts, totals = map(np.concatenate, zip(*asked, strict=True))
    learned = np.flatnonzero(counts)
    order = learned[np.lexsort((words[learned], before[learned]))]
    b, w = before[order], words[order].astype(np.uint64)
    new = np.flatnonzero(np.concatenate([[True], (b[1:] != b[:-1]) | (w[1:] != w[:-1])])) if len(order) else np.empty(0, np.int64)
    together = np.add.reduceat(counts[order].astype(np.float64), new) if len(new) else np.empty(0)
    trie = Trie(b[new], w[new], together / totals[order[new]])
    answers = [_packed(trie.find(x, y.astype(np.uint64))) for x, y, _, _ in asked]
    return pd.DataFrame({"block": requests["block"], "shard": requests["shard"], "answer": answers})


def _score(shards: int, tokens: int, vocabulary: int):
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, answers, pairs, *block_texts in zip(batch.column("doc_id"), *(batch.column(c).to_pylist() for c in ("answers", "pairs", "texts", "sizes", "learn")), strict=True):
                t, n = _Tokens(*block_texts), len(ids.values)
                p = _Pairs(t, answers, shards)
                known, codes = p.known[t.place], np.full(len(t.first), 65535, np.uint16)
                codes[p.asked] = _put_back(p.shard, shards, {a["shard"]: a["answer"] for a in pairs or ()}, np.uint16)
                codes = codes[t.pair]
                base = (known + 1) / (tokens + vocabulary + 1)
                after = np.where(codes < 65535, 10.0 ** (codes / -STEPS), 0)
                context = np.concatenate([[0], known[:-1]])
                context[t.before == START] = known[-1]  # the number of texts, as each ends with END
                mix = np.where(context > 0, MIX, 0)
                sums = [np.bincount(t.text, np.log10(x), n) for x in (base, mix * after + (1 - mix) * base)]
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(t.counts), pa.array(np.bincount(t.text, known > 0, n).astype(np.int64)), pa.array(np.full(n, tokens)), *map(pa.array, sums)],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return scored


def _answered(blocks: DataFrame, answers: DataFrame, name: str) -> DataFrame:
    """``blocks`` with the list of their answers; null where a block asked for nothing."""
    return blocks.join(answers.groupBy("block").agg(F.collect_list(F.struct("shard", "answer")).alias(name)), "block", "left")


def scores(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probabilities of every whole text, learned from the rows where ``learn`` holds.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (add-one word
    model) and score (this model).
    """
    ids = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(learn, F.lit(False)).alias("learn"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = written(rows.mapInArrow(_blocks, f"block long, doc_id array<{ids}>, learn array<boolean>, sizes array<long>, texts binary"), "ngram_model")
    shards = blocks.count() // BLOCKS_PER_SHARD + 1
    asked = blocks.mapInArrow(_ask_words(shards), "shard long, block long, words binary, counts binary")
    words = written(asked.groupBy("shard").applyInPandas(_count_words, "block long, shard long, answer binary, tokens long, known long"), "ngram_model")
    tokens, vocabulary = words.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("known"), F.lit(0))).first()
    # Both uses of this join read the same columns, so the texts are shuffled once.
    blocks = _answered(blocks, words, "answers")
    asked = blocks.mapInArrow(_ask_pairs(shards), "shard long, block long, contexts binary, followers binary, totals binary, words binary, counts binary")
    pairs = asked.groupBy("shard").applyInPandas(_answer_pairs, "block long, shard long, answer binary")
    return _answered(blocks, pairs, "pairs").mapInArrow(_score(shards, tokens, vocabulary), f"doc_id {ids}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
