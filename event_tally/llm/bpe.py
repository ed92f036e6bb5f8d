"""Byte-level BPE encoding and decoding with recursive DuckDB queries.

Spark deals out the documents.  Inside a task each text is split by the
vocabulary's pattern, and every new distinct word goes through a recursive
query: rows ``(word, position, token)`` join the merge table, each word's
leftmost pair of minimum rank is contracted, and a word leaves the recursion
when no pair is left.  An ordered aggregation then gives the word's ids.  A
document's ids are decoded as a whole, by an ordered aggregation of their bytes.

A null text counts as the empty text, which has no tokens.  Repeated rows each
get a row.  Strings that look like special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import pairwise
from threading import Timer

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

#: How texts are cut into words before merging; the commonest kind comes first.
SPLIT_PATTERN = r""" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A task splits this many bytes of text at a time, and encodes so many new words, to bound its memory.
BYTES_AT_ONCE, WORDS_AT_ONCE = 1_000_000, 20_000
#: Distinct words a worker remembers; beyond that it forgets the half that came last, as common words come early.
WORDS_KEPT = 900_000
#: A worker without texts for so many seconds gives its tables back, as it may go on with other work.
IDLE_SECONDS = 2
#: One contraction per step makes a word's cost quadratic; longer ones use a heap.
LONGEST_IN_SQL = 400

#: ``best`` packs the merged token, the pair's position and the position of its second part.
ENCODE_SQL = """
WITH RECURSIVE step(word, pos, token, done) AS (
    SELECT word, pos, token, false FROM start
    UNION ALL
    SELECT word, pos, CASE WHEN pos = best // 1024 % 1024 THEN (best // 1048576)::INTEGER ELSE token END, best IS NULL
    FROM (
        SELECT word, pos, token, min((merged * 1024::BIGINT + pos) * 1024 + after) OVER (PARTITION BY word) AS best
        FROM (SELECT word, pos, token, lead(token) OVER rest AS next, lead(pos) OVER rest AS after
              FROM step WHERE NOT done WINDOW rest AS (PARTITION BY word ORDER BY pos))
        LEFT JOIN merges ON token = first AND next = second)
    WHERE best IS NULL OR pos <> best % 1024
)
SELECT word, list(token ORDER BY pos) AS ids FROM step WHERE done GROUP BY word
"""

KNOWN_SQL = "SELECT number, ids FROM asked JOIN known USING (word)"

DECODE_SQL = """
SELECT row, string_agg(piece, '' ORDER BY pos) AS bytes
FROM tokens JOIN vocabulary USING (token) GROUP BY row
"""


def read_ranks(path: str) -> bytes:
    """The vocabulary file: a line per token, its bytes in base64 and its rank."""
    with open(path, "rb") as f:
        return f.read()


class Coder:
    """One worker's DuckDB tables of a vocabulary, and the words it has encoded."""

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.byte_tokens = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        self.db.execute("CREATE TABLE known (word VARCHAR, ids INTEGER[])")
        self.n_known = 0
        merges = [
            (self.ranks[t[:i]], self.ranks[t[i:]], rank)
            for t, rank in self.ranks.items()
            for i in range(1, len(t))
            if t[:i] in self.ranks and t[i:] in self.ranks
        ]
        first, second, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._table("merges", first=first, second=second, merged=merged)
        # DuckDB's ordered string_agg takes text, so each byte stands as the character of its number.
        self._table("vocabulary", token=np.array([*self.ranks.values()], np.int32), piece=[t.decode("latin-1") for t in self.ranks])

    def _table(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Encode ``words``, which aren't tokens themselves, and remember their ids."""
        raw = [w.encode() for w in words]
        short = [i for i, b in enumerate(raw) if len(b) <= LONGEST_IN_SQL]
        learned = {words[i]: np.array(self._contract_long(b), "<u4").tobytes() for i, b in enumerate(raw) if len(b) > LONGEST_IN_SQL}
        if not short:
            return learned
        sizes = np.array([len(raw[i]) for i in short])
        ends = np.cumsum(sizes)
        self.db.register("start", pa.table({
            "word": np.repeat(np.arange(len(short), dtype=np.int32), sizes),
            "pos": (np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)).astype(np.int32),
            "token": self.byte_tokens[np.frombuffer(b"".join([raw[i] for i in short]), np.uint8)],
        }))
        found = self.db.sql(ENCODE_SQL).to_arrow_table()
        self.db.unregister("start")
        texts = [words[short[i]] for i in found["word"].to_pylist()]
        if self.n_known > WORDS_KEPT:
            self.db.execute(f"CREATE OR REPLACE TABLE known AS SELECT * FROM known LIMIT {WORDS_KEPT // 2}")
            self.n_known = WORDS_KEPT // 2
        self.db.register("learned", pa.table({"word": pa.array(texts, pa.string()), "ids": found["ids"]}))
        self.db.execute("INSERT INTO known SELECT word, ids FROM learned")
        self.db.unregister("learned")
        self.n_known += len(texts)
        return learned | dict(zip(texts, _packed(found["ids"]), strict=True))

    def _ids_of(self, words: set[str]) -> dict[str, bytes]:
        """The ids of each word, from the vocabulary, from memory or by encoding it."""
        ids, asked = {}, []
        for w in words:
            if (token := self.ranks.get(w.encode())) is None:
                asked.append(w)
            else:
                ids[w] = token.to_bytes(4, "little")
        self.db.register("given", pa.table({"number": np.arange(len(asked)), "word": pa.array(asked, pa.string())}))
        # As a table its size is known, so the smaller side of the join is held in memory.
        self.db.execute("CREATE OR REPLACE TEMP TABLE asked AS SELECT * FROM given")
        self.db.unregister("given")
        found = self.db.sql(KNOWN_SQL).to_arrow_table()
        ids |= zip([asked[i] for i in found["number"].to_pylist()], _packed(found["ids"]), strict=True)
        new = [w for w in asked if w not in ids]
        for i in range(0, len(new), WORDS_AT_ONCE):
            ids |= self._learn(new[i : i + WORDS_AT_ONCE])
        return ids

    def _contract_long(self, word: bytes) -> list[int]:
        """The same contraction for one very long word, with a heap of its pairs."""
        end = len(word)
        start_of_next = [*range(1, end + 1)]
        start_of_last = [*range(-1, end - 1)]
        alive = [True] * end

        def pair(i: int):
            j = start_of_next[i]
            if j < end and (rank := self.ranks.get(word[i:start_of_next[j]])) is not None:
                heapq.heappush(heap, (rank, i, j, start_of_next[j]))

        heap: list[tuple[int, int, int, int]] = []
        for i in range(end):
            pair(i)
        while heap:
            _, i, j, k = heapq.heappop(heap)
            if not (alive[i] and start_of_next[i] == j and j < end and alive[j] and start_of_next[j] == k):
                continue
            alive[j] = False
            start_of_next[i] = k
            if k < end:
                start_of_last[k] = i
            pair(i)
            if start_of_last[i] >= 0:
                pair(start_of_last[i])
        return [self.ranks[word[i:start_of_next[i]]] for i in range(end) if alive[i]]

    def code(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, little-endian, 4 bytes each."""
        split = [self.split(t) for t in texts]
        ids = self._ids_of({w for words in split for w in words})
        return [b"".join([ids[w] for w in words]) for words in split]

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """The bytes of each row of ids."""
        sizes = np.array([*map(len, ids)], np.int64)
        flat = np.concatenate([np.empty(0, np.int32), *ids]).astype(np.int32)
        self.db.register("tokens", pa.table({"row": np.repeat(np.arange(len(ids)), sizes), "pos": np.arange(len(flat)), "token": flat}))
        out = [b""] * len(ids)
        for row, text in self.db.sql(DECODE_SQL).fetchall():
            out[row] = text.encode("latin-1")
        self.db.unregister("tokens")
        return out


def _packed(ids: pa.ChunkedArray) -> list[bytes]:
    """Each row's list of ids as little-endian unsigned 32-bit integers."""
    out = []
    for chunk in ids.chunks:
        flat, ends = chunk.values.to_numpy().astype("<u4").tobytes(), (chunk.offsets.to_numpy() * 4).tolist()
        out += [flat[a:b] for a, b in pairwise(ends)]
    return out


_coder = lru_cache(maxsize=1)(Coder)


@contextmanager
def _coding(ranks: bytes) -> Iterator[Coder]:
    """The worker's coder, which stays for the tasks that follow at once."""
    for waiting in _idle:
        waiting.cancel()
    _idle.clear()
    try:
        yield _coder(ranks)
    finally:
        _idle.append(timer := Timer(IDLE_SECONDS, _coder.cache_clear))
        timer.daemon = True
        timer.start()


_idle: list[Timer] = []


def _portions(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about BYTES_AT_ONCE bytes, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = size = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(ends, size + BYTES_AT_ONCE, "right")))
        yield start, end
        start, size = end, ends[end - 1]


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids of every text, and the bytes that they decode to.

    Returns doc_id, ids (binary: little-endian unsigned 32-bit integers) and
    decoded (binary); other columns of ``docs`` are not read.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _coding(ranks.value) as coder:
            for batch in batches:
                for a, b in _portions(batch.column(1)):
                    ids = coder.code([t or "" for t in batch.column(1)[a:b].to_pylist()])
                    decoded = coder.decode([np.frombuffer(x, "<u4") for x in ids])
                    yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, decoded binary")


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id and decoded (binary) from the doc_id and ids that ``encode`` returns; null ids give no bytes."""
    ranks = tokens.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _coding(ranks.value) as coder:
            for batch in batches:
                for a in range(0, batch.num_rows, 200):
                    part = batch.slice(a, 200)
                    texts = coder.decode([np.frombuffer(x or b"", "<u4") for x in part.column(1).to_pylist()])
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.binary())], ["doc_id", "decoded"])

    return tokens.select("doc_id", "ids").mapInArrow(decoded, f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, decoded binary")
