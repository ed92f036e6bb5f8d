"""Bags of word shingles of many texts at once, as sorted arrays of hashes.

Words are runs of other bytes than ``[\\x20\\x09-\\x0D]``.  A text of fewer words
than a shingle has one shingle of all its words; a null or empty text has the
shingle of no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5
#: Texts are taken together up to this many bytes, one text at least.
BYTES_AT_ONCE = 400_000
#: Bags that one text is compared with are taken together up to so many distinct shingles, one bag at least.
ENTRIES_AT_ONCE = 500_000
_BASE = 0xD6E8FEB86659FD93
_FINGERPRINT = np.uint64((1 << 48) - 1)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, np.uint64)


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A 64-bit finaliser, another one for each salt."""
    x = x + np.uint64((salt * 2 + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % 2**64, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts ``data[offsets[i]:offsets[i + 1]]``, and each text's number of words."""
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    border = np.ones(len(data) + 1, bool)  # a text or white space begins or ends here
    border[1:-1] = space[1:] | space[:-1]
    border[offsets] = True
    starts, ends = ~space & border[:-1], ~space & border[1:]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(_BASE, len(data)), out=total[1:])
    inverse = _powers(pow(_BASE, -1, 2**64), len(data) + 1)
    return mixed((total[last] - total[first]) * inverse[first]), np.diff(np.searchsorted(first, offsets))


def portions(texts: pa.Array, size: int = BYTES_AT_ONCE) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and last row, bytes and offsets of runs of rows of about ``size`` bytes; a null is empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + size, "right")) - 1)
        b = min(b, a + 60_000, len(texts))
        yield a, b, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        a = b


def bags(data: np.ndarray, offsets: np.ndarray, words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles: row << 48 | a 48-bit hash, in order; how often; and shingles by row."""
    hashes, counts = word_hashes(data, offsets)
    room = np.maximum(counts, words)
    padded = np.zeros(room.sum(), np.uint64)
    padded[np.arange(len(hashes)) + np.repeat(np.cumsum(room - counts) - (room - counts), counts)] = hashes
    many = len(padded) - words + 1
    shingles = np.zeros(many, np.uint64)
    for i, power in enumerate(_powers(_BASE, words)):
        shingles += padded[i : i + many] * power
    row = np.repeat(np.arange(len(room)), room)[:many]
    whole = np.arange(many) + words <= np.cumsum(room)[row]
    keys = np.sort(row[whole].astype(np.uint64) << np.uint64(48) | (mixed(shingles[whole]) & _FINGERPRINT))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[new], np.diff(np.append(new, len(keys))), room - words + 1


def similarities(one: pa.Array, other: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the bags of two columns of texts, row by row."""
    out = np.zeros(len(one))
    for a, b, data, offsets in portions(one):
        keys, counts, sizes = bags(data, offsets)
        for c, d, data2, offsets2 in portions(other[a:b]):
            keys2, counts2, sizes2 = bags(data2, offsets2)
            keys2 += np.uint64(c) << np.uint64(48)
            place = np.minimum(np.searchsorted(keys, keys2), len(keys) - 1)
            shared = np.where(keys[place] == keys2, np.minimum(counts[place], counts2), 0)
            common = np.bincount((keys2 >> np.uint64(48)).astype(np.int64), shared, b - a)[c:d]
            out[a + c : a + d] = common / (sizes[c:d] + sizes2 - common)
    return out


def similarities_within(texts: pa.Array, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of many pairs of rows of ``texts``; each text's bag is made once."""
    used, place = np.unique(np.concatenate([one, other]), return_inverse=True)
    if not len(used):
        return np.empty(0)
    made = [(bags(data, offsets), b - a) for a, b, data, offsets in portions(texts.take(pa.array(used)))]
    counts, sizes = (np.concatenate([bag[i] for bag, _ in made]) for i in (1, 2))
    ends = np.cumsum(np.concatenate([np.bincount((bag[0] >> np.uint64(48)).astype(np.int64), minlength=n) for bag, n in made]))
    starts = np.concatenate([[0], ends[:-1]])
    names, items = np.unique(np.concatenate([bag[0] & _FINGERPRINT for bag, _ in made]), return_inverse=True)
    one, other = place[: len(one)], place[len(one) :]
    order, weights, common = np.argsort(one, kind="stable"), np.zeros(len(names), np.int64), np.zeros(len(one), np.int64)
    for pairs in np.split(order, np.flatnonzero(np.diff(one[order])) + 1):
        own = slice(starts[one[pairs[0]]], ends[one[pairs[0]]])
        weights[items[own]] = counts[own]
        lengths = (ends - starts)[other[pairs]]
        parts = np.cumsum(lengths) // ENTRIES_AT_ONCE
        for some in np.split(np.arange(len(pairs)), np.flatnonzero(np.diff(parts)) + 1):
            first = np.cumsum(lengths[some]) - lengths[some]
            entries = np.arange(lengths[some].sum()) + np.repeat(starts[other[pairs[some]]] - first, lengths[some])
            common[pairs[some]] = np.add.reduceat(np.minimum(weights[items[entries]], counts[entries]), first)
        weights[items[own]] = 0
    return common / (sizes[one] + sizes[other] - common)
