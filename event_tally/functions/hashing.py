"""The hash by which producers choose a record's partition, as a Column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seed, multiplier and shift of 32-bit MurmurHash2 as producers use it.
SEED, FACTOR, SHIFT = 0x9747B28C, 0x5BD1E995, 24
_LOW = 0xFFFFFFFF


def _times(x: str) -> str:
    """``x`` times the multiplier in 32 bits; the product of both fits into a BIGINT."""
    return f"(({x}) * {FACTOR}L & {_LOW}L)"


def _word(b: str) -> str:
    """Four bytes as a little-endian number."""
    return f"cast(conv(concat(hex(substring({b}, 4, 1)), hex(substring({b}, 3, 1)), hex(substring({b}, 2, 1)), hex(substring({b}, 1, 1))), 16, 10) AS BIGINT)"


def murmur2(col: str) -> Column:
    """Unsigned 32-bit MurmurHash2 of a binary column, as a BIGINT; null for null."""
    words = f"transform(sequence(0, octet_length(`{col}`) div 4), i -> substring(`{col}`, 4 * i + 1, 4))"
    mixed_in = _times(f"w ^ shiftright(w, {SHIFT})")
    tail = _times(f"h ^ {_word("rpad(b, 4, X'00')")}")
    step = f"""CASE WHEN octet_length(b) = 4 THEN {_times('h')} ^ element_at(transform(array({_times(_word('b'))}), w -> {mixed_in}), 1)
                    WHEN octet_length(b) > 0 THEN {tail} ELSE h END"""
    last = f"element_at(transform(array({_times('h ^ shiftright(h, 13)')}), x -> x ^ shiftright(x, 15)), 1)"
    return F.expr(f"aggregate({words}, {SEED}L ^ octet_length(`{col}`), (h, b) -> {step}, h -> {last})")
