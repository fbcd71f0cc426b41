"""Z-order (Morton) keys from coordinates, as integer column expressions.

Each coordinate is scaled to an unsigned ``bits``-bit integer over a fixed range, and the
bits of x and y are interleaved (x in the even positions), so points close in space get
close keys. The spreading uses the usual shift-and-mask steps on 64-bit integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shift-and-mask steps that spread the low 32 bits of an integer to the even bit positions.
_SPREAD = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def quantize(c: Column, lo: float, hi: float, bits: int = 31) -> Column:
    """Scale ``c`` from [lo, hi] to an integer in [0, 2^bits - 1], clamping outside values."""
    top = (1 << bits) - 1
    q = F.floor((c - F.lit(lo)) / F.lit(hi - lo) * F.lit(float(top + 1)))
    return F.least(F.greatest(q, F.lit(0)), F.lit(top)).cast("bigint")


def spread_bits(v: Column) -> Column:
    """Move bit i of a 32-bit value to bit 2i."""
    for shift, mask in _SPREAD:
        v = F.shiftleft(v, shift).bitwiseOR(v).bitwiseAND(F.lit(mask))
    return v


def morton_key(x: Column, y: Column) -> Column:
    """Interleave two quantized coordinates (31 bits each) into one 62-bit key."""
    return spread_bits(x).bitwiseOR(F.shiftleft(spread_bits(y), 1))
