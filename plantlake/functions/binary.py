"""Column builders that decode little-endian fields of binary blobs.

Everything here is a plain Spark SQL expression (hex, conv, substring, bit
arithmetic), so decoding stays inside whole-stage code generation and never
crosses into Python.  A field is read from the hex text of a blob: byte ``o``
occupies hex characters ``2o+1`` and ``2o+2``; little-endian integers are
rebuilt by concatenating those byte pairs in reverse order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296
TWO_63 = 9223372036854775808
TWO_64 = 18446744073709551616

U64 = "decimal(20,0)"


def hex_of(blob: Column) -> Column:
    """Upper-case hex text of a binary column (two characters per byte)."""
    return F.hex(blob)


def _le_hex(hexcol: Column, offset: int, nbytes: int) -> Column:
    """Hex digits of ``nbytes`` bytes at byte ``offset``, most significant first."""
    pairs = [F.substring(hexcol, 2 * (offset + k) + 1, 2) for k in reversed(range(nbytes))]
    return F.concat(*pairs) if len(pairs) > 1 else pairs[0]


def le_uint(hexcol: Column, offset: int, nbytes: int) -> Column:
    """Unsigned little-endian integer of 1, 2 or 4 bytes as BIGINT."""
    return F.conv(_le_hex(hexcol, offset, nbytes), 16, 10).cast("bigint")


def le_u64(hexcol: Column, offset: int) -> Column:
    """Unsigned 64-bit little-endian integer as DECIMAL(20,0) (values up to 2^64-1)."""
    return F.conv(_le_hex(hexcol, offset, 8), 16, 10).cast(U64)


def le_i64(hexcol: Column, offset: int) -> Column:
    """64-bit little-endian integer read as signed (values from 2^63 wrap negative)."""
    return F.conv(_le_hex(hexcol, offset, 8), 16, -10).cast("bigint")


def le_int(hexcol: Column, offset: int, nbytes: int) -> Column:
    """Signed (two's complement) little-endian integer of 1, 2 or 4 bytes as BIGINT."""
    u = le_uint(hexcol, offset, nbytes)
    half = 1 << (8 * nbytes - 1)
    return F.when(u >= F.lit(half), u - F.lit(1 << (8 * nbytes))).otherwise(u)


def f64_from_bits(bits: Column) -> Column:
    """IEEE-754 binary64 value of a signed 64-bit bit pattern, bit-exact.

    NaN, infinities, -0.0 and subnormals come out exactly; the arithmetic only
    multiplies integers below 2^53 by powers of two, which is exact in double.
    """
    exp = F.shiftrightunsigned(bits, 52).bitwiseAND(F.lit(2047))
    mant = bits.bitwiseAND(F.lit(4503599627370495))
    sign = F.when(bits < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    mag = (
        F.when(exp == 2047, F.when(mant == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan"))))
        .when(exp == 0, mant.cast("double") * F.pow(F.lit(2.0), F.lit(-1074.0)))
        .otherwise((mant + F.lit(4503599627370496)).cast("double") * F.pow(F.lit(2.0), (exp - 1075).cast("double")))
    )
    return sign * mag


def f32_from_bits(bits: Column) -> Column:
    """IEEE-754 binary32 value of an unsigned 32-bit bit pattern, widened exactly to double."""
    exp = F.shiftrightunsigned(bits, 23).bitwiseAND(F.lit(255))
    mant = bits.bitwiseAND(F.lit(8388607))
    sign = F.when(bits.bitwiseAND(F.lit(2147483648)) != 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    mag = (
        F.when(exp == 255, F.when(mant == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan"))))
        .when(exp == 0, mant.cast("double") * F.pow(F.lit(2.0), F.lit(-149.0)))
        .otherwise((mant + F.lit(8388608)).cast("double") * F.pow(F.lit(2.0), (exp - 150).cast("double")))
    )
    return sign * mag


def le_f64(hexcol: Column, offset: int) -> Column:
    """Little-endian IEEE-754 double at ``offset``."""
    return f64_from_bits(le_i64(hexcol, offset))


def le_f32(hexcol: Column, offset: int) -> Column:
    """Little-endian IEEE-754 float at ``offset``, widened to double."""
    return f32_from_bits(le_uint(hexcol, offset, 4))


def nt_string(blob: Column, offset: int, nbytes: int) -> Column:
    """Fixed-width 8-bit string field, cut before the first zero byte.

    Bytes are decoded one per character (ISO-8859-1), so Latin-1 text such as
    a degree sign or an umlaut survives; a field without terminator keeps all
    of its bytes.
    """
    text = F.decode(F.substring(blob, offset + 1, nbytes), "ISO-8859-1")
    return F.substring_index(text, "\u0000", 1)


def ns_to_timestamp(ns: Column, fallback: Column) -> Column:
    """Microsecond timestamp of a Unix-nanosecond DECIMAL(20,0); 0 gives ``fallback``."""
    micros = F.floor(ns / F.lit(1000)).cast("bigint")
    return F.when(ns == 0, fallback).otherwise(F.timestamp_micros(micros))
