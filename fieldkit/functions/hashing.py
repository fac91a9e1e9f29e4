"""Seeded, retry-safe random numbers and hash buckets as Column expressions.

``rand()`` changes when a task is retried or the data is repartitioned; a hash
of a row key does not, so every random choice in this library derives from
``uniform(seed, key...)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2 ** 52)


def _as_col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def uniform(seed, *keys) -> Column:
    """A uniform draw in [0, 1) fixed by ``seed`` and the key columns.

    The first 13 hex digits (52 bits) of ``md5("seed|key1|key2...")`` divided
    by 2^52. Keys should be integers or strings so every engine renders them
    alike.
    """
    parts = [F.lit(str(seed))] + [_as_col(k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(_TWO_52)


def normal_draw(seed, *keys) -> Column:
    """A standard normal draw by the Box-Muller transform of two uniforms."""
    u1 = uniform(f"{seed}/a", *keys)
    u2 = uniform(f"{seed}/b", *keys)
    # 1 - u1 lies in (0, 1], so the logarithm is finite.
    return F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(6.283185307179586) * u2)


def md5_mod(value: Column, n: int) -> Column:
    """MD5 digest of the UTF-8 bytes read as an unsigned big-endian integer, modulo ``n``.

    Folded over the 32 hex digits in 8-digit chunks: r = (r * 16^8 + chunk) mod n,
    which stays within 64-bit integers for any n below 2^31.
    """
    digest = F.md5(value)
    r = F.lit(0).cast("long")
    for i in range(4):
        chunk = F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long")
        r = F.pmod(r * F.lit(2 ** 32 % n).cast("long") + F.pmod(chunk, F.lit(n)), F.lit(n))
    return r.cast("int")
