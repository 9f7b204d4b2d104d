"""Random-projection signatures and the string-folding bucket hash.

Signature: for hash ``j`` with direction ``a_j``, offset ``b_j`` and width
``w_j``, ``sig[j] = trunc((a_j . v + b_j) / w_j)``, rounded toward zero (so
``-0.75 -> 0`` and ``-1.75 -> -1``) and clamped to the 32-bit range. Stored
directions and offsets are multiples of 1/1024, so the dot product with an
integer vector is exact in double precision in any summation order.

Bucket: the signature values are written as decimal text with their minus signs
and no separator (``[1, 23]`` and ``[12, 3]`` both give ``"123"``), folded as
``h = 32 * h + code(c)`` modulo 2^32 from ``h = 0``, read as a signed 32-bit
integer, and reduced with a remainder that keeps the sign of ``h``; with modulus
``m`` buckets lie in ``[-(m - 1), m - 1]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Multiplier of the string fold.
FOLD_MULTIPLIER = 32
#: Characters of the signature text that can change the folded hash.
FOLD_TAIL = 7
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def projection_value(direction, offset, width, vec) -> Column:
    """One signature entry, as INT, from the projection parameters and a vector."""
    dot = F.aggregate(
        F.zip_with(_col(direction), _col(vec), lambda a, x: a * x.cast("double")),
        F.lit(0.0),
        lambda acc, y: acc + y,
    )
    raw = (dot + _col(offset)) / _col(width)
    return F.least(F.greatest(raw, F.lit(float(INT32_MIN))), F.lit(float(INT32_MAX))).cast("int")


def signature(model, vec) -> Column:
    """Signature of ``vec`` under ``model``, an array of ``struct(direction, offset, width)``
    in hash order (as built by :func:`proxima.operators.buckets.projection_models`)."""
    v = _col(vec)
    return F.transform(_col(model), lambda m: projection_value(m["direction"], m["offset"], m["width"], v))


def fold_hash(sig) -> Column:
    """Signed 32-bit string-fold hash of a signature (see module docstring)."""
    text = F.array_join(F.transform(_col(sig), lambda x: x.cast("string")), "")
    # 32^7 = 2^35 is 0 modulo 2^32, so a character seven or more places from
    # the end adds nothing: folding only the last seven characters gives the
    # same hash and keeps the per-row loop short for long signatures.
    chars = F.split(F.right(text, F.lit(FOLD_TAIL)), "")
    h = F.aggregate(
        chars,
        F.lit(0).cast("bigint"),
        lambda acc, ch: (acc * F.lit(FOLD_MULTIPLIER) + F.ascii(ch).cast("bigint")) % F.lit(2**32),
    )
    return ((h + F.lit(2**31)) % F.lit(2**32) - F.lit(2**31)).cast("int")


def bucket_of(sig, modulus) -> Column:
    """Bucket id of a signature: the signed hash modulo ``modulus``, sign kept."""
    m = _col(modulus) if not isinstance(modulus, int) else F.lit(modulus)
    return (fold_hash(sig) % m).cast("int")
