"""Vector expressions over ``ARRAY<INT>`` / ``ARRAY<BIGINT>`` columns.

All of them are built from Spark's higher-order functions, so they stay inside
whole-stage code generation. Squared distances are accumulated in ``BIGINT``;
with ANSI mode on, an overflowing sum raises instead of wrapping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dist_sq(a, b) -> Column:
    """Exact sum of squared coordinate differences of two equal-length arrays."""
    a, b = _col(a), _col(b)
    diffs = F.zip_with(a, b, lambda x, y: (x.cast("bigint") - y.cast("bigint")) * (x.cast("bigint") - y.cast("bigint")))
    return F.aggregate(diffs, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def n_changed(a, b) -> Column:
    """Number of positions at which two equal-length arrays differ."""
    a, b = _col(a), _col(b)
    flags = F.zip_with(a, b, lambda x, y: F.when(x == y, 0).otherwise(1))
    return F.aggregate(flags, F.lit(0), lambda acc, x: acc + x)


def has_null_coordinate(v) -> Column:
    """True when the array holds a null element (null when the array is null)."""
    return F.exists(_col(v), lambda x: x.isNull())


def max_abs(v) -> Column:
    """Largest absolute coordinate, as BIGINT (abs of INT_MIN needs 64 bits)."""
    return F.array_max(F.transform(_col(v), lambda x: F.abs(x.cast("bigint"))))


def quantise(v, scale: float = 1000.0) -> Column:
    """Round each coordinate of a float array to ``floor(x * scale + 0.5)`` as INT."""
    return F.transform(
        _col(v), lambda x: F.floor(x.cast("double") * F.lit(scale) + F.lit(0.5)).cast("int")
    )


def distance(dsq) -> Column:
    """Euclidean distance from a squared distance."""
    return F.sqrt(_col(dsq).cast("double"))
