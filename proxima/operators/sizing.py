"""Size-checked broadcasts.

A side is broadcast only after counting its rows: when the count is within the
limit the join ships it to every executor, otherwise the join is left to the
planner (shuffle joins, or adaptive execution's runtime choice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest number of rows broadcast by :func:`broadcast_if_small`.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    Counting stops after ``max_rows + 1`` rows, so checking a large side is cheap.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
