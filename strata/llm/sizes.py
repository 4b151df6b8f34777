"""Broadcasting behind a check of the size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a key or word table that every task may hold at once (tens of megabytes).
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df``, checkpointed and counted, with a broadcast hint up to ``BROADCAST_ROWS`` rows.

    A larger table is returned without the hint, and Spark joins it by a shuffle.
    """
    stored = df.checkpoint()
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored
