"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_root

# Largest lookup side, as text, that may be broadcast to every executor.
BROADCAST_BYTES = 32 << 20


def join_lookup(big: DataFrame, small: DataFrame, on, how: str = "inner",
                byte_limit: int = BROADCAST_BYTES) -> DataFrame:
    """Join ``big`` with a lookup table, broadcasting it only when it is proven small.

    The lookup side is computed once, kept in the checkpoint folder and measured
    there, lists included.  Above ``byte_limit`` bytes the join is a shuffled one.
    """
    shared_root(small.sparkSession)
    small = small.checkpoint()
    size = small.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return big.join(small if size > byte_limit else F.broadcast(small), on, how)
