"""Join helpers that broadcast only tables of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrkit.session import materialize

# Lookup tables at or below this many rows are broadcast; larger ones take a
# shuffle join (with adaptive skew splitting). A row of a CTR lookup is a few
# dozen bytes, so the bound keeps a broadcast well under 100 MB.
MAX_BROADCAST_ROWS = 2_000_000


def checked_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialise ``small`` once, count it, and mark it for broadcast only if
    it has at most ``max_rows`` rows; otherwise return it for a shuffle join.

    The table is checkpointed to the shared checkpoint folder, so the count
    and the join read the same saved rows and the upstream work runs once.
    """
    saved = materialize(small)
    n = saved.limit(max_rows + 1).count()
    return F.broadcast(saved) if n <= max_rows else saved
