"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (board columns, users, vocabularies, slot tables) stay far
# below this many rows; beyond it the join falls back to a shuffle join.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after proving it holds at most ``max_rows`` rows.

    The check stops reading after ``max_rows + 1`` rows, so it is cheap for the
    small side and bounded for a large one.  Above the bound the DataFrame is
    returned unchanged and Spark plans a shuffle join (AQE may still convert it
    at runtime from measured sizes).

    Use it for stored tables.  Counting a computed DataFrame would run its whole
    query an extra time; join such a one plainly.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
