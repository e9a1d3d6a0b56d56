"""Broadcasting with a proven size bound.

Configuration tables (tenant feeds, mask policies, group members) are small by nature, but
nothing stops them from growing.  A side is broadcast only after its row count has been
checked against a bound; beyond it the join is left to Spark's shuffle strategies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a configuration table may have to be broadcast.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
