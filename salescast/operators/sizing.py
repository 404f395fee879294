"""Size checks that guard broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension within both limits is shipped whole to every task. Population estimates hold one row
# per place and year (a few thousand per state and decade), far below them.
BROADCAST_MAX_ROWS = 500_000
BROADCAST_MAX_BYTES = 64_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after measuring it.

    Rows are counted first; only if they are few are their bytes (written as text) added up, so
    wide rows count for what they weigh. Above either limit the frame is returned unchanged, and
    the planner falls back to a shuffled join instead of shipping it to every executor.
    """
    if df.count() > max_rows:
        return df
    weight = F.octet_length(F.to_json(F.struct(*[df[f"`{c}`"] for c in df.columns])))
    size = df.agg(F.sum(weight.cast("long"))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
