"""Join helpers for the small, calendar-bounded sides the jobs join against."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Day-grain relations (weather days, per-date cohorts) hold at most a few
# rows per calendar day. A million rows is ~2,700 years of days; far beyond
# that something is wrong with the input and a shuffle join is the safe plan.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast after checking that it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Past the bound the frame is
    returned unmarked, so Spark plans a shuffle join (and AQE may still switch
    to a broadcast once it has measured the side).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
