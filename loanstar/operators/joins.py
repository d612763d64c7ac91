"""Join helpers with explicit size bounds.

Two ways a small side gets broadcast, both behind a size check:

* Reference tables read from storage (country seed, calendar range) are
  counted up to a bound first; the count reads only that small table.
* Frames derived from the large inputs (resolved rates, per-month means,
  per-feed maxima) are joined without a hint.  Counting them would run their
  whole upstream plan twice; instead adaptive execution measures the side
  once it is materialized and switches to a broadcast join only when it is
  under spark.sql.adaptive.autoBroadcastJoinThreshold, keeping the shuffle
  join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reference tables (countries, calendar days, currency pairs by month) stay far below this.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark df for broadcast only if it has at most max_rows rows.

    The check reads at most max_rows + 1 rows.  Beyond the bound the frame
    is returned unmarked, and Spark plans a shuffle join (or AQE converts it
    at run time if the shuffled side turns out small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
