"""Join helpers with an explicit size check before any broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_bounded(small: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``small`` only after counting it below ``max_rows``.

    The count is one cheap scan of a lookup table. Beyond the bound the
    frame is returned as is, and the join falls back to a shuffle join (AQE may
    still convert it at run time from measured sizes).
    """
    n = small.count()
    return F.broadcast(small) if n <= max_rows else small
