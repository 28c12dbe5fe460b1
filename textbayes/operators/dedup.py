"""Removing repeated deliveries and repeated ingests.

Copies are usually a few percent of the rows. The keys that occur more than once are
found on the narrow key columns; when their number is within a checked bound, only the
rows with those keys are shuffled to drop the copies and every other row passes through
untouched. Otherwise all rows are deduplicated by a shuffle on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textbayes.operators.limits import MAX_BROADCAST_IDS


def drop_copies(df: DataFrame, keys: list[str], max_broadcast_keys: int = MAX_BROADCAST_IDS) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are exact copies."""
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(*keys)
    n_repeated = repeated.count()
    if n_repeated == 0:
        return df
    if n_repeated > max_broadcast_keys:
        return df.dropDuplicates(keys)
    small = F.broadcast(repeated)
    single = df.join(small, keys, "left_anti")
    copies = df.join(small, keys, "left_semi").dropDuplicates(keys)
    return single.unionByName(copies)
