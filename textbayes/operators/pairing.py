"""Pair every row of a large table with every row of a small table.

Scoring needs each document against each candidate class. The class table is small and
its size is checked before it is broadcast; the pairing is written as an equi-join on a
slot column, so the plan is a broadcast hash join and never a Cartesian product. When the
small side is over the bound, both sides are split into blocks and joined by a shuffle on
(row block, class block), which spreads the pairs evenly over the cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textbayes.operators.limits import MAX_BROADCAST_CLASSES


def pair_with(
    rows: DataFrame,
    small: DataFrame,
    n_small: int,
    keys: list[str] | tuple[str, ...] = (),
    small_id: str = "label",
    row_ids: list[str] | tuple[str, ...] = (),
    max_broadcast: int = MAX_BROADCAST_CLASSES,
) -> DataFrame:
    """Join ``rows`` with ``small`` on ``keys`` (every pair when ``keys`` is empty).

    ``n_small`` is the checked row count of ``small``. Up to ``max_broadcast`` rows it is
    broadcast; beyond that the pairs are formed by a blocked shuffle join.
    """
    keys = list(keys)
    if n_small <= max_broadcast:
        left = rows.withColumn("_s", F.explode(F.sequence(F.lit(0), F.lit(0))))
        right = small.withColumn("_s", F.pmod(F.xxhash64(F.col(small_id)), F.lit(1)).cast("int"))
        return left.join(F.broadcast(right), keys + ["_s"]).drop("_s")
    spark = rows.sparkSession
    n_small_blocks = math.ceil(n_small / max_broadcast)
    n_row_blocks = max(1, spark.sparkContext.defaultParallelism)
    row_hash = F.xxhash64(*[F.col(c) for c in (row_ids or rows.columns)])
    left = rows.withColumn("_r", F.pmod(row_hash, F.lit(n_row_blocks)).cast("int")).withColumn(
        "_s", F.explode(F.sequence(F.lit(0), F.lit(n_small_blocks - 1)))
    )
    right = small.withColumn(
        "_s", F.pmod(F.xxhash64(F.col(small_id)), F.lit(n_small_blocks)).cast("int")
    ).withColumn("_r", F.explode(F.sequence(F.lit(0), F.lit(n_row_blocks - 1))))
    return left.join(right, keys + ["_r", "_s"]).drop("_r", "_s")


def attach_stats(df: DataFrame, stats: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Add per-model statistics (one row per key value) to ``df``.

    With no key the statistics are a single row of scalars and are added as literals.
    """
    keys = list(keys)
    if keys:
        small = stats.count() <= MAX_BROADCAST_CLASSES
        return df.join(F.broadcast(stats) if small else stats, keys, "left")
    row = stats.first()
    values = row.asDict() if row is not None else {c: None for c in stats.columns}
    types = dict(stats.dtypes)
    return df.select("*", *[F.lit(values[c]).cast(types[c]).alias(c) for c in stats.columns])
