"""Export order and ranks.

Term counts are exported sorted by class, then term, in byte order (Spark compares
strings by their UTF-8 bytes). Positions over a whole table come from a distributed
sort: a range-partitioned sort, then per-partition offsets, so no single task ever holds
the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_global_position(df: DataFrame, order_cols: list[str], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in the order of ``order_cols``.

    The rows are range-partitioned and sorted within partitions, then checkpointed to
    the shared folder so that every later read sees the same partitions in the same
    order. A row's position is its index inside its partition plus the number of rows in
    all earlier partitions (a table with one row per partition). Rows stay in the JVM.
    Rows must be unique in ``order_cols`` for the positions to be reproducible.
    """
    from textbayes.workspace import shared_dir

    shared_dir(df.sparkSession)
    keys = [F.col(c).asc_nulls_first() for c in order_cols]
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    ordered = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)).alias("_index"),
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset")
    )
    # One row per partition: small by construction.
    positioned = tagged.join(F.broadcast(offsets), "_part")
    return positioned.select(*df.columns, (F.col("_offset") + F.col("_index") + 1).cast("bigint").alias(name))


def top_n_per_group(df: DataFrame, group_cols: list[str], order: list, n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in the given order, ranked from 1.

    Spark applies the limit per partition before the shuffle (a partial group limit), so
    a large group sends at most ``n`` rows per task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("bigint")).filter(F.col(rank_name) <= n)
