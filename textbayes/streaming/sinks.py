"""Idempotent per-batch sinks for ``foreachBatch``.

Each micro-batch is written to its own folder ``<sink>/batch_id=<n>``. A batch that is
replayed after a restart finds its folder already committed and writes nothing, so a
downstream stream reading the sink never sees a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textbayes.workspace import path_exists


def batch_path(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/batch_id={batch_id}"


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` completed (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch's rows once.

    A replayed batch that already committed still runs, since that is what brings the
    stream's state up to date, but its rows are thrown away."""
    path = batch_path(sink, batch_id)
    if is_committed(df.sparkSession, path):
        df.write.format("noop").mode("overwrite").save()
    else:
        df.write.mode("overwrite").parquet(path)


def latest_per_key(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """For an update-mode sink: the row of each key from the newest batch that wrote it."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = spark.read.parquet(sink)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "batch_id")
