"""Streaming classification of incoming documents.

Messages are delivered at least once and in any order. Deduplication keys on ``msg_id``
alone and keeps every id seen, so a late first delivery is never taken for an old copy. The
state is one row for each id, spread over the shuffle partitions; for long streams, use
Spark's RocksDB state store, which keeps it on disk.

Classification runs in ``foreachBatch`` with a model loaded once before the stream
starts; predictions are written per batch to an idempotent sink. Hourly and per-sender
counts are Spark stateful aggregations over the predictions stream, written in update
mode; the newest row of each key is its current count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textbayes.functions.text import lines_to_text
from textbayes.operators.model import NaiveBayesModel
from textbayes.operators.scoring import predict
from textbayes.sources.tables import INCOMING_DOCS
from textbayes.streaming.sinks import latest_per_key, write_batch

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("sender", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("predicted", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def read_incoming(spark: SparkSession, source: str, files_per_batch: int = 8) -> DataFrame:
    """Incoming documents as a stream from a folder of Parquet files, in arrival order."""
    return spark.readStream.schema(INCOMING_DOCS).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def deduplicate(messages: DataFrame) -> DataFrame:
    """Each message once across batches and restarts, however late it comes."""
    return messages.dropDuplicates(["msg_id"])


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_dedup(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Append every distinct message to a Parquet sink (exactly once with the checkpoint)
    and return the sink's rows."""
    stream = deduplicate(read_incoming(spark, source))
    query = (
        stream.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.schema(INCOMING_DOCS).parquet(sink)


def classify_batch(model: NaiveBayesModel, batch: DataFrame) -> DataFrame:
    """Predictions for a batch of distinct messages, keeping sender, label and event time."""
    docs = batch.withColumn("text", lines_to_text("body"))
    return predict(model, docs, ["msg_id", "sender", "label", "event_time"])


def stream_classify(spark: SparkSession, source: str, model_path: str, sink: str, checkpoint: str) -> DataFrame:
    """Classify each distinct incoming message once with the model saved at ``model_path``.

    The model is loaded once; every micro-batch is scored and written to
    ``<sink>/batch_id=<n>``. Returns the sink's predictions.
    """
    model = NaiveBayesModel.load(spark, model_path)
    # Kept for the stream's lifetime; every batch's plan reads the cached tables.
    cached = [model.term_counts.persist(), model.class_stats.persist()]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # scoring reads it twice; deduplication must run once
        try:
            write_batch(classify_batch(model, batch), sink, batch_id)
        finally:
            batch.unpersist()

    try:
        query = (
            deduplicate(read_incoming(spark, source))
            .writeStream.foreachBatch(handle)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        _run(query)
    finally:
        for df in cached:
            df.unpersist()
    return spark.read.schema(PREDICTION_SCHEMA).parquet(sink)


def read_predictions(spark: SparkSession, sink: str) -> DataFrame:
    """The predictions sink of ``stream_classify`` as a stream."""
    return spark.readStream.schema(PREDICTION_SCHEMA).parquet(sink)


def _upsert_stream(counts: DataFrame, sink: str, checkpoint: str) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), sink, batch_id)

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def stream_hourly_class_counts(
    spark: SparkSession, predictions_sink: str, sink: str, checkpoint: str, lateness: str = "7 days"
) -> DataFrame:
    """Messages per event-time hour and predicted class.

    The watermark on ``event_time`` keeps a window open for ``lateness`` so late
    arrivals are still counted in their hour; each update rewrites the window's count.
    """
    preds = read_predictions(spark, predictions_sink).filter(F.col("predicted").isNotNull())
    counts = (
        preds.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"), "predicted")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("window.start").alias("window_start"), "predicted", "n")
    )
    _upsert_stream(counts, sink, checkpoint)
    return latest_per_key(spark, sink, ["window_start", "predicted"]).select("window_start", "predicted", "n")


def stream_sender_class_totals(spark: SparkSession, predictions_sink: str, sink: str, checkpoint: str) -> DataFrame:
    """Running count of messages per (sender, predicted class), null class included."""
    counts = read_predictions(spark, predictions_sink).groupBy("sender", "predicted").agg(F.count(F.lit(1)).alias("n"))
    _upsert_stream(counts, sink, checkpoint)
    return latest_per_key(spark, sink, ["sender", "predicted"]).select("sender", "predicted", "n")
