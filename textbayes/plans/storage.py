"""Jobs that write and read the corpus, the model and the predictions.

Every job writes to a fresh folder under the shared work folder and returns what it
reads back, so the result shows what is actually stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.operators.model import NaiveBayesModel
from textbayes.operators.scoring import predict
from textbayes.plans.corpus import CorpusRun
from textbayes.sources.containers import pack_documents, read_container
from textbayes.sources.model_text import read_model_text_lines, write_model_text
from textbayes.sources.predictions import write_prediction_lines
from textbayes.workspace import fresh_dir


def pack_corpus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the current corpus into one container of (class:file, text) records.

    Zero-byte files become empty records; unreadable files are skipped and counted.
    """
    docs = CorpusRun(spark, tables_dir).documents
    target = fresh_dir(spark, "packed")
    pack_documents(docs, target)
    return read_container(spark, target)


def model_text_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the four count tables as sorted tab-separated text and return the lines."""
    model = CorpusRun(spark, tables_dir).model
    target = fresh_dir(spark, "model_text")
    write_model_text(model, target)
    return read_model_text_lines(spark, target)


def model_save_reload_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the model, load it back from storage alone and predict the test side."""
    run = CorpusRun(spark, tables_dir)
    target = fresh_dir(spark, "saved_model")
    NaiveBayesModel.fit(run.train, path=target)
    loaded = NaiveBayesModel.load(spark, target)
    return predict(loaded, run.test, "path").select("path", "predicted")


def predictions_write_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write predictions as 'doc_key TAB predicted' lines and return the lines read back."""
    run = CorpusRun(spark, tables_dir)
    preds = predict(run.model, run.test, ["path", "doc_key"])
    target = fresh_dir(spark, "predictions_text")
    write_prediction_lines(preds, target)
    return spark.read.text(target).select(F.col("value").alias("line"))
