"""The whole train-and-classify pipeline over a corpus file listing, with its outputs.

Steps: read the listing with its fixed schema, resolve current files, split by hash of
the path, fit and save the model tables, predict the test side, and write predictions
as 'doc_key TAB predicted' text and as a table. Documents read are counted in the input
and predictions in the output, so the two figures differ when one is lost.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from textbayes.operators.corpus import corpus_documents
from textbayes.operators.model import NaiveBayesModel
from textbayes.operators.scoring import predict
from textbayes.operators.split import hash_split
from textbayes.sources.predictions import prediction_lines


@dataclass
class PipelineResult:
    model: NaiveBayesModel
    predictions: DataFrame
    counts: dict
    target: str


def run_corpus_pipeline(spark: SparkSession, files: DataFrame, target: str, overwrite: bool = False) -> PipelineResult:
    """Train on the training side of ``files`` and label its test side; outputs go under
    ``target`` (model/, predictions/ as a table, predictions_text/ as lines).

    Raises EmptyTrainingSetError when the training side has no document with text.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    split = hash_split(corpus_documents(files), "path")
    model = NaiveBayesModel.fit(split.filter("side = 'train'"), path=f"{target}/model", overwrite=overwrite)
    test = split.filter("side = 'test'")
    preds = predict(model, test, ["path", "label", "doc_key"])
    preds.write.mode(mode).parquet(f"{target}/predictions")
    written = spark.read.parquet(f"{target}/predictions")
    obs = Observation("predictions")
    observed = written.observe(
        obs,
        F.count(F.lit(1)).alias("predictions_written"),
        F.count(F.when(F.col("predicted").isNotNull(), 1)).alias("documents_scored"),
    )
    prediction_lines(observed).write.mode(mode).text(f"{target}/predictions_text")
    return PipelineResult(model, written, {"documents_read": test.select("path").count(), **obs.get}, target)
