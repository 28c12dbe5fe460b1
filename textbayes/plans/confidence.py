"""Reports on how far the corpus model's predictions can be trusted, and how models differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.operators import confidence
from textbayes.operators.corpus import corpus_documents
from textbayes.operators.incremental import cutoff_column
from textbayes.operators.model import NaiveBayesModel
from textbayes.operators.scoring import prediction_margin, score_documents
from textbayes.operators.split import hash_split
from textbayes.plans.corpus import CorpusRun
from textbayes.plans.incremental import DEFAULT_CUTOFF
from textbayes.workspace import fresh_dir


def abstaining_predict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage and accuracy when only clear predictions are given, for several thresholds.

    The predictions behind the report are written as a table, null where they abstain.
    """
    run = CorpusRun(spark, tables_dir)
    margins = prediction_margin(score_documents(run.model, run.test, ["path", "label"]), ["path", "label"])
    path = fresh_dir(spark, "abstaining-predictions")
    confidence.abstaining(margins).select("threshold", "path", "label", "predicted").write.parquet(path)
    return confidence.coverage_by_threshold(spark.read.parquet(path))


def posterior_calibration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted probabilities against observed accuracy on the test side."""
    run = CorpusRun(spark, tables_dir)
    return confidence.calibration(score_documents(run.model, run.test, ["path", "label"]), ["path", "label"])


def explain_predictions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five terms that spoke most for each test document's class against the runner-up."""
    run = CorpusRun(spark, tables_dir)
    return confidence.deciding_terms(run.model, run.test, prediction_margin(run.scores(), "path").drop("margin"))


def saved_model_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of priors and term likelihoods between the model before the cutoff and today's.

    Both models are saved and then compared from their tables alone.
    """
    files = CorpusRun(spark, tables_dir).files
    target = fresh_dir(spark, "model-drift")
    snapshots = {"old": files.filter(F.col("modified_at") < cutoff_column(DEFAULT_CUTOFF)), "new": files}
    for name, snapshot in snapshots.items():
        NaiveBayesModel.fit(hash_split(corpus_documents(snapshot)).filter("side = 'train'"), path=f"{target}/{name}")
    return confidence.model_drift(*[NaiveBayesModel.load(spark, f"{target}/{name}") for name in snapshots])
