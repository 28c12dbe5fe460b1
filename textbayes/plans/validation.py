"""Jobs that judge models on documents they haven't seen, to find misfiled documents, choose the
smoothing strength, and show what regular retraining achieves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.operators.corpus import with_doc_columns
from textbayes.operators.cross_validation import misfiled_documents, tuned_model
from textbayes.operators.evaluation import accuracy
from textbayes.operators.model import NaiveBayesModel
from textbayes.operators.scoring import predict
from textbayes.operators.walk_forward import walk_forward_accuracy, with_replacement_time
from textbayes.plans.corpus import CorpusRun
from textbayes.plans.saved_models import incoming_messages
from textbayes.workspace import fresh_dir

SMOOTHING_STRENGTHS = (0.01, 0.1, 0.5, 1.0, 2.0)


def label_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus documents probably filed under the wrong class, with how clearly another one fits better."""
    return misfiled_documents(CorpusRun(spark, tables_dir).split, "path")


def tune_and_train_job(spark: SparkSession, tables_dir: str, strengths: tuple[float, ...] = SMOOTHING_STRENGTHS) -> DataFrame:
    """Cross-validated accuracy of each smoothing strength on the training side, which one the saved
    model uses, and that model's accuracy on the test side, which took no part in the choice."""
    run = CorpusRun(spark, tables_dir)
    path = fresh_dir(spark, "tuned-model")
    _, tried = tuned_model(run.train, "path", list(strengths), path=path)
    model = NaiveBayesModel.load(spark, path)
    on_test = accuracy(predict(model, run.test, ["path", "label"])).first().accuracy
    rows = [
        (t.smoothing, t.n_scored, t.n_correct, t.accuracy, t.smoothing == model.smoothing, on_test if t.smoothing == model.smoothing else None)
        for t in tried
    ]
    columns = "smoothing double, n_scored bigint, n_correct bigint, cv_accuracy double, chosen boolean, test_accuracy double"
    return spark.createDataFrame(rows, columns)


def walk_forward_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy on each week's labelled messages of a model retrained on all files and messages known before."""
    files = with_doc_columns(with_replacement_time(CorpusRun(spark, tables_dir).files))
    history = files.select("label", "text", F.col("modified_at").alias("known_from"), F.col("replaced_at").alias("known_until"))
    messages = incoming_messages(spark, tables_dir).filter("label IS NOT NULL AND body IS NOT NULL")
    return walk_forward_accuracy(history, messages, "msg_id")
