"""Batch jobs over incoming documents (``incoming_docs``), delivered at least once.

Messages are deduplicated by msg_id, their bodies are joined into space-separated text
as corpus files are, and they are scored with a model fitted on the whole corpus.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.operators import checks, evaluation
from textbayes.operators.confidence import class_mix_shift
from textbayes.operators.incremental import cutoff_column
from textbayes.operators.model import NaiveBayesModel
from textbayes.operators.promotion import retrain_and_promote
from textbayes.operators.scoring import predict
from textbayes.operators.semi_supervised import fit_with_unlabelled
from textbayes.plans.corpus import CorpusRun
from textbayes.plans.incremental import DEFAULT_CUTOFF
from textbayes.plans.saved_models import incoming_messages
from textbayes.workspace import fresh_dir


def corpus_model(spark: SparkSession, tables_dir: str, path: str | None = None) -> NaiveBayesModel:
    """A model fitted on every corpus document with text (both sides), saved to ``path``."""
    return NaiveBayesModel.fit(CorpusRun(spark, tables_dir).documents, path=path)


def classify_messages(model: NaiveBayesModel, messages: DataFrame, carry=()) -> DataFrame:
    """msg_id, predicted and score (null for a null body) of deduplicated messages."""
    return predict(model, messages, ["msg_id", *carry])


def classify_incoming_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify all incoming messages in one batch with the saved corpus model and write
    the predictions table."""
    target = fresh_dir(spark, "incoming_batch")
    model = corpus_model(spark, tables_dir, f"{target}/model")
    preds = classify_messages(NaiveBayesModel.load(spark, f"{target}/model"), incoming_messages(spark, tables_dir))
    preds.write.mode("errorifexists").parquet(f"{target}/predictions")
    return spark.read.parquet(f"{target}/predictions").select("msg_id", "predicted", "score")


def classify_incoming_learned_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every incoming message with a non-null body using the corpus-wide model."""
    model = corpus_model(spark, tables_dir)
    msgs = incoming_messages(spark, tables_dir).filter(F.col("body").isNotNull())
    return classify_messages(model, msgs).select("msg_id", "predicted")


def late_arrivals_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and event day: messages sent more than an hour after they were produced."""
    return checks.late_arrivals(incoming_messages(spark, tables_dir))


def sender_class_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's daily mix of predicted classes against the priors of the corpus, to flag feeds that drift."""
    model = corpus_model(spark, tables_dir)
    messages = incoming_messages(spark, tables_dir).withColumn("day", checks.utc_date("event_time"))
    preds = classify_messages(model, messages, ["sender", "day"])
    return class_mix_shift(preds, model.priors(), ["sender", "day"])


def accuracy_by_sender(preds: DataFrame, messages: DataFrame) -> DataFrame:
    """Accuracy per feed over messages with a known label."""
    labelled = messages.filter(F.col("label").isNotNull()).select("msg_id", "sender", "label")
    joined = labelled.join(preds.select("msg_id", "predicted"), "msg_id", "left")
    acc = evaluation.accuracy(joined, by=["sender"])
    return acc.select("sender", F.col("n_test").alias("n_labelled"), "n_scored", "n_correct", "accuracy")


def semi_supervised_train_job(spark: SparkSession, tables_dir: str, rounds: int = 5) -> DataFrame:
    """Per-class figures of a model that also learned from incoming messages of unknown class."""
    unlabelled = incoming_messages(spark, tables_dir).filter(F.col("label").isNull())
    train = CorpusRun(spark, tables_dir).train
    model = fit_with_unlabelled(train, unlabelled, "msg_id", rounds, path=fresh_dir(spark, "semi-supervised-model"))
    return model.summary().select("label", "n_docs", "n_tokens", "prior", "vocab_size")


def retrain_and_promote_job(spark: SparkSession, tables_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The corpus model against one that also knows the labelled messages sent before
    ``cutoff``, judged on those sent later; the better one ends up published."""
    path = fresh_dir(spark, "promoted-model")
    corpus_model(spark, tables_dir, path)
    labelled = incoming_messages(spark, tables_dir).filter("label IS NOT NULL AND text IS NOT NULL")
    earlier = F.col("sent_at") < cutoff_column(cutoff)
    return retrain_and_promote(path, labelled.filter(earlier), labelled.filter(~earlier), "msg_id")
