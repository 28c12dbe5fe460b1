"""Classifiers over the shared ``documents`` table (doc_id, text, lang, source).

Text is tokenised directly; its line breaks count as whitespace. Each job trains on one
side, predicts the other and returns the true and the predicted label per test document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.operators.model import NaiveBayesModel
from textbayes.operators.scoring import predict
from textbayes.operators.split import hash_split
from textbayes.sources.tables import Tables


def classify_held_out(train: DataFrame, test: DataFrame, label_col: str, id_col: str = "doc_id") -> DataFrame:
    """Fit on ``train`` (label in ``label_col``) and predict ``test``: id, true label, predicted."""
    model = NaiveBayesModel.fit(train.select(id_col, F.col(label_col).alias("label"), "text"))
    preds = predict(model, test.select(id_col, label_col, "text"), [id_col, label_col])
    return preds.select(id_col, label_col, "predicted")


def modulo_holdout(docs: DataFrame, label_col: str, every: int = 5) -> tuple[DataFrame, DataFrame]:
    """Train on doc_id % every != 0 and test on the rest."""
    held = (F.col("doc_id") % every) == 0
    return docs.filter(~held), docs.filter(held)


def language_of_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on language labels and predict the language of held-out documents."""
    docs = Tables(spark, tables_dir).documents().select("doc_id", "text", "lang")
    train, test = modulo_holdout(docs, "lang")
    return classify_held_out(train, test, "lang")


def _labelled(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return (
        t.documents()
        .select("doc_id", "text")
        .join(t.labels().select("doc_id", target), "doc_id")
        .withColumn("_label", F.col(target).cast("string"))
    )


def _binary_target_job(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    docs = _labelled(spark, tables_dir, target)
    train, test = modulo_holdout(docs, "_label")
    model = NaiveBayesModel.fit(train.select("doc_id", F.col("_label").alias("label"), "text"))
    preds = predict(model, test.select("doc_id", target, "text"), ["doc_id", target])
    return preds.select("doc_id", target, "predicted")


def quality_of_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the binary quality label ('0' or '1') of held-out labelled documents."""
    return _binary_target_job(spark, tables_dir, "quality")


def toxicity_of_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the binary toxic label ('0' or '1') of held-out labelled documents."""
    return _binary_target_job(spark, tables_dir, "toxic")


def source_of_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the source of held-out documents. A hash split of doc_id is used because
    a modulo split would hold out whole sources."""
    docs = hash_split(Tables(spark, tables_dir).documents().select("doc_id", "text", "source"), "doc_id")
    train, test = docs.filter("side = 'train'"), docs.filter("side = 'test'")
    return classify_held_out(train, test, "source")
