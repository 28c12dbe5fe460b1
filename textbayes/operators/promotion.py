"""Publishing a retrained model only if it does better than the published one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textbayes.operators.evaluation import accuracy
from textbayes.operators.incremental import signed_counts
from textbayes.operators.model import NaiveBayesModel
from textbayes.operators.scoring import predict


def extended(model_path: str, new_docs: DataFrame) -> NaiveBayesModel:
    """The published model plus the counts of ``new_docs`` (label, text), saved beside it but
    not published. Counts add up, so the documents of the old model are not read again."""
    current = NaiveBayesModel.load(new_docs.sparkSession, model_path)
    docs, terms = signed_counts(new_docs.withColumn("sign", F.lit(1)), current.tokenizer)
    return NaiveBayesModel.from_counts(
        current.doc_counts.unionByName(docs),
        current.term_counts.unionByName(terms),
        tokenizer=current.tokenizer,
        path=model_path,
        publish=False,
        smoothing=current.smoothing,
    )


def judged(model: NaiveBayesModel, messages: DataFrame, id_col: str) -> dict:
    """Training documents of a model and its accuracy on ``messages`` (id_col, label, text)."""
    found = accuracy(predict(model, messages, [id_col, "label"])).first()
    n_docs = model.class_stats.agg(F.max("total_docs")).first()[0]
    return {"n_docs": n_docs, "n_scored": found.n_scored, "n_correct": found.n_correct, "accuracy": found.accuracy}


def retrain_and_promote(model_path: str, new_docs: DataFrame, judges: DataFrame, id_col: str) -> DataFrame:
    """Extend the model published under ``model_path`` with ``new_docs`` and publish the result
    if it classifies more of ``judges`` correctly; otherwise the old model stays published.

    Two rows, 'current' and 'candidate': model, n_docs, n_scored, n_correct, accuracy and
    published, which is true for exactly one. ``judges`` needs labels, and should hold later
    documents than ``new_docs``, so that no model has seen them.
    """
    spark = new_docs.sparkSession
    candidate = extended(model_path, new_docs)
    results = {"current": judged(NaiveBayesModel.load(spark, model_path), judges, id_col), "candidate": judged(candidate, judges, id_col)}
    better = results["candidate"]["n_correct"] > results["current"]["n_correct"]
    if better:
        candidate.publish()
    rows = [(name, *found.values(), (name == "candidate") == better) for name, found in results.items()]
    return spark.createDataFrame(rows, "model string, n_docs bigint, n_scored bigint, n_correct bigint, accuracy double, published boolean")
