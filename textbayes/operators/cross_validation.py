"""Models that each leave out one fold of the documents, and what they tell: how well the
classifier does on unseen text, which documents look misfiled, and how strongly to smooth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textbayes.operators.model import NaiveBayesModel, counts_for_models
from textbayes.operators.scoring import RANK_DECIMALS, score_documents, scores_by_smoothing


def fold_models(docs: DataFrame, folds: int = 5) -> tuple[NaiveBayesModel, DataFrame]:
    """One sub-model per fold (bucket mod ``folds``), trained on the other folds, and the
    documents with their ``fold``, so that each is scored by the model that hasn't seen it.

    All sub-models are counted in one pass over ``docs`` (bucket, label, text).
    """
    docs = docs.withColumn("fold", (F.col("bucket") % folds).cast("bigint"))
    members = {fold: F.col("fold") != fold for fold in range(folds)}
    return NaiveBayesModel.from_combined_counts(counts_for_models(docs, "fold", members), keys=["fold"]), docs


def misfiled_documents(docs: DataFrame, id_col: str, folds: int = 5) -> DataFrame:
    """Documents that a model trained without their fold assigns to another class than their label.

    Returns id_col, label, predicted and margin, by how much the predicted class's score beats the
    label's (null if the model doesn't know the label). Documents without text are left out.
    """
    model, docs = fold_models(docs, folds)
    order = F.struct((-F.round("score", RANK_DECIMALS)).alias("k"), F.col("candidate").alias("predicted"), F.col("score"))
    own = F.when(F.col("candidate") == F.col("label"), F.col("score"))

    def best_and_own(scores: DataFrame) -> DataFrame:
        return scores.groupBy(id_col, "label").agg(F.min(order).alias("best"), F.max(own).alias("own"))

    judged = score_documents(model, docs, [id_col, "label"], summary=best_and_own)
    judged = judged.groupBy(id_col, "label").agg(F.min("best").alias("best"), F.max("own").alias("own"))
    found = judged.select(id_col, "label", "best.predicted", (F.col("best.score") - F.col("own")).alias("margin"))
    return found.filter(~F.col("predicted").eqNullSafe(F.col("label")))


def accuracy_by_smoothing(docs: DataFrame, id_col: str, strengths: list[float], folds: int = 5) -> DataFrame:
    """Cross-validated accuracy for each smoothing strength: smoothing, n_scored, n_correct, accuracy.

    The fold models are counted once and the documents read once; a strength only changes how
    the counts are weighed.
    """
    model, docs = fold_models(docs, folds)
    best = [F.min(F.struct((-F.round(F.col("scores")[i], RANK_DECIMALS)).alias("k"), "candidate")) for i in range(len(strengths))]
    found = scores_by_smoothing(
        model, docs, [id_col, "label"], strengths, summary=lambda scores: scores.groupBy(id_col, "label").agg(F.array(*best).alias("best"))
    )
    found = found.groupBy(id_col, "label").agg(F.array(*[F.min(F.col("best")[i]) for i in range(len(strengths))]).alias("best"))
    correct = [F.count(F.when(F.col("best")[i]["candidate"] == F.col("label"), 1)) for i in range(len(strengths))]
    totals = found.agg(F.count(F.lit(1)).alias("n_scored"), F.array(*correct).alias("correct"))
    each = F.explode(F.arrays_zip(F.array(*[F.lit(float(a)) for a in strengths]).alias("smoothing"), F.col("correct").alias("n_correct")))
    return totals.select("n_scored", each.alias("t")).select(
        "t.smoothing", "n_scored", "t.n_correct", F.try_divide("t.n_correct", "n_scored").alias("accuracy")
    )


def tuned_model(
    train: DataFrame, id_col: str, strengths: list[float], folds: int = 5, path: str | None = None
) -> tuple[NaiveBayesModel, list]:
    """A model of all ``train`` documents with the strength that classifies most of them correctly
    in cross-validation (ties: the greatest), saved under ``path``, and one row per strength."""
    tried = accuracy_by_smoothing(train, id_col, strengths, folds).collect()
    best = max(tried, key=lambda row: (row.n_correct, row.smoothing))
    return NaiveBayesModel.fit(train, path=path, smoothing=best.smoothing), tried
