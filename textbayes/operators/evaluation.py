"""Judging predictions against known labels: accuracy, confusion counts, per-class scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(preds: DataFrame, label_col: str = "label", pred_col: str = "predicted", by=()) -> DataFrame:
    """n_test, n_scored (non-null prediction), n_correct and accuracy = n_correct / n_scored."""
    by = list(by)
    scored = F.col(pred_col).isNotNull()
    correct = scored & (F.col(pred_col) == F.col(label_col))
    agg = preds.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count(F.when(scored, 1)).alias("n_scored"),
        F.count(F.when(correct, 1)).alias("n_correct"),
    )
    return agg.withColumn(
        "accuracy", F.when(F.col("n_scored") > 0, F.col("n_correct") / F.col("n_scored"))
    )


def confusion_matrix(preds: DataFrame, label_col: str = "label", pred_col: str = "predicted") -> DataFrame:
    """(label, predicted, n) for every pair that occurs among scored documents."""
    return (
        preds.filter(F.col(pred_col).isNotNull())
        .groupBy(F.col(label_col).alias("label"), F.col(pred_col).alias("predicted"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def precision_recall(confusion: DataFrame) -> DataFrame:
    """Per class: tp, fp, fn, precision, recall and F1 (null where a denominator is 0).

    Each confusion cell is counted once for its true class and once for its predicted
    class, so one aggregation over at most classes x classes cells gives every figure.
    """
    diag = F.col("label") == F.col("predicted")
    as_true = confusion.select(
        F.col("label").alias("cls"),
        F.when(diag, F.col("n")).otherwise(0).alias("tp"),
        F.lit(0).cast("bigint").alias("fp"),
        F.when(~diag, F.col("n")).otherwise(0).alias("fn"),
    )
    as_pred = confusion.select(
        F.col("predicted").alias("cls"),
        F.lit(0).cast("bigint").alias("tp"),
        F.when(~diag, F.col("n")).otherwise(0).alias("fp"),
        F.lit(0).cast("bigint").alias("fn"),
    )
    totals = as_true.unionByName(as_pred).groupBy("cls").agg(
        F.sum("tp").cast("bigint").alias("tp"), F.sum("fp").cast("bigint").alias("fp"), F.sum("fn").cast("bigint").alias("fn")
    )
    p = F.when((F.col("tp") + F.col("fp")) > 0, F.col("tp") / (F.col("tp") + F.col("fp")))
    r = F.when((F.col("tp") + F.col("fn")) > 0, F.col("tp") / (F.col("tp") + F.col("fn")))
    out = totals.select(F.col("cls").alias("label"), "tp", "fp", "fn", p.alias("precision"), r.alias("recall"))
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    )
    return out.withColumn("f1", f1)
