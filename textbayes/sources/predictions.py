"""Writing predictions as 'name TAB class' text lines and as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prediction_lines(preds: DataFrame, name_col: str = "doc_key", pred_col: str = "predicted") -> DataFrame:
    """One line per prediction: name TAB class, with an empty class when it is null."""
    return preds.select(F.concat(F.col(name_col), F.lit("\t"), F.coalesce(F.col(pred_col), F.lit(""))).alias("value"))


def write_prediction_lines(preds: DataFrame, target: str, overwrite: bool = False, name_col: str = "doc_key") -> None:
    """Write prediction lines; an existing ``target`` is replaced only when asked."""
    prediction_lines(preds, name_col).write.mode("overwrite" if overwrite else "errorifexists").text(target)


def write_prediction_table(preds: DataFrame, target: str, overwrite: bool = False) -> None:
    preds.write.mode("overwrite" if overwrite else "errorifexists").parquet(target)
