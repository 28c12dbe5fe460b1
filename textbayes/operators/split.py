"""Train/test splits and class selection.

The default split hashes a document id with a seed, so each document's side is fixed by
its id alone. The exact stratified split ranks documents within their class by hash
order without sorting a whole class in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textbayes.functions.hashing import DEFAULT_BUCKETS, DEFAULT_SEED, hash_bucket


def hash_split(
    docs: DataFrame,
    id_expr: Column | str = "path",
    train_share: float = 0.8,
    seed: int = DEFAULT_SEED,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``bucket`` and ``side`` ('train' when bucket < train_share * buckets, else 'test')."""
    cut = int(round(train_share * buckets))
    bucket = hash_bucket(id_expr, seed, buckets)
    return docs.withColumn("bucket", bucket).withColumn(
        "side", F.when(F.col("bucket") < cut, F.lit("train")).otherwise(F.lit("test"))
    )


def exact_stratified_split(
    docs: DataFrame, label_col: str = "label", id_col: str = "path", train_share: float = 0.8
) -> DataFrame:
    """Rank documents within their class by (bucket, id) and put the first
    ceil(train_share * n) of each class on the training side.

    Ranks are computed in two steps so that a very large class is not sorted in one task:
    per (class, bucket) counts give each bucket's offset in its class (a table of at most
    classes x buckets rows), and documents are ranked within their (class, bucket) only.
    Adds ``bucket``, ``rank`` and ``side``.
    """
    with_bucket = docs.withColumn("bucket", hash_bucket(id_col))
    per_bucket = with_bucket.groupBy(label_col, "bucket").agg(F.count(F.lit(1)).alias("_in_bucket"))
    by_class = Window.partitionBy(label_col).orderBy("bucket")
    offsets = per_bucket.select(
        label_col,
        "bucket",
        (F.sum("_in_bucket").over(by_class) - F.col("_in_bucket")).alias("_offset"),
        F.sum("_in_bucket").over(Window.partitionBy(label_col)).alias("_class_n"),
    )
    in_bucket = Window.partitionBy(label_col, "bucket").orderBy(id_col)
    ranked = with_bucket.withColumn("_local", F.row_number().over(in_bucket)).join(
        offsets, [label_col, "bucket"]
    )
    rank = (F.col("_offset") + F.col("_local")).cast("bigint")
    n_train = F.ceil(F.col("_class_n") * F.lit(train_share))
    return ranked.withColumn("rank", rank).withColumn(
        "side", F.when(F.col("rank") <= n_train, F.lit("train")).otherwise(F.lit("test"))
    ).drop("_local", "_offset", "_class_n")


class TooFewClassesError(ValueError):
    """Raised when class selection leaves fewer than two classes."""


def select_classes(
    docs: DataFrame,
    catalog: DataFrame,
    taxonomy: str = "Country",
    min_docs: int = 10,
    label_col: str = "label",
    text_col: str = "text",
) -> DataFrame:
    """Classes of one catalog taxonomy with at least ``min_docs`` readable documents.

    Labels must equal a catalog label exactly. Returns (label, n_docs) and fails when
    fewer than two classes qualify, since a classifier needs at least two.
    """
    labels = catalog.filter(F.col("taxonomy") == taxonomy).select(F.col("label").alias(label_col)).distinct()
    counts = (
        docs.filter(F.col(text_col).isNotNull())
        .join(labels, label_col, "left_semi")
        .groupBy(label_col)
        .agg(F.count(F.lit(1)).alias("n_docs"))
        .filter(F.col("n_docs") >= min_docs)
    )
    n = counts.count()
    if n < 2:
        raise TooFewClassesError(
            f"only {n} class(es) of taxonomy {taxonomy!r} have at least {min_docs} documents"
        )
    return counts
