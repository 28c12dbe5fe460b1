"""Test documents that leak from the training side as edited reprints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.operators.corpus import corpus_documents
from textbayes.operators.near_copies import near_copies_in
from textbayes.operators.split import hash_split
from textbayes.sources.tables import Tables


def near_copy_leaks_job(spark: SparkSession, tables_dir: str, percent: int = 70) -> DataFrame:
    """Test documents of the corpus and its archive with near copies on the training side."""
    tables = Tables(spark, tables_dir)
    docs = hash_split(corpus_documents(tables.corpus_files().unionByName(tables.archive_files())), "path")
    found = near_copies_in(docs.filter("side = 'test'"), docs.filter("side = 'train'"), "path", percent)
    return found.select("path", F.col("n_copies").alias("n_train_copies"), "n_same_label", "max_similarity")
