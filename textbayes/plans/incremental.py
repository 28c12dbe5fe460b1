"""Updating a saved corpus model with files added or rewritten after a cutoff."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.operators.corpus import corpus_documents
from textbayes.operators.incremental import changed_documents, cutoff_column, merge_into, signed_counts, snapshot_changes
from textbayes.operators.model import PUBLISHED, NaiveBayesModel
from textbayes.operators.split import hash_split
from textbayes.sources.tables import Tables
from textbayes.workspace import fresh_dir, path_exists

DEFAULT_CUTOFF = datetime(2026, 4, 1, tzinfo=timezone.utc)


def incremental_model_update(spark: SparkSession, files: DataFrame, cutoff: datetime, target: str) -> NaiveBayesModel:
    """Fit the base model on the snapshot before ``cutoff``, save it under target/base,
    then merge the changes since the cutoff into target/merged.

    Sides depend on the path alone, so a changed file stays on its side. Another run on the
    same target takes the saved base as it is and publishes target/merged anew, so changes
    never count twice.
    """
    if path_exists(spark, f"{target}/base/{PUBLISHED}"):
        base = NaiveBayesModel.load(spark, f"{target}/base")
    else:
        before = files.filter(F.col("modified_at") < cutoff_column(cutoff))
        base_docs = hash_split(corpus_documents(before), "path").filter("side = 'train'")
        base = NaiveBayesModel.fit(base_docs, path=f"{target}/base")
    changes = snapshot_changes(files, cutoff)
    changed = hash_split(changed_documents(files, changes), "path").filter("side = 'train'")
    doc_delta, term_delta = signed_counts(changed, base.tokenizer)
    return merge_into(base, doc_delta, term_delta, path=f"{target}/merged", overwrite=True)


def incremental_model_update_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged model's per-class rows; they equal a full retrain on the latest files."""
    files = Tables(spark, tables_dir).corpus_files()
    model = incremental_model_update(spark, files, DEFAULT_CUTOFF, fresh_dir(spark, "incremental"))
    return model.summary()
