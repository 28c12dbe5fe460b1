"""Keeping a saved model current as corpus files are added or rewritten.

Counts are additive, so a change is applied as signed deltas: a new file adds its
counts, a rewritten file removes the counts of its old content and adds the new ones.
Merging always starts from the saved base model, so running a merge again after a stop
gives the same result and never applies a change twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textbayes.functions.text import tokens
from textbayes.operators.corpus import with_doc_columns
from textbayes.operators.limits import MAX_BROADCAST_IDS
from textbayes.operators.model import NaiveBayesModel


def cutoff_column(cutoff: datetime):
    """A timestamp literal for an aware datetime, independent of the session time zone."""
    if cutoff.tzinfo is None:
        raise ValueError("cutoff must carry a time zone")
    return F.timestamp_micros(F.lit(int(round(cutoff.timestamp() * 1_000_000))))


def snapshot_changes(files: DataFrame, cutoff: datetime) -> DataFrame:
    """Files whose role changed between the snapshot before ``cutoff`` and the latest one.

    Returns (file_id, sign): +1 for a file current now but not at the cutoff, -1 for a
    file current at the cutoff but replaced since. Only key columns are shuffled.
    """
    narrow = files.select("path", "file_id", "modified_at")
    newest = Window.partitionBy("path").orderBy(F.col("modified_at").desc(), F.col("file_id").desc())
    before = F.col("modified_at") < cutoff_column(cutoff)
    newest_before = Window.partitionBy("path").orderBy(before.desc(), F.col("modified_at").desc(), F.col("file_id").desc())
    roles = narrow.select(
        "file_id",
        (F.row_number().over(newest) == 1).alias("is_now"),
        ((F.row_number().over(newest_before) == 1) & before).alias("was_then"),
    )
    sign = F.when(F.col("is_now") & ~F.col("was_then"), 1).when(~F.col("is_now") & F.col("was_then"), -1)
    return roles.select("file_id", sign.alias("sign")).filter(F.col("sign").isNotNull())


def changed_documents(files: DataFrame, changes: DataFrame) -> DataFrame:
    """The documents of the changed files with their sign, joined by file id (broadcast
    when the number of changes is within a checked bound)."""
    n = changes.count()
    side = F.broadcast(changes) if n <= MAX_BROADCAST_IDS else changes
    return with_doc_columns(files.join(side, "file_id"))


def signed_counts(docs: DataFrame, tokenizer: str = "whitespace") -> tuple[DataFrame, DataFrame]:
    """Signed document and term count deltas of documents with a ``sign`` column."""
    usable = docs.filter(F.col("text").isNotNull())
    doc_delta = usable.groupBy("label").agg(F.sum("sign").cast("bigint").alias("n_docs"))
    term_delta = (
        usable.select("label", "sign", F.explode(tokens("text", tokenizer)).alias("term"))
        .groupBy("label", "term")
        .agg(F.sum("sign").cast("bigint").alias("n"))
    )
    return doc_delta, term_delta


def merge_into(base: NaiveBayesModel, doc_delta: DataFrame, term_delta: DataFrame, path: str | None = None, overwrite: bool = False) -> NaiveBayesModel:
    """Add count deltas to a saved model; pairs and classes whose count reaches 0 are dropped."""
    docs = (
        base.doc_counts.unionByName(doc_delta)
        .groupBy("label")
        .agg(F.sum("n_docs").cast("bigint").alias("n_docs"))
        .filter(F.col("n_docs") > 0)
    )
    terms = (
        base.term_counts.unionByName(term_delta)
        .groupBy("label", "term")
        .agg(F.sum("n").cast("bigint").alias("n"))
        .filter(F.col("n") > 0)
    )
    return NaiveBayesModel.from_counts(
        docs, terms, tokenizer=base.tokenizer, path=path, overwrite=overwrite, smoothing=base.smoothing
    )
