"""Choosing the terms that a model keeps by how much they tell about the class.

A term's information is the mutual information between a document's class and whether the
document contains the term. Terms are ranked by it once, and models limited to the best
terms are derived from the counts of one full model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textbayes.functions.text import tokens
from textbayes.operators.limits import MAX_BROADCAST_CLASSES, MAX_BROADCAST_IDS
from textbayes.operators.model import NaiveBayesModel
from textbayes.operators.ordering import with_global_position
from textbayes.operators.pairing import attach_stats

# Terms are ranked on their information rounded to this many decimals, so that the order in
# which numbers are added up never decides; ties go to the smaller term.
RANK_DECIMALS = 12


def _log_share(part: Column, whole: Column) -> Column:
    """part * ln(part / whole), and 0 for an empty part."""
    return F.when(part > 0, part * F.log(part / whole)).otherwise(F.lit(0.0))


def term_information(docs: DataFrame, tokenizer: str = "whitespace") -> DataFrame:
    """(term, n_docs, information) for each term of ``docs`` (label, text); null texts are left out.

    With shares of all documents p, the information is the sum of p(c, e) ln(p(c, e) / (p(c) p(e)))
    over classes c and over e, whether a document contains the term. Only classes that have the
    term are visited: the others' parts follow from the totals.
    """
    rows = docs.filter(F.col("text").isNotNull()).select(
        "label", F.explode(F.concat(F.array(F.lit(None).cast("string")), F.array_distinct(tokens("text", tokenizer)))).alias("term")
    )
    counts = rows.groupBy("label", "term").agg(F.count(F.lit(1)).alias("n"))
    classes = counts.filter("term IS NULL").select("label", F.col("n").alias("n_class"))
    few = classes.count() <= MAX_BROADCAST_CLASSES
    counts = counts.filter("term IS NOT NULL").join(F.broadcast(classes) if few else classes, "label")
    counts = attach_stats(counts, classes.agg(F.sum("n_class").alias("n_all")), [])

    with_term, without, in_class = F.col("n") / F.col("n_all"), (F.col("n_class") - F.col("n")) / F.col("n_all"), F.col("n_class") / F.col("n_all")
    summed = counts.groupBy("term").agg(
        F.sum("n").alias("n_docs"),
        F.max("n_all").alias("n_all"),
        F.sum(_log_share(with_term, in_class) + _log_share(without, in_class)).alias("part"),
    )
    share, one = F.col("n_docs") / F.col("n_all"), F.lit(1.0)
    rest = (F.col("n_all") - F.col("n_docs")) / F.col("n_all")
    return summed.select("term", "n_docs", (F.col("part") - _log_share(share, one) - _log_share(rest, one)).alias("information"))


def ranked_terms(docs: DataFrame, path: str, tokenizer: str = "whitespace") -> DataFrame:
    """Every term of ``docs`` with its information and rank (1 tells most), written to ``path``."""
    order = -F.round("information", RANK_DECIMALS)
    ranked = with_global_position(term_information(docs, tokenizer).withColumn("_order", order), ["_order", "term"], "rank")
    ranked.drop("_order").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def limited_models(model: NaiveBayesModel, ranking: DataFrame, sizes: list[int]) -> NaiveBayesModel:
    """One sub-model for each k of ``sizes``, which knows the first k terms of ``ranking`` (term, rank).

    Documents count as before, even if none of their terms is kept. Score with ``known_only``,
    so that tokens outside a sub-model's terms are left out of the documents too.
    """
    best = ranking.filter(F.col("rank") <= max(sizes)).select("term", "rank")
    if max(sizes) <= MAX_BROADCAST_IDS:
        best = F.broadcast(best)
    counts = model.combined_counts().join(best, "term", "left").filter("term IS NULL OR rank IS NOT NULL")
    k = F.explode(F.array(*[F.lit(size).cast("bigint") for size in sizes])).alias("k")
    counts = counts.select(k, "label", "term", "n", "rank").filter("term IS NULL OR rank <= k").drop("rank")
    return NaiveBayesModel.from_combined_counts(counts, keys=["k"], tokenizer=model.tokenizer)
