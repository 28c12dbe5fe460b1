"""How far predictions can be trusted: abstaining, calibration, and the terms behind a prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textbayes.operators.limits import MAX_BROADCAST_CLASSES
from textbayes.operators.model import NaiveBayesModel
from textbayes.operators.ordering import top_n_per_group
from textbayes.operators.pairing import pair_with
from textbayes.operators.scoring import (
    RANK_DECIMALS,
    _kept_together,
    class_counts_of_terms,
    document_term_frequencies,
    log_count_in,
    rank_key,
    ready_to_join,
)

# Smallest accepted gaps between the two best log scores.
MARGINS = (0.0, 1.0, 2.0, 5.0, 10.0, 20.0, 50.0)


def abstaining(margins: DataFrame, thresholds=MARGINS) -> DataFrame:
    """``margins`` (..., predicted, margin) once per threshold, with a null ``predicted`` where the
    margin is below the threshold. A document with a single candidate has no margin and keeps its class."""
    clear = F.col("margin").isNull() | (F.round("margin", RANK_DECIMALS) >= F.col("threshold"))
    every = margins.withColumn("threshold", F.explode(F.array(*map(F.lit, thresholds))))
    return every.withColumn("predicted", F.when(clear, F.col("predicted")))


def coverage_by_threshold(answers: DataFrame, thresholds=MARGINS) -> DataFrame:
    """Per threshold of ``abstaining`` predictions: the share answered, and its accuracy.

    A threshold without documents has zero counts; a ratio with denominator 0 is null.
    """
    counts = answers.groupBy("threshold").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count("predicted").alias("n_answered"),
        F.count(F.when(F.col("predicted") == F.col("label"), 1)).alias("n_correct"),
    )
    listed = answers.sparkSession.createDataFrame([(t,) for t in thresholds], "threshold double")
    filled = listed.join(counts, "threshold", "left").na.fill(0, ["n_scored", "n_answered", "n_correct"])
    return filled.select(
        "threshold",
        "n_scored",
        "n_answered",
        F.try_divide("n_answered", "n_scored").alias("coverage"),
        "n_correct",
        F.try_divide("n_correct", "n_answered").alias("accuracy"),
    )


def calibration(scores: DataFrame, id_cols) -> DataFrame:
    """Predicted probability against observed accuracy, in ten buckets of the probability.

    ``scores`` has id_cols (among them ``label``, the true class), candidate and score. Buckets run
    from 0 to 9; the last one holds probability 1 as well.
    """
    doc = Window.partitionBy(*id_cols)
    shifted = F.exp(F.col("score") - F.max("score").over(doc))
    best = (
        scores.select("*", shifted.alias("_e"), F.row_number().over(doc.orderBy(*rank_key())).alias("_rank"))
        .withColumn("confidence", F.col("_e") / F.sum("_e").over(doc))
        .filter("_rank = 1")
    )
    bucket = F.least(F.floor(F.round("confidence", RANK_DECIMALS) * 10), F.lit(9)).cast("bigint")
    counts = best.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.avg("confidence").alias("mean_confidence"),
        F.count(F.when(F.col("candidate") == F.col("label"), 1)).alias("n_correct"),
    )
    return counts.withColumn("accuracy", F.col("n_correct") / F.col("n_docs"))


def deciding_terms(model: NaiveBayesModel, docs: DataFrame, margins: DataFrame, id_col: str = "path", n: int = 5) -> DataFrame:
    """The ``n`` terms of each document that spoke most for its class against the runner-up.

    ``margins`` has (id, predicted, runner_up). A term's contribution is its count times the
    difference of its log likelihoods; only positive ones are listed, ties in order of the term.
    """
    # Each document stays in one task with its two classes, so a term's counts in all classes never move with its rows.
    texts = _kept_together(docs.filter("text is not null").select(id_col, F.col("text").alias("_text")), [id_col], 1)
    chosen = texts.join(margins.filter("runner_up is not null").select(id_col, "predicted", "runner_up"), id_col)
    row_cols = [id_col, "predicted", "runner_up"]
    tf = document_term_frequencies(chosen, row_cols, "_text", model.tokenizer)
    tf, weights = ready_to_join(model, tf, class_counts_of_terms(model), [id_col])
    counted = tf.join(weights, ["term", "_salt"], "left")
    size = model.candidates().select("label", "log_denominator")
    few = size.count() <= MAX_BROADCAST_CLASSES
    for side in ("predicted", "runner_up"):
        sizes = size.toDF(side, f"_size_{side}")
        counted = counted.join(F.broadcast(sizes) if few else sizes, side)
    gap = log_count_in("predicted") - F.col("_size_predicted") - log_count_in("runner_up") + F.col("_size_runner_up")
    terms = counted.select(*row_cols, "term", F.col("tf").alias("n"), (F.col("tf") * gap).alias("contribution"))
    rounded = F.round("contribution", RANK_DECIMALS)
    return top_n_per_group(terms.filter(rounded > 0), [id_col], [rounded.desc(), F.col("term").asc()], n).select(
        id_col, "rank", "predicted", "runner_up", "term", "n", "contribution"
    )


def model_drift(old: NaiveBayesModel, new: NaiveBayesModel) -> DataFrame:
    """Per class of two models: both priors, their difference, and the Jensen-Shannon divergence of
    the term likelihoods over the terms of both (null for a class that one model lacks).

    Terms that a class has in neither model share one likelihood, so they are counted, not listed.
    """
    n_terms = old.vocabulary().select("term").union(new.vocabulary().select("term")).distinct().count()

    def classes(model: NaiveBayesModel, name: str) -> DataFrame:
        share = F.col("n_docs") / F.col("total_docs")
        return model.class_stats.filter("n_docs is not null").select(
            "label", share.alias(f"{name}_prior"), (F.col("n_tokens") / F.lit(model.smoothing) + n_terms).alias(f"{name}_size")
        )

    both = classes(old, "old").join(classes(new, "new"), "label", "full")
    counts = old.term_counts.select("label", "term", (F.col("n") / F.lit(old.smoothing)).alias("old_n")).join(
        new.term_counts.select("label", "term", (F.col("n") / F.lit(new.smoothing)).alias("new_n")), ["label", "term"], "full"
    )

    def part(old_n, new_n):
        p, q = (old_n + 1) / F.col("old_size"), (new_n + 1) / F.col("new_size")
        return (p * F.log(2 * p / (p + q)) + q * F.log(2 * q / (p + q))) / 2

    seen = counts.na.fill(0, ["old_n", "new_n"]).join(both, "label").groupBy("label").agg(
        F.sum(part(F.col("old_n"), F.col("new_n"))).alias("_seen"), F.count(F.lit(1)).alias("_n_seen")
    )
    unseen = (n_terms - F.coalesce("_n_seen", F.lit(0))) * part(F.lit(0), F.lit(0))
    divergence = F.round(F.coalesce("_seen", F.lit(0.0)) + unseen, 9)
    in_both = F.col("old_prior").isNotNull() & F.col("new_prior").isNotNull()
    old_prior, new_prior = F.coalesce("old_prior", F.lit(0.0)), F.coalesce("new_prior", F.lit(0.0))
    return both.join(seen, "label", "left").select(
        "label",
        old_prior.alias("old_prior"),
        new_prior.alias("new_prior"),
        (new_prior - old_prior).alias("prior_change"),
        F.when(in_both, divergence).alias("divergence"),
    )


def class_mix_shift(preds: DataFrame, priors: DataFrame, by: list[str]) -> DataFrame:
    """How far the mix of predicted classes in each group of ``preds`` (by..., predicted) is from ``priors``
    (label, prior).

    One row per group with a prediction and class, predicted there or not: by..., label, n, share, prior,
    shift = share - prior, and distance, half the sum of the group's absolute shifts: 0 for the same mix
    and 1 for nothing in common.
    """
    counts = preds.filter("predicted IS NOT NULL").groupBy(*by, F.col("predicted").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    groups = counts.groupBy(*by).agg(F.sum("n").alias("_n_all"))
    classes = priors.select("label", "prior")
    every = pair_with(groups, classes, classes.count(), row_ids=by).join(counts, [*by, "label"], "left")
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    share = n / F.col("_n_all")
    rows = every.select(*by, "label", n.alias("n"), share.alias("share"), "prior", (share - F.col("prior")).alias("shift"))
    return rows.withColumn("distance", F.sum(F.abs("shift")).over(Window.partitionBy(*by)) / 2)
