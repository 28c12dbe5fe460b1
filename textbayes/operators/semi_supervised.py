"""Learning from documents whose class is unknown, by expectation-maximisation.

A model fitted on labelled documents gives every unlabelled one a probability for each
class. A new model is then counted from both sets, where an unlabelled document adds its
probability, not 1, to a class's document count, and its terms add as much to the class's
term counts. Repeating this lets words that only occur in unlabelled documents tell the
classes apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textbayes.functions.text import tokens
from textbayes.operators.model import NaiveBayesModel
from textbayes.operators.scoring import class_posteriors, score_documents
from textbayes.workspace import fresh_dir

# Class probabilities too small to change any count, score or prior in double precision.
NEGLIGIBLE = 1e-18


def expected_counts(model: NaiveBayesModel, docs: DataFrame, frequencies: DataFrame, id_col: str) -> DataFrame:
    """(label, term, n): what documents of unknown class add to each class's counts, given
    their class probabilities under ``model``; a null term counts documents."""
    chances = class_posteriors(score_documents(model, docs, id_col), id_col).filter(F.col("probability") > NEGLIGIBLE)
    weight = F.sum(F.col("tf") * F.col("probability"))
    return frequencies.join(chances, id_col).groupBy(F.col("candidate").alias("label"), "term").agg(weight.alias("n"))


def fit_with_unlabelled(
    labelled: DataFrame,
    unlabelled: DataFrame,
    id_col: str,
    rounds: int = 5,
    tokenizer: str = "whitespace",
    path: str | None = None,
    overwrite: bool = False,
) -> NaiveBayesModel:
    """A model of ``labelled`` (label, text) and ``unlabelled`` (id_col, text) documents.

    The first model knows the labelled documents only; each of the ``rounds`` classifies the
    unlabelled ones with the latest model and counts anew. Labelled documents always count 1
    in their own class. Null texts are left out. The last model is saved under ``path`` with
    its fractional counts. Only classes with labelled documents exist, so every unlabelled
    document is spread over those.

    The unlabelled documents' term frequencies are written once and read in every round, and
    each round's model is written, so a lost executor costs part of one round.
    """
    if rounds < 1:
        raise ValueError("rounds must be at least 1")
    spark = labelled.sparkSession
    model = NaiveBayesModel.fit(labelled, tokenizer=tokenizer)
    known = model.combined_counts().withColumn("n", F.col("n").cast("double"))

    docs = unlabelled.filter(F.col("text").isNotNull()).select(id_col, "text")
    terms = F.explode(F.concat(F.array(F.lit(None).cast("string")), tokens("text", tokenizer)))
    counted = fresh_dir(spark, "unlabelled-terms")
    docs.select(id_col, terms.alias("term")).groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf")).write.parquet(counted)
    frequencies = spark.read.parquet(counted)

    for done in range(1, rounds + 1):
        counts = known.unionByName(expected_counts(model, docs, frequencies, id_col))
        counts = counts.groupBy("label", "term").agg(F.sum("n").alias("n")).filter(F.col("n") > 0)
        model = NaiveBayesModel.from_combined_counts(
            counts, tokenizer=tokenizer, path=path if done == rounds else None, overwrite=overwrite
        )
    return model
