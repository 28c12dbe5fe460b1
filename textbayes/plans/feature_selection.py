"""How many terms the corpus model needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.operators import evaluation
from textbayes.operators.feature_selection import limited_models, ranked_terms
from textbayes.operators.scoring import predict
from textbayes.plans.corpus import CorpusRun
from textbayes.workspace import fresh_dir

SIZES = (100, 1000, 10_000)


def feature_selection_curve_job(spark: SparkSession, tables_dir: str, sizes: tuple[int, ...] = SIZES) -> DataFrame:
    """Accuracy on the test side when the model keeps only the k most informative terms.

    All terms are written with their information and rank, for choosing another k later.
    """
    run = CorpusRun(spark, tables_dir)
    ranking = ranked_terms(run.train, fresh_dir(spark, "ranked-terms"))
    models = limited_models(run.model, ranking, list(sizes))
    preds = predict(models, run.test, ["path", "label"], across_models=True, known_only=True)
    kept = models.vocabulary_size()
    accuracy = evaluation.accuracy(preds, by=["k"])
    return accuracy.join(kept, "k").select("k", "vocab_size", "n_scored", "n_correct", "accuracy")
