"""textbayes: a multinomial Naive Bayes text classifier written as Spark DataFrame jobs.

The package reads labelled documents from a corpus file listing, packed containers or
plain tables, counts documents and terms per class, fits and saves a model, and scores
new documents in batch or as a stream. Every step is a DataFrame transformation, so the
work is partitioned and shuffled by Spark and grows with the cluster.

Layout:

- ``functions``: column expressions (line joining, tokenisers, key parsing, hash buckets).
- ``sources``: table readers with fixed schemas, folder scans, packed containers,
  saved-model text lines, and the writers for each.
- ``operators``: counting, model fitting, scoring, ranking, evaluation, data checks
  and approximate profiles.
- ``plans``: whole jobs that chain the operators over the input tables.
- ``streaming``: Structured Streaming jobs over arriving documents and files.
"""

from textbayes.operators.model import NaiveBayesModel, EmptyTrainingSetError

__all__ = ["NaiveBayesModel", "EmptyTrainingSetError"]
