"""Replaying the past week by week: how well would a model retrained every Monday have done?

A document is known from the moment it arrives until a newer version replaces it. It trains
the models of all Mondays in between. Its terms are counted once for each span of weeks. Running
sums over the beginnings and ends of these spans then give the counts of every week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textbayes.operators.evaluation import accuracy
from textbayes.operators.limits import MAX_BROADCAST_IDS
from textbayes.operators.model import NaiveBayesModel, combined_counts
from textbayes.operators.scoring import predict

# 5 January 1970, the first Monday of Unix time, in days.
FIRST_MONDAY = 4


def week_of(time: Column) -> Column:
    """Number of the week (Monday to Sunday, UTC) that a timestamp falls into."""
    return F.floor((F.floor(F.unix_seconds(time) / 86400) - FIRST_MONDAY) / 7).cast("int")


def monday_of(week: Column) -> Column:
    """The date on which a numbered week starts."""
    return F.date_from_unix_date(week * 7 + FIRST_MONDAY)


def with_replacement_time(files: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_IDS) -> DataFrame:
    """Every file version with ``replaced_at``, when the next version of its path was written (null: never).

    Versions are ordered on narrow columns; file contents are shuffled only if more than
    ``max_broadcast_ids`` versions have been replaced.
    """
    w = Window.partitionBy("path").orderBy("modified_at", "file_id")
    following = files.select("path", "file_id", "modified_at").withColumn("replaced_at", F.lead("modified_at").over(w))
    replaced = following.filter("replaced_at IS NOT NULL").select("file_id", "replaced_at")
    small = replaced.count() <= max_broadcast_ids
    return files.join(F.broadcast(replaced) if small else replaced, "file_id", "left")


def weekly_counts(counts: DataFrame, weeks: DataFrame, newest: Column) -> DataFrame:
    """(week, label, term, n) for each of ``weeks``: the sum of ``counts`` (first_week, last_week, label, term, n) then valid.

    A count is added in its first week and taken back after its last one. Only these changes are shuffled
    and added up; the rows for the weeks in between come last. Weeks in which nothing is left have no row.
    """
    begin = F.struct(F.col("first_week").alias("at"), "n")
    end = F.struct((F.col("last_week") + 1).alias("at"), (-F.col("n")).alias("n"))
    changes = counts.select("label", "term", F.explode(F.array(begin, end)).alias("_c")).select("label", "term", "_c.at", "_c.n")
    in_order = Window.partitionBy("label", "term").orderBy("at")
    # Changes of one week share their sum, and only the last of them lasts until the next week with a change.
    sums = changes.filter(F.col("at") <= newest).select(
        "label", "term", "at", F.sum("n").over(in_order).alias("n"), (F.coalesce(F.lead("at").over(in_order), newest + 1) - 1).alias("until")
    )
    lasting = sums.filter("n > 0 AND at <= until")
    return lasting.select("label", "term", "n", F.explode(F.sequence("at", "until")).alias("week")).join(F.broadcast(weeks), "week", "left_semi")


def walk_forward_accuracy(history: DataFrame, messages: DataFrame, id_col: str) -> DataFrame:
    """Accuracy on each week's messages of a model trained on everything known before that week.

    ``history`` holds label, text, known_from and known_until (null: still valid); ``messages`` hold
    id_col, label, text and sent_at, and train the models of later weeks themselves. One row per week
    with messages: week (its Monday), n_train, n_messages, n_scored, n_correct, accuracy. A week before
    which nothing was known has no scored message. Fails with EmptyTrainingSetError if that is true of
    every week.
    """
    messages = messages.withColumn("week", week_of(F.col("sent_at")))
    weeks = messages.select("week").distinct()
    newest = F.lit(weeks.agg(F.max("week")).first()[0])
    sent = messages.select("label", "text", F.col("sent_at").alias("known_from"), F.lit(None).cast("timestamp").alias("known_until"))
    known = history.select("label", "text", "known_from", "known_until").unionByName(sent)
    spans = known.select(
        "label",
        "text",
        (week_of(F.col("known_from")) + 1).alias("first_week"),
        F.least(F.coalesce(week_of(F.col("known_until")), newest), newest).alias("last_week"),
    )
    counts = combined_counts(spans.filter("first_week <= last_week"), ["first_week", "last_week"])
    weekly = weekly_counts(counts, weeks, newest)
    model = NaiveBayesModel.from_combined_counts(weekly, keys=["week"])
    n_train = model.doc_counts.groupBy("week").agg(F.sum("n_docs").alias("n_train"))
    found = accuracy(predict(model, messages, [id_col, "label"]), by=["week"]).join(n_train, "week", "left")
    return found.select(
        monday_of(F.col("week")).alias("week"),
        F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
        F.col("n_test").alias("n_messages"),
        "n_scored",
        "n_correct",
        "accuracy",
    )
