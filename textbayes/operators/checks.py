"""Data checks: find records that would distort training or scoring.

Each check returns one row per record (or per finding) with a reason, so the result can
be written to a quarantine table and counted per reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textbayes.functions.keys import path_segment
from textbayes.functions.text import tokens
from textbayes.operators.corpus import version_ranks
from textbayes.operators.model import NaiveBayesModel
from textbayes.operators.scoring import document_lengths, document_term_frequencies, ready_to_join


def null_document_status(docs: DataFrame, id_col: str = "path", text_col: str = "text") -> DataFrame:
    """'empty' for a document without a body (null text), else 'ok' (an empty string is ok)."""
    status = F.when(F.col(text_col).isNull(), F.lit("empty")).otherwise(F.lit("ok"))
    return docs.select(id_col, status.alias("status"))


def path_layout_issues(files: DataFrame, catalog: DataFrame, root: str = "/corpus") -> DataFrame:
    """The first problem of every listed file, or 'ok'.

    In order: 'superseded' (a newer row lists the same path), 'unreadable' (null
    content), 'layout' (not exactly <root>/<taxonomy>/<label>/<name> for a catalog class),
    'retired' (its catalog class is retired), 'empty' (no token), 'ok'.
    Returns file_id, path, issue. File contents are reduced to two flags where they are read.
    """
    versions = version_ranks(files, F.col("raw").isNull().alias("_unreadable"), (F.size(tokens("raw")) == 0).alias("_empty"))
    parts = F.split(F.col("path"), "/")
    well_formed = (F.size(parts) == 5) & (F.get(parts, 0) == "") & (F.concat(F.lit("/"), F.get(parts, 1)) == root)
    cat = catalog.select(
        F.col("taxonomy").alias("_tax"), F.col("label").alias("_label"), F.col("status").alias("_status")
    )
    located = versions.withColumn("_tax", F.when(well_formed, path_segment("path", 3))).withColumn(
        "_label", F.when(well_formed, path_segment("path", 4))
    )
    # The catalog has one row per class, so this join never multiplies rows.
    joined = located.join(cat, ["_tax", "_label"], "left")
    issue = (
        F.when(F.col("version") > 1, "superseded")
        .when(F.col("_unreadable"), "unreadable")
        .when(F.col("_status").isNull(), "layout")
        .when(F.col("_status") == "retired", "retired")
        .when(F.col("_empty"), "empty")
        .otherwise("ok")
    )
    return joined.select("file_id", "path", issue.alias("issue"))


PATH_ISSUES = ("superseded", "unreadable", "layout", "retired", "empty", "ok")


def quarantine_with_counts(issues: DataFrame, target: str, kinds=PATH_ISSUES) -> dict:
    """Write the rows whose issue is not 'ok' to ``target`` and return the number of rows
    per issue, counted while the quarantine is written (no second pass)."""
    from pyspark.sql import Observation

    obs = Observation("issues")
    observed = issues.observe(obs, *[F.count(F.when(F.col("issue") == k, 1)).alias(k) for k in kinds])
    observed.filter(F.col("issue") != "ok").write.mode("errorifexists").parquet(target)
    return dict(obs.get)


def packed_key_issues(records: DataFrame) -> DataFrame:
    """The first problem of every packed record, or 'ok': 'no_separator', 'extra_separator',
    'null_text', 'duplicate_key' (another record has the same key). Returns container,
    record_no, issue."""
    n_colons = F.size(F.split(F.col("key"), ":", -1)) - 1
    records = records.select("container", "record_no", "key", F.col("text").isNull().alias("_no_text"))
    key_uses = records.groupBy("key").agg(F.count(F.lit(1)).alias("_uses"))
    issue = (
        F.when(n_colons == 0, "no_separator")
        .when(n_colons > 1, "extra_separator")
        .when(F.col("_no_text"), "null_text")
        .when(F.col("_uses") > 1, "duplicate_key")
        .otherwise("ok")
    )
    return records.join(key_uses, "key").select("container", "record_no", issue.alias("issue"))


def legacy_marker(text_col: str = "text"):
    """True when a packed text bears the old packer's tail: ' null ' at the end, or is
    exactly 'null '. False for null text."""
    t = F.col(text_col)
    return F.coalesce(t.endswith(" null ") | (t == "null "), F.lit(False))


def file_name_collisions(docs: DataFrame) -> DataFrame:
    """File names used under two or more classes: doc_name, n_labels, n_docs and the
    labels in byte order."""
    return (
        docs.groupBy("doc_name")
        .agg(
            F.countDistinct("label").alias("n_labels"),
            F.count(F.lit(1)).alias("n_docs"),
            F.array_sort(F.collect_set("label")).alias("labels"),
        )
        .filter(F.col("n_labels") >= 2)
    )


def train_test_overlap(split_docs: DataFrame, id_col: str = "path") -> DataFrame:
    """Test documents whose exact text also occurs on the training side.

    Texts are told apart by their SHA-256 digest and length, so no text is shuffled. Copies
    are counted once per text and label; the join then adds one row of counts to each test
    document, which lets Spark split a very common text over several tasks. Returns id,
    n_train_copies, n_same_label.
    """
    same_text = ["_digest", "_length"]
    hashed = split_docs.filter(F.col("text").isNotNull()).select(
        id_col, "side", "label", F.sha2("text", 256).alias("_digest"), F.octet_length("text").alias("_length")
    )
    in_train = F.count(F.when(F.col("side") == "train", 1))
    copies = (
        hashed.groupBy(*same_text, "label")
        .agg(in_train.alias("n_same_label"))
        .withColumn("n_train_copies", F.sum("n_same_label").over(Window.partitionBy(*same_text)))
        .filter("n_train_copies > 0")
    )
    test = hashed.filter(F.col("side") == "test")
    return test.join(copies, [*same_text, "label"]).select(id_col, "n_train_copies", "n_same_label")


def unknown_term_share(test_docs: DataFrame, model: NaiveBayesModel, id_col: str = "path", text_col: str = "text") -> DataFrame:
    """Per document: n_tokens, n_unknown (tokens outside the model's vocabulary) and their share."""
    tokenizer = model.tokenizer
    tf = document_term_frequencies(test_docs, id_col, text_col, tokenizer)
    tf, vocabulary = ready_to_join(model, tf, model.vocabulary().select("term"), [id_col])
    known = tf.join(vocabulary, ["term", "_salt"], "left_semi").groupBy(id_col).agg(
        F.sum("tf").cast("bigint").alias("_known")
    )
    lengths = document_lengths(test_docs, id_col, text_col, tokenizer)
    out = lengths.join(known, id_col, "left").select(
        id_col, "n_tokens", (F.col("n_tokens") - F.coalesce("_known", F.lit(0))).cast("bigint").alias("n_unknown")
    )
    return out.withColumn("share", F.when(F.col("n_tokens") > 0, F.col("n_unknown") / F.col("n_tokens")))


def corpus_profile(docs: DataFrame, tokenizer: str = "whitespace") -> DataFrame:
    """Per class: documents, null and token-less texts, min/max/mean tokens and bytes."""
    n = F.size(tokens("text", tokenizer))
    rows = docs.select("label", "text", "n_bytes", F.when(F.col("text").isNotNull(), n).alias("_n"))
    return rows.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count(F.when(F.col("text").isNull(), 1)).alias("n_null"),
        F.count(F.when(F.col("_n") == 0, 1)).alias("n_empty"),
        F.min("_n").cast("bigint").alias("min_tokens"),
        F.max("_n").cast("bigint").alias("max_tokens"),
        F.avg("_n").alias("avg_tokens"),
        F.sum("n_bytes").cast("bigint").alias("total_bytes"),
    )


def utc_date(time_col: str) -> Column:
    """The date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time_col) / 86_400_000_000).cast("int"))


def late_arrivals(messages: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Per sender and event day (UTC, whatever the session time zone): messages sent more than ``lateness_seconds`` after
    they were produced, and the largest delay in whole seconds."""
    delay = F.unix_micros("sent_at") - F.unix_micros("event_time")
    late = messages.withColumn("_delay", delay).filter(F.col("_delay") > lateness_seconds * 1_000_000)
    return late.groupBy("sender", utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_late"), F.floor(F.max("_delay") / 1_000_000).cast("bigint").alias("max_delay_seconds")
    )
