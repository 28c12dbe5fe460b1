"""Dropping lines that repeat across documents, with DataFrame functions only.

Lines are normalised and hashed, each hash's distinct documents are counted, and lines of hashes in
too many documents are dropped except in the document with the smallest id. Only hashes, ids and
positions are shuffled for the counts; each text moves once, when its lines are put together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textbayes.llm.tables import saved, unused_names

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def drop_repeated_lines(documents: DataFrame, min_documents: int = 2, min_length: int = 10) -> DataFrame:
    """``documents`` (doc_id, text, ...) with each text cleared of repeated lines, plus n_lines and n_dropped.

    A line's key is the line without white space at its ends and with A-Z lower-cased. Lines whose key
    has at least ``min_length`` code points and occurs in at least ``min_documents`` documents stay only
    in the smallest doc_id that has them. The other lines are joined by line feeds in their old order.
    ``n_lines`` counts the lines before, ``n_dropped`` those dropped.

    Null and empty texts are one empty line and become empty. A row without doc_id keeps its lines and
    isn't counted as a document. Rows that repeat a doc_id are one document. Other columns pass through,
    except older columns named n_lines or n_dropped, which are replaced.
    """
    row_id, mark, lines, gone = unused_names(documents, "row_id", "mark", "lines", "gone")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    marked = documents.withColumns(
        {row_id: F.col("doc_id").cast("long"), mark: F.xxhash64(text), lines: F.split(text, "\n", -1)}
    ).drop("text")

    keys = (
        documents.where("doc_id is not null")
        .select(F.col("doc_id").cast("long").alias("id"), F.xxhash64(text).alias("mark"), F.posexplode(F.split(text, "\n", -1)).alias("pos", "line"))
        .select("id", "mark", "pos", F.trim(F.col("line"), F.lit(WHITE_SPACE)).alias("line"))
        .where(F.char_length("line") >= min_length)
        .select("id", "mark", "pos", ascii_lower(F.col("line")).alias("key"))
        .select("id", "mark", "pos", F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b"))
    )
    keys = saved(keys, "line-hashes")
    # Once written, it meets a very common line in a plain join, which Spark can split over many tasks.
    repeated = saved(
        keys.select("a", "b", "id").distinct()
        .groupBy("a", "b").agg(F.count("*").alias("n"), F.min("id").alias("keeper"))
        .where(F.col("n") >= min_documents).select("a", "b", "keeper"),
        "repeated-lines",
    )
    dropped = (
        keys.join(repeated, ["a", "b"]).where("id > keeper")
        .groupBy(F.col("id").alias(row_id), F.col("mark").alias(mark)).agg(F.collect_set("pos").alias(gone))
    )
    positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    kept = F.when(F.col(gone).isNull(), F.col(lines)).otherwise(F.transform(positions, lambda i: F.get(lines, i)))
    return (
        marked.join(dropped, [row_id, mark], "left")
        .withColumns({
            "text": F.array_join(kept, "\n"),
            "n_lines": F.size(lines).cast("long"),
            "n_dropped": F.coalesce(F.size(gone), F.lit(0)).cast("long"),
        })
        .drop(row_id, mark, lines, gone)
        .select(*[c for c in documents.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")
    )
