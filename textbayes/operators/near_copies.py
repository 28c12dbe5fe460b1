"""Near copies of documents: an exact similarity join over sets of phrases.

A document's phrases are its distinct runs of three tokens, as 64-bit hashes. Two documents
are near copies if they share a given part of all phrases found in either. Comparing every
pair is avoided by prefix filtering: with each set's phrases ordered from rare to common, two
similar sets must share one among the first few of both. So only those are joined on, which
keeps common phrases, such as a footer in every fifth document, out of the join. Candidates
are then compared on their whole sets, so no near copy is missed and none is reported wrongly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textbayes.functions.text import tokens
from textbayes.operators.limits import MAX_BROADCAST_IDS
from textbayes.workspace import fresh_dir

PHRASE_TOKENS = 3
# Frequencies are kept for so many buckets of phrases, whatever the number of phrases.
BUCKET_BITS = 20


def phrases(toks: Column) -> Column:
    """The distinct runs of three tokens as hashes; fewer tokens are one phrase, none give none."""
    n = F.size(toks)
    runs = F.transform(
        F.sequence(F.lit(0), n - PHRASE_TOKENS), lambda i: F.xxhash64(*[F.get(toks, i + k) for k in range(PHRASE_TOKENS)])
    )
    short = F.when(n > 0, F.array(F.xxhash64(toks))).otherwise(F.array().cast("array<bigint>"))
    return F.when(n >= PHRASE_TOKENS, F.array_distinct(runs)).otherwise(short)


def phrase_sets(docs: DataFrame, id_cols: list[str], tokenizer: str = "whitespace") -> DataFrame:
    """(ids..., set_id, phrases) of every document with tokens; equal sets have equal ids."""
    # As a generated column the tokens are split once; otherwise each use would repeat it.
    toks = docs.filter(F.col("text").isNotNull()).select(*id_cols, F.explode(F.array(tokens("text", tokenizer))).alias("_tokens"))
    sets = toks.select(*id_cols, phrases(F.col("_tokens")).alias("phrases")).filter(F.size("phrases") > 0)
    ordered = F.array_sort("phrases")
    return sets.select(*id_cols, F.struct(F.xxhash64(ordered).alias("a"), F.xxhash64(F.lit(1), ordered).alias("b")).alias("set_id"), "phrases")


def phrase_frequencies(sets: DataFrame) -> np.ndarray:
    """How many sets have a phrase of each bucket, by the last ``BUCKET_BITS`` bits of the phrase."""
    bucket = F.col("phrase").bitwiseAND(F.lit((1 << BUCKET_BITS) - 1)).cast("int").alias("bucket")
    rows = sets.select(F.explode("phrases").alias("phrase")).groupBy(bucket).agg(F.count(F.lit(1)).alias("n")).toPandas()
    out = np.zeros(1 << BUCKET_BITS, np.int64)
    out[rows["bucket"]] = rows["n"]
    return out


def rarest_phrases(sets: DataFrame, percent: int, frequencies: np.ndarray) -> DataFrame:
    """(set_id, size, phrase, place): the phrases of each set, from rare to common, among which any
    set with a similarity of ``percent`` must have one too. Places count from 1.

    Any order that is the same for all sets will do, so the ``frequencies`` of buckets are enough. Each
    set is ordered where it is read. A phrase alone in its bucket can't be shared; it only takes its place.
    """

    def first_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ends = part.column(1).offsets.to_numpy().astype(np.int64)
                phrases = part.column(1).values.to_numpy()[ends[0] : ends[-1]]
                size, starts = np.diff(ends), ends[:-1] - ends[0]
                row = np.repeat(np.arange(len(size)), size)
                n = frequencies[phrases & (len(frequencies) - 1)]
                order = np.lexsort((phrases, n, row))
                place = np.arange(len(row)) - starts[row] + 1
                shared_at_least = -(-size * percent // 100)
                kept = (place <= (size - shared_at_least + 1)[row]) & (n[order] > 1)
                row = row[kept]
                columns = [part.column(0).take(pa.array(row)), pa.array(size[row]), pa.array(phrases[order][kept]), pa.array(place[kept])]
                yield pa.RecordBatch.from_arrays(columns, ["set_id", "size", "phrase", "place"])

    schema = f"set_id {sets.schema['set_id'].dataType.simpleString()}, size long, phrase long, place long"
    return sets.select("set_id", "phrases").mapInArrow(first_phrases, schema)


def similar_sets(left: DataFrame, right: DataFrame, percent: int = 70) -> DataFrame:
    """(left_id, right_id, similarity) for all pairs of distinct sets (set_id, phrases), one from each
    side, that share at least ``percent`` percent of the phrases found in either.

    A set found on both sides is paired with itself. A frequent phrase may lie in many prefixes; its
    rows are split by Spark's skew handling, as nothing is grouped by phrase after the join.
    """
    spark = left.sparkSession
    work = fresh_dir(spark, "similar-sets")
    sides = left.select("set_id", "phrases", F.lit(True).alias("on_left")).unionByName(
        right.select("set_id", "phrases", F.lit(False).alias("on_left"))
    )
    # Only sets that several documents have are brought together; the phrases of all others stay where they are.
    sides.groupBy("set_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("set_id").write.parquet(f"{work}/repeated")
    repeated = spark.read.parquet(f"{work}/repeated")
    few = repeated.count() <= MAX_BROADCAST_IDS
    copies = sides.join(F.broadcast(repeated), "set_id", "left_semi") if few else sides
    copies.groupBy("set_id").agg(
        F.first("phrases").alias("phrases"), F.bool_or("on_left").alias("on_left"), F.bool_or(~F.col("on_left")).alias("on_right")
    ).write.parquet(f"{work}/sets")
    sets = spark.read.parquet(f"{work}/sets")
    if few:
        sets = sets.unionByName(sides.join(F.broadcast(repeated), "set_id", "left_anti").withColumn("on_right", ~F.col("on_left")))
    frequencies = phrase_frequencies(sets)

    one = rarest_phrases(sets.filter("on_left"), percent, frequencies).toDF("left_id", "m", "phrase", "i")
    two = rarest_phrases(sets.filter("on_right"), percent, frequencies).toDF("right_id", "n", "phrase", "j")
    # Sets that first meet at places i and j share at most what is left of the smaller rest.
    still_shared = F.least(F.col("m") - F.col("i"), F.col("n") - F.col("j")) + 1
    enough = still_shared * (100 + percent) >= percent * (F.col("m") + F.col("n"))
    met = one.join(two, "phrase").filter(enough).filter("left_id != right_id").select("left_id", "right_id").distinct()
    met.write.parquet(f"{work}/candidates")

    pairs = spark.read.parquet(f"{work}/candidates")
    # Most sets have no candidate, and their phrases stay where they are.
    in_pairs = pairs.select(F.explode(F.array("left_id", "right_id")).alias("set_id")).distinct()
    compared = sets.join(F.broadcast(in_pairs) if in_pairs.count() <= MAX_BROADCAST_IDS else in_pairs, "set_id", "left_semi")
    for side in ("left", "right"):
        pairs = pairs.join(compared.select(F.col("set_id").alias(f"{side}_id"), F.col("phrases").alias(f"_{side}")), f"{side}_id")
    shared = F.size(F.array_intersect("_left", "_right"))
    pairs = pairs.select("left_id", "right_id", shared.alias("shared"), (F.size("_left") + F.size("_right") - shared).alias("either"))
    similar = pairs.filter(F.col("shared") * 100 >= percent * F.col("either")).select(
        "left_id", "right_id", (F.col("shared") / F.col("either")).alias("similarity")
    )
    same = sets.filter("on_left AND on_right").select(F.col("set_id").alias("left_id"), F.col("set_id").alias("right_id"), F.lit(1.0).alias("similarity"))
    return similar.unionByName(same)


def near_copies_in(docs: DataFrame, others: DataFrame, id_col: str = "path", percent: int = 70) -> DataFrame:
    """Documents of ``docs`` that have near copies among ``others`` (id_col, label, text each).

    Returns id_col, n_copies, n_same_label (copies with the document's own label) and
    max_similarity. Equal phrase sets are compared once, however many documents have them.
    Documents with null text or no tokens take no part.
    """
    spark = docs.sparkSession
    work = fresh_dir(spark, "phrase-sets")
    for name, side in (("docs", docs), ("others", others)):
        phrase_sets(side, [id_col, "label"]).write.parquet(f"{work}/{name}")
    docs, others = (spark.read.parquet(f"{work}/{name}") for name in ("docs", "others"))
    links = similar_sets(docs, others, percent)
    per_label = others.groupBy(F.col("set_id").alias("right_id"), "label").agg(F.count(F.lit(1)).alias("n"))
    found = links.join(per_label, "right_id").groupBy(F.col("left_id").alias("set_id"), "label").agg(
        F.sum("n").alias("n"), F.max("similarity").alias("similarity")
    )
    found = found.groupBy("set_id").agg(
        F.sum("n").alias("n_copies"),
        F.max("similarity").alias("max_similarity"),
        F.map_from_entries(F.collect_list(F.struct(F.coalesce("label", F.lit("")).alias("label"), "n"))).alias("by_label"),
    )
    same = F.coalesce(F.try_element_at("by_label", F.coalesce("label", F.lit(""))), F.lit(0)).cast("bigint")
    return docs.drop("phrases").join(found, "set_id").select(id_col, "n_copies", same.alias("n_same_label"), "max_similarity")
