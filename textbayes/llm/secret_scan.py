"""Secrets in texts: fixed patterns, and strings that look random to character Markov models.

Everything is built from DataFrame functions. Two models of which character follows which are counted,
one from random strings and one from ordinary identifiers. A string is reported when the first model
explains it better: its mean log-likelihood ratio is above a threshold.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A keyword with an assigned value, an access key and a hexadecimal string, in the order they are listed.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED = 6
# Strings that the Markov models judge: long enough to tell, and with a letter.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
THRESHOLD = 0.7
# Fewer different characters are filling or a ruled line; a random hexadecimal string of 20 has fewer once in three million.
MIN_DISTINCT = 6
SAMPLE_DOCUMENTS = 2000
SAMPLE_STRINGS = 3000
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"

_SPAN = "struct<start:int,end:int,value:string>"


def _spans(text: Column, pattern: str) -> Column:
    """Start, end (exclusive) and text of each match, in code points: pieces between matches give the offsets."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.char_length(piece["gap"])
        end = start + F.coalesce(F.char_length(piece["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
    located = F.aggregate(pieces, begin, step, lambda done: F.filter(done["spans"], lambda span: span["value"].isNotNull()))
    return F.when(text.rlike(pattern), located).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _pairs(samples: DataFrame) -> DataFrame:
    at = F.explode(F.sequence(F.lit(1), F.char_length("text") - 1)).alias("at")
    long_enough = samples.where(F.char_length("text") > 1)
    return long_enough.select("text", "secret", at).select("secret", F.substring("text", F.col("at"), F.lit(2)).alias("pair"))


def train_character_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs from labelled ``samples`` (text, secret boolean).

    Entry ``67 * a + b`` is for character a followed by b, by place in ``ALPHABET`` from 1; unknown
    characters are place 0. The counts are aggregated by Spark; at most 67 x 67 pairs reach the driver.
    """
    size = len(ALPHABET) + 1
    counts = {True: [0.0] * size * size, False: [0.0] * size * size}
    for row in _pairs(samples).groupBy("secret", _code(F.col("pair"), 1).alias("a"), _code(F.col("pair"), 2).alias("b")).count().collect():
        counts[row.secret][size * row.a + row.b] = row["count"]

    def logs(flat: list[float]) -> list[float]:
        """Log probabilities of the second character; rare first characters lean on the overall shares."""
        overall = [sum(flat[b::size]) + 1 for b in range(size)]
        overall = [n / sum(overall) for n in overall]
        rows = [flat[i : i + size] for i in range(0, size * size, size)]
        return [math.log((n + 10 * share) / (sum(row) + 10)) for row in rows for n, share in zip(row, overall)]

    return [x - y for x, y in zip(logs(counts[True]), logs(counts[False]))]


def _code(text: Column, at: Column | int) -> Column:
    """The place in ``ALPHABET`` of the character at ``at``, from 1; 0 if it isn't there."""
    return F.call_function("instr", F.lit(ALPHABET), F.substring(text, F.lit(at) if isinstance(at, int) else at, F.lit(1)))


def labelled_samples(documents: DataFrame) -> DataFrame:
    """(text, secret): random hexadecimal, base-64 and upper-case strings, and words of up to 2,000 documents,
    alone and joined into names.

    The documents are chosen by a hash of their ids, thinned out before they are put in order, so no text
    is moved for the choice and the ids to order don't grow with the corpus."""
    spark: SparkSession = documents.sparkSession
    digest = F.sha2(F.col("id").cast("string"), 256)
    random = spark.range(SAMPLE_STRINGS).select(
        F.explode(F.array(
            F.substring(digest, 1, 40),
            F.translate(F.base64(F.unhex(digest)), "=", ""),
            F.upper(F.regexp_replace(F.base64(F.unhex(digest)), "[^A-Za-z0-9]", "")),
        )).alias("text")
    ).withColumn("secret", F.lit(True))
    ids = documents.where("doc_id is not null").select("doc_id")
    some = ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, ids.count() // (4 * SAMPLE_DOCUMENTS)))) == 0)
    chosen = some.distinct().orderBy(F.xxhash64(F.lit(1), "doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    texts = documents.where("text is not null").join(F.broadcast(chosen), "doc_id").select("text")
    # Neighbouring words joined like the names in programs, paths and addresses.
    run = F.explode(F.regexp_extract_all("text", F.lit(r"[A-Za-z]{2,}(?: [A-Za-z]{2,}){2}"), F.lit(0))).alias("run")
    names = texts.select(run).select(F.get(F.array(
        F.concat(F.translate("run", " ", "_"), F.lit("_"), F.char_length("run")),
        F.concat(F.translate("run", " ", "-"), F.char_length("run")),
        F.translate("run", " ", "/"),
        F.replace(F.initcap("run"), F.lit(" "), F.lit("")),
    ), F.pmod(F.xxhash64("run"), F.lit(4))).alias("text"))
    words = texts.select(F.explode(F.regexp_extract_all("text", F.lit(r"[A-Za-z_-]{4,}"), F.lit(0))).alias("text"))
    return random.union(words.union(names).withColumn("secret", F.lit(False)))


def scan_secrets(documents: DataFrame, ratios: list[float]) -> DataFrame:
    """(doc_id, spans) for each row of ``documents`` (doc_id, text); spans hold kind, start, end and value.

    Spans are sorted by start, then by kind: assign, access, hex, random. Random spans come from the
    Markov models and never overlap the others. Places count code points, with the end exclusive. A null
    or empty text has no spans. Null ids stay null, and repeated rows give repeated results. Other columns
    are ignored.
    """
    text = F.col("text")
    docs = documents.select(F.col("doc_id").cast("long"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))
    found = {kind: _spans(text, pattern) for kind, pattern in PATTERNS.items()}
    found["assign"] = F.filter(
        found["assign"], lambda span: F.char_length(F.regexp_extract(span["value"], PATTERNS["assign"], 1)) >= MIN_ASSIGNED
    )
    found["random"] = F.filter(
        _spans(text, CANDIDATE), lambda span: span["value"].rlike("[A-Za-z]")
    )
    located = docs.select("doc_id", *[spans.alias(kind) for kind, spans in found.items()])
    base = F.concat(*PATTERNS)
    size = len(ALPHABET) + 1
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")

    def looks_random(span: Column) -> Column:
        codes = F.transform(F.split(span["value"], ""), lambda c: F.call_function("instr", F.lit(ALPHABET), c))
        n = F.char_length(span["value"]) - 1
        pairs = F.zip_with(F.slice(codes, F.lit(1), n), F.slice(codes, F.lit(2), n), lambda a, b: F.get(table, a * size + b))
        mean = F.aggregate(pairs, F.lit(0.0), lambda total, ratio: total + ratio) / n
        return (F.size(F.array_distinct(codes)) >= MIN_DISTINCT) & (mean > THRESHOLD)

    free = F.filter("random", lambda one: ~F.exists(base, lambda other: (one["start"] < other["end"]) & (other["start"] < one["end"])))
    located = located.withColumn("random", F.when(F.size("random") > 0, F.filter(free, looks_random)).otherwise(F.col("random")))

    def named(kind: str, order: int) -> Column:
        return F.transform(kind, lambda span: F.struct(
            span["start"].alias("start"), F.lit(order).alias("order"), span["end"].alias("end"),
            F.lit(kind).alias("kind"), span["value"].alias("value"),
        ))

    every = F.array_sort(F.concat(*[named(kind, order) for order, kind in enumerate([*PATTERNS, "random"])]))
    return located.select("doc_id", every.alias("spans"))
