"""Drawing documents so that their words resemble those of a target set.

Features are runs of consecutive words, hashed into buckets by their CRC-32. Each text is scanned once,
storing the running CRC after every word. CRC-32 is linear over GF(2), so the CRC of any run follows from
the running values at its two ends: the earlier one is shifted by the run's length and cancelled out.

A bucket's gain is the log ratio of its smoothed shares in the target and in the corpus. A document's
weight is the mean gain of its features, and seeded Gumbel noise turns the highest scores into a random
draw with those weights.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textbayes.llm.tables import saved
from textbayes.llm.words import text_groups
from textbayes.operators.ordering import with_global_position

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SPACE_CRC = np.uint32(zlib.crc32(b" "))


def _shift_tables() -> np.ndarray:
    """Entry [k, i, b]: what byte i of a CRC, if it is b, becomes when 2^k zero bytes follow."""
    bits = np.arange(256)
    by_byte = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in bits], np.uint32)
    one = np.stack([by_byte, *[bits.astype(np.uint32) << np.uint32(8 * i) for i in range(3)]])
    tables = [one]
    for _ in range(31):
        tables.append(_lookup(tables[-1], _lookup(tables[-1], np.arange(256, dtype=np.uint32) << np.uint32([[0], [8], [16], [24]]))))
    return np.stack(tables)


def _lookup(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


SHIFTS = _shift_tables()


def shifted(crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The part that each CRC adds to the CRC of a text that goes on for ``lengths`` more bytes."""
    crc, k = crc.copy(), 0
    while (lengths >> k).any():
        own = np.flatnonzero(lengths >> k & 1)
        crc[own] = _lookup(SHIFTS[k], crc[own])
        k += 1
    return crc


def run_crcs(texts: list[bytes], longest: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every run of 1 to ``longest`` words, joined by single spaces, of each lower-case text.

    Returns the values text by text, how many each text has, and how many words."""
    words, lengths, before, after = [], [], [], []
    for text in texts:
        own = WORD.findall(text)
        running = list(accumulate(own, lambda crc, word: zlib.crc32(word, zlib.crc32(b" ", crc)), initial=0))
        words.append(len(own))
        lengths += map(len, own)
        before += running[:-1]
        after += running[1:]
    words, lengths, after = np.array(words, np.int64), np.array(lengths, np.int64), np.array(after, np.uint32)
    ends = np.cumsum(lengths + 1)
    # Every word follows a space in the running text, which the run that it begins leaves out.
    before = shifted(np.array(before, np.uint32), np.ones(len(after), np.int64)) ^ SPACE_CRC
    owner = np.repeat(np.arange(len(texts)), words)
    left = np.repeat(np.cumsum(words), words) - np.arange(len(after))
    crcs, owners = [], []
    for n in range(1, longest + 1):
        first = np.flatnonzero(left >= n)
        last = first + n - 1
        crcs.append(after[last] ^ shifted(before[first], ends[last] - ends[first] + lengths[first]))
        owners.append(owner[first])
    crcs, owners = np.concatenate(crcs), np.concatenate(owners)
    return crcs[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(texts)), words


def feature_buckets(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """(id, words, found) for each row of ``texts`` (id, text): its word count and its features' buckets."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_groups(batch.column(1)):
                lower = data.tobytes().lower()
                crcs, sizes, words = run_crcs([lower[a:b] for a, b in zip(offsets[:-1], offsets[1:])], longest)
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                found = pa.ListArray.from_arrays(pa.array(ends), pa.array((crcs % np.uint32(buckets)).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(words)), pa.array(words), found], ["id", "words", "found"])

    return texts.mapInArrow(described, "id long, words long, found array<int>")


def _bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket; at most ``buckets`` rows reach the driver."""
    counts = features.select(F.explode("found").alias("bucket")).groupBy("bucket").count().toPandas()
    out = np.zeros(buckets)
    out[counts["bucket"]] = counts["count"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """floor(1000 ln(target share / corpus share)) of each bucket, both smoothed by one."""
    buckets = len(corpus)
    ratio = (target + 1) * (corpus.sum() + buckets) / ((corpus + 1) * (target.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def resample_towards(
    documents: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for each row of ``documents`` (doc_id, text).

    Words are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased; features are runs
    of 1 to ``longest`` words. ``target`` (text) holds texts of the wanted kind. ``weight`` is the mean gain
    of a document's features, rounded down, or 0 without features. ``percent`` percent of the documents
    with at least ``min_words`` words are drawn, by highest score; ties go to the smaller doc_id. They are
    ranked from 1, and the others have a null rank.

    Null texts are empty. Each row is a document of its own; rows that repeat a doc_id get the same noise.
    A row without doc_id takes part with the noise of an empty id. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
    features = saved(feature_buckets(texts, longest, buckets), "features")
    wanted = target.select(F.lit(0).cast("long").alias("id"), F.col("text").cast("string"))
    gains = bucket_gains(_bucket_counts(features, buckets), _bucket_counts(feature_buckets(wanted, longest, buckets), buckets))

    @F.pandas_udf("long")
    def weight(found: pd.Series) -> pd.Series:
        return found.map(lambda own: int(gains[own].sum()) // len(own) if len(own) else 0)

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = features.select(F.col("id").alias("doc_id"), "words", F.size("found").cast("long").alias("n_features"), weight("found").alias("weight"))
    scored = scored.withColumns({"score": F.col("weight") + noise, "left_out": F.col("words") < min_words})
    eligible = features.where(F.col("words") >= min_words).count()
    ranked = with_global_position(scored.withColumn("lowest_first", -F.col("score")), ["left_out", "lowest_first", "doc_id"], "place")
    drawn = F.when(F.col("place") <= percent * eligible // 100, F.col("place"))
    return ranked.select("doc_id", "n_features", "weight", "score", drawn.alias("rank"))
