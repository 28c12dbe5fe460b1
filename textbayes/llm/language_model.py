"""Scoring texts with a bigram model smoothed by deleted interpolation.

The probability of a word mixes three estimates: its share after the word before it, its share overall,
and an even share for every known word and one unknown. The weights depend on how often the word before
was seen (context-frequency buckets). Expectation-maximisation learns them on deleted counts: each
occurrence is taken out of the counts before it is predicted, so every training text serves as held-out text.

Texts are encoded in chunks of about 750,000 words, as rows of packed numbers. Counting sends each
chunk's distinct words, then its distinct word pairs, to the task that owns their range of hashes, and
the corpus-wide counts back. So a word in every text costs one entry per chunk, and nothing is collected
but the histogram the weights are learned from, whose size is fixed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textbayes.llm.tables import saved
from textbayes.llm.words import mix, text_groups, word_hashes

CHUNK_WORDS = 750_000
RANGE_KEYS = 1_000_000
END = np.uint64(0x5851F42D4C957F2D)
CONTEXT_BUCKETS = 20
BINS = 64
ROUNDS = 60

_CHUNK = "chunk long, doc_ids binary, known_ids binary, trained binary, ends binary, words binary, low binary, high binary"


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """Chunks of texts: their ids, where each ends, distinct word hashes, and a number for each word."""
    parts, size, made = [], 0, 0

    def chunk() -> pd.DataFrame:
        ids, known, trained, tokens, lengths = (np.concatenate(column) for column in zip(*parts))
        words, codes = np.unique(tokens, return_inverse=True)
        codes = codes.astype(np.uint32)
        number = (TaskContext.get().partitionId() << 32) + made
        arrays = (ids, known, trained, np.cumsum(lengths), words, codes.astype(np.uint16), (codes >> 16).astype(np.uint16))
        names = [field.split()[0] for field in _CHUNK.split(", ")]
        return pd.DataFrame([[number, *(x.tobytes() for x in arrays)]], columns=names)

    for batch in batches:
        ids = batch.column(0)
        numbers, known = ids.fill_null(0).to_numpy(zero_copy_only=False), ids.is_valid().to_numpy(zero_copy_only=False)
        trained = batch.column(2).fill_null(False).to_numpy(zero_copy_only=False)
        for first, data, offsets in text_groups(batch.column(1)):
            words, at = word_hashes(data, offsets)
            last = first + len(at) - 1
            parts.append((numbers[first:last], known[first:last], trained[first:last], np.insert(words, at[1:], END), np.diff(at) + 1))
            size += len(parts[-1][3])
            if size >= CHUNK_WORDS:
                yield chunk()
                parts, size, made = [], 0, made + 1
    if parts:
        yield chunk()


class Chunk:
    """The arrays of an encoded chunk."""

    def __init__(self, row):
        self.number = int(row.chunk)
        self.doc_ids, self.ends = np.frombuffer(row.doc_ids, np.int64), np.frombuffer(row.ends, np.int64)
        self.known_ids, self.trained = np.frombuffer(row.known_ids, bool), np.frombuffer(row.trained, bool)
        self.words = np.frombuffer(row.words, np.uint64)
        self.codes = np.frombuffer(row.low, np.uint16) + (np.frombuffer(row.high, np.uint16).astype(np.int64) << 16)
        self.lengths = np.diff(self.ends, prepend=0)
        self.learned = np.repeat(self.trained, self.lengths)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pair hashes, each word's place among them, and the word before it; a text starts after an end."""
        end = np.searchsorted(self.words, END)
        before = np.roll(self.codes, 1)
        before[(self.ends - self.lengths)] = end
        keys = mix(self.words[before] * np.uint64(0xA0761D6478BD642F) + self.words[self.codes]) >> np.uint64(16)
        keys, place = np.unique(keys, return_inverse=True)
        return keys, place, before


def _pieces(chunk: int, keys: np.ndarray, counts: np.ndarray, bits: int, ranges: int) -> pd.DataFrame:
    """A chunk's keys and counts, one row for each range of keys; keys are sorted and split in two halves."""
    edges = [(i << bits) // ranges for i in range(1, ranges)]
    cuts = [0, *np.searchsorted(keys, np.array(edges, np.uint64)).tolist(), len(keys)]
    rows = [
        (part, chunk, keys[a:b].astype(np.uint32).tobytes(), (keys[a:b] >> np.uint64(32)).astype(np.uint32).tobytes(), counts[a:b].tobytes())
        for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b
    ]
    return pd.DataFrame(rows, columns=["part", "chunk", "low", "high", "counts"])


_SENT = "part int, chunk long, low binary, high binary, counts binary"


def _totals(rows: pd.DataFrame) -> pd.DataFrame:
    """For each chunk's keys of one range, how often the corpus has them; plus how many there are."""
    keys = np.concatenate([
        np.frombuffer(low, np.uint32) + (np.frombuffer(high, np.uint32).astype(np.uint64) << np.uint64(32))
        for low, high in zip(rows["low"], rows["high"])
    ])
    counts = np.concatenate([np.frombuffer(x, np.int64) for x in rows["counts"]])
    place = np.unique(keys, return_inverse=True)[1]
    total = np.zeros(int(place.max()) + 1, np.int64)
    np.add.at(total, place, counts)
    ends = np.cumsum([len(x) // 8 for x in rows["counts"]])
    own = np.split(total[place], ends[:-1])
    return pd.DataFrame({
        "part": rows["part"], "chunk": rows["chunk"], "totals": [x.tobytes() for x in own],
        "distinct": [int((total > 0).sum())] + [0] * (len(rows) - 1), "occurrences": [int(total.sum())] + [0] * (len(rows) - 1),
    })


def _corpus_counts(sent: DataFrame, name: str) -> DataFrame:
    return saved(
        sent.groupBy("part").applyInPandas(lambda rows: _totals(rows), "part int, chunk long, totals binary, distinct long, occurrences long"),
        name,
    )


def _joined(rows: pd.DataFrame) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, np.int64) for x in rows.sort_values("part")["totals"]])


def _estimates(pair: np.ndarray, context: np.ndarray, word: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares of a word after its context and overall."""
    return np.where(context > 0, pair / np.maximum(context, 1), 0.0), word / max(tokens, 1)


def context_bucket(context: np.ndarray) -> np.ndarray:
    """Buckets of contexts by the power of two of their count; bucket 0 is for unseen ones."""
    return np.minimum(np.frexp(context.astype(np.float64))[1], CONTEXT_BUCKETS - 1)


def _bin(share: np.ndarray) -> np.ndarray:
    """Logarithmic bins of shares: 0 for none, else two to a factor of two."""
    return np.where(share > 0, np.clip(BINS - 1 + np.round(2 * np.log2(np.maximum(share, 1e-300))), 1, BINS - 1), 0).astype(np.int64)


def learn_weights(histogram: np.ndarray, even: float) -> np.ndarray:
    """Mixture weights (pair, word, even) of each bucket, by expectation-maximisation.

    ``histogram`` counts deleted occurrences by bucket, bin of the share after the context, and bin of the
    share overall.
    """
    share = np.concatenate([[0.0], 2.0 ** ((np.arange(1, BINS) - (BINS - 1)) / 2)])
    parts = np.stack(np.broadcast_arrays(share[:, None], share[None, :], even))
    weights = np.tile(np.array([0.4, 0.5, 0.1]), (CONTEXT_BUCKETS, 1))
    for bucket, counts in enumerate(histogram):
        for _ in range(ROUNDS if counts.any() else 0):
            each = weights[bucket][:, None, None] * parts
            weights[bucket] = (each / each.sum(0) * counts).sum((1, 2)) + 1  # no estimate is ruled out
            weights[bucket] /= weights[bucket].sum()
    weights[0] = [0.0, *(weights[0][1:] / weights[0][1:].sum())]
    return weights


def score_texts(documents: DataFrame) -> DataFrame:
    """Log10 probabilities of the texts of ``documents`` (doc_id, text, trained) under a model learned from some.

    The model learns from rows whose ``trained`` is true. Each row gets ``n_tokens`` (its words and one
    end), ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (words alone, one added
    to each count) and ``score`` (the interpolated bigrams). A null or empty text is just the end. Rows
    that repeat a doc_id count again, and a null doc_id stays null. Without training rows every word is
    unknown and has probability one. Other columns are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("trained").cast("boolean"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _encoded(batches):
            yield pa.RecordBatch.from_pandas(chunk, preserve_index=False)

    chunks = saved(docs.mapInArrow(encode, _CHUNK), "encoded-texts")
    bytes_of = chunks.agg(F.sum(F.octet_length("words")).alias("words"), F.sum(F.octet_length("low")).alias("tokens")).first()
    word_ranges, pair_ranges = 1 + (bytes_of.words or 0) // (8 * RANGE_KEYS), 1 + (bytes_of.tokens or 0) // (2 * RANGE_KEYS)

    def send_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for one in map(Chunk, batch.itertuples()):
                counts = np.bincount(one.codes[one.learned], minlength=len(one.words))
                yield _pieces(one.number, one.words, counts, 64, word_ranges)

    words = _corpus_counts(chunks.mapInPandas(send_words, _SENT), "word-counts")
    sums = words.agg(F.sum("distinct").alias("distinct"), F.sum("occurrences").alias("tokens")).first()
    tokens, even = sums.tokens or 0, 1.0 / ((sums.distinct or 0) + 1)

    def send_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for one in map(Chunk, batch.itertuples()):
                keys, place, _ = one.pairs()
                yield _pieces(one.number, keys, np.bincount(place[one.learned], minlength=len(keys)), 48, pair_ranges)

    pairs = _corpus_counts(chunks.mapInPandas(send_pairs, _SENT), "pair-counts")
    counted = words.select("chunk", "part", "totals", F.lit(True).alias("single")).union(
        pairs.select("chunk", "part", "totals", F.lit(False).alias("single"))
    )

    def counts_of(chunk_rows: pd.DataFrame, counts: pd.DataFrame) -> tuple:
        one = Chunk(next(chunk_rows.itertuples()))
        word = _joined(counts[counts["single"]])
        _, place, before = one.pairs()
        return one, _joined(counts[~counts["single"]])[place], word[before], word[one.codes]

    def deleted(chunk_rows: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        one, pair, context, word = counts_of(chunk_rows, counts)
        pair, context, word = (x[one.learned] - 1 for x in (pair, context, word))
        after, overall = _estimates(pair, context, word, tokens - 1)
        cell, n = np.unique((context_bucket(context) * BINS + _bin(after)) * BINS + _bin(overall), return_counts=True)
        return pd.DataFrame({"cell": cell, "n": n})

    by_chunk = chunks.groupBy("chunk").cogroup(counted.groupBy("chunk"))
    histogram = np.zeros(CONTEXT_BUCKETS * BINS * BINS)
    cells = by_chunk.applyInPandas(lambda a, b: deleted(a, b), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    for row in saved(cells, "deleted-counts").collect():
        histogram[row.cell] = row.n
    weights = learn_weights(histogram.reshape(CONTEXT_BUCKETS, BINS, BINS), even)

    if not tokens:
        weights[:] = [0.0, 0.0, 1.0]

    def scores(chunk_rows: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        one, pair, context, word = counts_of(chunk_rows, counts)
        after, overall = _estimates(pair, context, word, tokens)
        mixed = weights[context_bucket(context)]
        log = np.log10(mixed[:, 0] * after + mixed[:, 1] * overall + mixed[:, 2] * even)
        base = np.log10((word + 1) / (tokens + 1 / even))
        starts = one.ends - one.lengths
        return pd.DataFrame({
            "doc_id": pd.array(one.doc_ids, "Int64"), "n_tokens": one.lengths, "n_known": np.add.reduceat((word > 0).astype(np.int64), starts),
            "train_tokens": tokens, "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(log, starts),
        }).assign(doc_id=lambda rows: rows["doc_id"].where(one.known_ids))

    return by_chunk.applyInPandas(
        lambda a, b: scores(a, b),
        "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
