"""Document quality from a conditional random field that labels each line good or bad.

A line is described by its characters and words and by those of the lines before and after it. The
field's forward-backward marginals, weighted by line length, add up to the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textbayes.llm.crf import ChainModel, marginals, train
from textbayes.llm.tables import saved
from textbayes.llm.words import text_groups, word_hashes, word_spans

TRAINING_DOCUMENTS = 4000
ACCEPTED = 0.3

_CODES = np.arange(256)
_LETTER = ((_CODES >= 65) & (_CODES <= 90)) | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128)
_CLASSES = {
    "upper": (_CODES >= 65) & (_CODES <= 90),
    "digit": (_CODES >= 48) & (_CODES <= 57),
    "stop": np.isin(_CODES, [ord(c) for c in ".,;:?'\"()-"]),
    "symbol": (_CODES > 32) & (_CODES < 127) & ~_LETTER & ~np.isin(_CODES, [ord(c) for c in ".,;:?'\"()-0123456789"]),
}


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, its length in bytes, and each text's number of lines."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    lines = np.diff(np.searchsorted(breaks, offsets)) + 1
    last = np.cumsum(lines) - 1
    ends = np.append(starts[1:] - 1, len(data))
    ends[last] = offsets[1:]
    size = np.maximum(ends - starts, 0)
    counts = []
    for chosen in _CLASSES.values():
        total = np.concatenate([[0], np.cumsum(chosen[data])])
        counts.append((total[ends] - total[starts]) / np.maximum(size, 1))
    words, _ = word_hashes(data, offsets)
    at = word_spans(data, offsets)[0]
    edges = np.searchsorted(at, starts)
    n_words = np.diff(np.append(edges, len(words)))
    line_of = np.repeat(np.arange(len(starts)), n_words)
    keys = np.sort((line_of.astype(np.uint64) << np.uint64(40)) | (words >> np.uint64(24)))
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[1:] != keys[:-1]
    distinct = np.bincount((keys[fresh] >> np.uint64(40)).astype(np.int64), minlength=len(starts))
    own = np.column_stack([
        *counts, np.log1p(size), size / np.maximum(n_words, 1) / 10, distinct / np.sqrt(np.maximum(n_words, 1)) / 3,
        distinct / np.maximum(n_words, 1), size == 0,
    ])
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[last - lines + 1] = 0
    after[last] = 0
    return np.column_stack([own, before, after]), size, lines


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        good = batch.column(1).to_numpy(zero_copy_only=False)
        for first, data, offsets in text_groups(batch.column(0)):
            features, _, lines = line_features(data, offsets)
            for i, rows in enumerate(np.split(features, np.cumsum(lines)[:-1])):
                yield pd.DataFrame({"good": [int(good[first + i])], "features": [rows.astype(np.float32).tobytes()]})


def train_quality(labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> ChainModel | None:
    """A line model from ``labelled`` (text, good 0/1), whose lines all take their document's label.

    At most ``max_documents`` rows are used, chosen by a hash of their text. Rows with a null label are
    left out. Without rows there is no model.
    """
    chosen = (
        labelled.where("good is not null").select(F.col("text").cast("string"), F.col("good").cast("int"))
        .orderBy(F.xxhash64("text"), "good").limit(max_documents)
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _sampled(batches):
            yield pa.RecordBatch.from_pandas(rows, preserve_index=False)

    rows = saved(chosen.repartition(8), "labelled-lines").mapInArrow(describe, "good long, features binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda row: (bytes(row.features), row.good))
    width = line_features(np.zeros(0, np.uint8), np.zeros(2, np.int64))[0].shape[1]
    parts = [np.frombuffer(row.features, np.float32).reshape(-1, width) for row in rows]
    lengths = np.array([len(part) for part in parts])
    return train(np.concatenate(parts).astype(np.float64), np.repeat([row.good for row in rows], lengths), lengths)


def document_quality(data: np.ndarray, offsets: np.ndarray, model: ChainModel) -> np.ndarray:
    """Length-weighted mean probability of a good line, for each text."""
    features, size, lines = line_features(data, offsets)
    good, _ = marginals(model.emissions(features), model.steps, lengths=lines)
    weight, first = size + 1.0, np.cumsum(lines) - lines
    return np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first)


def score_quality(documents: DataFrame, model: ChainModel | None, name: str = "score") -> DataFrame:
    """``documents`` (text, ...) with the quality of each whole text in column ``name``, from 0 to 1.

    A null or empty text is one empty line and is scored as such. Without a model every score is 0.5.
    Other columns pass through; an older column called ``name`` is replaced.
    """
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for text in texts:
            column = pa.array(text, pa.string(), from_pandas=True)
            found = [document_quality(data, offsets, model) for _, data, offsets in text_groups(column)] if model else []
            yield pd.Series(np.concatenate(found) if found else np.full(len(text), 0.5))

    return documents.withColumn(name, F.pandas_udf(score, "double")(F.col("text").cast("string")))
