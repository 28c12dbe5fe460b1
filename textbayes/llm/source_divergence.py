"""How far the sources of each language differ in the terms they use.

Terms are runs of letters. Tasks count them by sorting: a term of up to eight bytes is packed into one
64-bit word, one of up to sixteen bytes into two, and words are sorted by radix, 16 bits at a time.
Longer terms lie in buckets of similar length, which are sorted by their bytes. Equal terms then lie
side by side, so occurrences and documents are counted as lengths of runs. Spark adds up the tasks'
counts, and sources are compared in blocks of terms and sources, so no task holds a whole language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textbayes.llm.tables import saved
from textbayes.llm.words import text_groups, word_spans
from textbayes.operators.limits import MAX_BROADCAST_CLASSES
from textbayes.operators.ordering import top_n_per_group

NO_LETTER = np.ones(256, bool)
NO_LETTER[65:91] = NO_LETTER[97:123] = NO_LETTER[128:] = False
COUNTED_BYTES = 4 << 20
# Sources compared in one task, and the cells of its table of terms and sources.
BLOCK_SOURCES = 256
BLOCK_CELLS = 1 << 18
COUNTS = "lang string, source string, term string, n long, documents long"


def windows(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """The bytes from each start on, cut at its length and filled with zeros up to ``width``."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
    rows[np.arange(width) >= lengths[:, None]] = 0
    return rows


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """A stable order that puts rows with equal 64-bit words side by side."""
    order = np.arange(len(words[0]))
    for word in words:
        for shift in range(0, 64, 16):
            digits = (word >> np.uint64(shift)).astype(np.uint16)
            if digits.any():
                order = order[np.argsort(digits[order], kind="stable")]
    return order


def sorted_terms(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(numbers of the terms so that equal ones lie side by side, where a new one begins) for each length bucket.

    Equal terms keep their order in the text."""
    lengths, low, width = ends - starts, 0, 8
    while low < lengths.max(initial=0):
        own = np.flatnonzero((lengths > low) & (lengths <= width))
        if len(own):
            rows = windows(data, starts[own], lengths[own], width)
            if width <= 16:
                keys = list(rows.view(np.uint64).T)
                order = radix_order(keys)
            else:
                keys = [rows.view(f"S{width}").ravel()]
                order = np.argsort(keys[0], kind="stable")
            fresh = np.ones(len(own), bool)
            fresh[1:] = np.any([key[order[1:]] != key[order[:-1]] for key in keys], axis=0)
            yield own[order], fresh
        low, width = width, 2 * width


def slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings between the given byte positions."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[at])).cast(pa.string())


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang, source = (batch.column(i).dictionary_encode() for i in (0, 1))
        codes = lang.indices.to_numpy() * np.int64(len(source.dictionary)) + source.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        batch, codes = batch.take(pa.array(order)), codes[order]

        def rows(documents: np.ndarray, terms: pa.Array, n: np.ndarray, in_documents: np.ndarray) -> pa.RecordBatch:
            own = [batch.column(i).take(pa.array(documents)) for i in (0, 1)]
            return pa.RecordBatch.from_arrays([*own, terms, pa.array(n), pa.array(in_documents)], ["lang", "source", "term", "n", "documents"])

        present = np.unique(codes, return_index=True)[1]
        none = np.zeros(len(present), np.int64)
        yield rows(present, pa.nulls(len(present), pa.string()), none, none)
        for first, data, offsets in text_groups(batch.column(2), COUNTED_BYTES):
            data = np.frombuffer(data.tobytes().lower(), np.uint8)
            starts, ends = word_spans(data, offsets, NO_LETTER)
            document = np.searchsorted(offsets, starts, "right") - 1 + first
            for terms, fresh in sorted_terms(data, starts, ends):
                own = document[terms]
                new_group = fresh.copy()
                new_group[1:] |= codes[own[1:]] != codes[own[:-1]]
                new_document = new_group.copy()
                new_document[1:] |= own[1:] != own[:-1]
                at = np.flatnonzero(new_group)
                found = terms[at]
                yield rows(
                    own[at], slices(data, starts[found], ends[found]),
                    np.diff(np.append(at, len(own))), np.add.reduceat(new_document, at, dtype=np.int64),
                )


def share(n: Column, tokens: Column, terms: Column) -> Column:
    """1 + floor(10^9 (n + 1) / (tokens + terms)) by long division: exact up to 9 * 10^15 tokens."""
    size = F.greatest(tokens + terms, F.lit(1).cast("long"))
    rest, quotient = n + 1, F.lit(0).cast("long")
    for _ in range(3):
        quotient = quotient * 1000 + F.call_function("div", rest * 1000, size)
        rest = (rest * 1000) % size
    return quotient + 1


def _pair_sums(rows: pd.DataFrame) -> pd.DataFrame:
    unseen = rows[rows["term"].isna()].sort_values("source")
    names, blocks, absent = unseen["source"].to_numpy(), unseen["block"].to_numpy(), unseen["share"].to_numpy()
    seen = rows[rows["term"].notna()]
    term, terms = pd.factorize(seen["term"])
    shares = np.tile(absent, (len(terms) + 1, 1))
    shares[term, np.searchsorted(names, seen["source"].to_numpy())] = seen["share"]
    out = []
    for i in range(len(names)):
        # Blocks of their own are compared elsewhere, so here only sources of different blocks are.
        others = blocks != blocks[i] if rows["low"].iat[0] != rows["high"].iat[0] else np.arange(len(names)) != i
        difference = shares[:, others] - shares[:, i : i + 1]
        values = difference * difference // shares[:, others]
        out.append(pd.DataFrame({"source": names[i], "item": names[others], "value": values[:-1].sum(axis=0), "unseen": values[-1]}))
    out = pd.concat(out)
    return out.assign(lang=rows["lang"].iat[0], terms=rows["terms"].iat[0], compared=len(terms))


def source_divergence(documents: DataFrame, min_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source of a language differs from the others.

    ``documents`` has lang, source and text, null counting as ''; other columns are ignored, and every
    row is a document of its own. A language keeps the terms found in at least ``min_documents`` of its
    documents. A source's share p of a term is smoothed by one and scaled to 10^9; the divergence from a
    share q is floor((p - q)^2 / q).

    Part ``pair`` has every other source of the language as item and the divergence from it, summed over
    all kept terms. Part ``term`` has the ``top_terms`` terms that the source uses more than its language
    does, by their divergence. Rank 1 has the greatest value; ties go to the smaller item. A source
    without terms still has its pairs; a language with no kept terms gives them 0.
    """
    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = texts.mapInArrow(_counted, COUNTS).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents")
    )
    # Rows with a null term list the sources; every other term has at most one row for each source.
    of_term = Window.partitionBy("lang", "term")
    counts = counts.withColumns({
        "in_documents": F.sum("documents").over(of_term), "in_lang": F.sum("n").over(of_term),
        "first": F.col("source") == F.min("source").over(of_term),
    })
    counts = saved(counts.where(F.col("term").isNull() | (F.col("in_documents") >= min_documents)).drop("documents", "in_documents"), "term-counts")
    langs = counts.groupBy("lang").agg(
        F.sum("n").alias("lang_tokens"), F.count_if(F.col("term").isNotNull() & F.col("first")).alias("terms"),
        F.count_if(F.col("term").isNull()).alias("sources"),
    )
    sizes = saved(counts.groupBy("lang", "source").agg(F.sum("n").alias("tokens")).join(langs, "lang"), "source-sizes")
    few = sizes.count() <= MAX_BROADCAST_CLASSES
    known = counts.join(F.broadcast(sizes) if few else sizes, ["lang", "source"]).withColumn(
        "share", share(F.col("n"), F.col("tokens"), F.col("terms"))
    )

    q = share(F.col("in_lang"), F.col("lang_tokens"), F.col("terms"))
    more = known.where("term is not null").withColumn("q", q).where("share > q")
    value = F.call_function("div", (F.col("share") - F.col("q")) * (F.col("share") - F.col("q")), F.col("q"))
    order = [F.desc("value"), F.asc("item")]
    of_terms = more.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), value.alias("value"))
    of_terms = top_n_per_group(of_terms, ["lang", "source"], order, top_terms)

    blocks = F.ceil(F.col("sources") / BLOCK_SOURCES)
    parts = F.greatest(F.ceil(F.col("terms") * F.least("sources", F.lit(BLOCK_SOURCES)) / BLOCK_CELLS), F.lit(1))
    every_part = F.sequence(F.lit(0).cast("long"), parts - 1)
    tasks = (
        known.withColumn("block", F.pmod(F.xxhash64("source"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumn("part", F.explode(F.when(F.col("term").isNull(), every_part).otherwise(F.array(F.pmod(F.xxhash64("term"), parts)))))
        .select("lang", "source", "term", "share", "terms", "block", "part", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    sums = tasks.groupBy("lang", "low", "high", "part").applyInPandas(
        lambda rows: _pair_sums(rows), "lang string, source string, item string, value long, unseen long, terms long, compared long"
    )
    # Terms that no source of a block has were not compared one by one; they all differ alike.
    rest = (F.max("terms") - F.sum("compared")) * F.max("unseen")
    pairs = sums.groupBy("lang", "source", "item").agg((F.sum("value") + rest).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))
    return pairs.union(of_terms.select("lang", "source", "part", "item", "value", F.col("rank").cast("int")))
