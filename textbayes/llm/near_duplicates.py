"""Near-duplicate documents by SuperMinHash signatures, banding, verification and union-find.

A document's set holds its distinct runs of five words; a shorter text is one run. Two documents
are linked when their sets' intersection is at least 75% of the union.

1. Each text gets a SuperMinHash signature. Documents with the same set are folded into one.
2. Signatures are cut into bands. Documents that share a band are candidates. Only the smallest
   document of a bucket is linked to the others, so a bucket yields a row per member, not per pair.
3. Candidates' connected components are compared on their full sets. A component too large for one
   task is cut into blocks, and each pair of blocks is a task of its own; only links found leave it.
4. Union-find over the confirmed links gives the groups.

With 32 bands of 4 rows, a pair at the threshold goes unnoticed with a probability of 5 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textbayes.llm.components import connected_components
from textbayes.llm.tables import saved
from textbayes.llm.words import mix, text_groups, word_hashes

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS = 32
BAND_ROWS = 4
BLOCK_SHINGLES = 1_000_000

_ODD = np.array([0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3, 0x1D8E4E27C47D124F], np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW, _HALF = np.uint64(0xFFFFFFFF), np.uint64(32)


def shingles(words: np.ndarray) -> np.ndarray:
    """Distinct hashes of a text's runs of five words, sorted; fewer words are one run."""
    if not len(words):
        return words
    n = min(SHINGLE_WORDS, len(words))
    runs = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        runs += words[i : len(words) - n + 1 + i] * _ODD[i]
    return np.unique(mix(runs))


def signature(elements: np.ndarray, size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """SuperMinHash: each element draws slots from its own permutation, with rank plus noise as value.

    Ranks rise from step to step, so the walk ends as soon as every slot holds a value of an earlier
    step. Large sets are taken in slices, since a signature is the minimum over its elements.
    """
    slots = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(elements), 1 << 14):
        part = elements[at : at + (1 << 14)]
        rows, order = np.arange(len(part)), None
        for rank in range(size):
            if int(slots.max()) >> 32 < rank:
                break
            draw = mix(part + np.uint64((rank + 1) * int(_STEP) % (1 << 64)))
            pick = (((draw & _LOW) * np.uint64(size - rank)) >> _HALF).astype(np.intp) + rank
            if rank == 0:
                slot, first = pick, pick
            else:
                if order is None:
                    order = np.tile(np.arange(size, dtype=np.int16), (len(part), 1))
                    order[rows, first] = 0
                slot = order[rows, pick]
                order[rows, pick] = order[rows, rank]
            np.minimum.at(slots, slot, (draw >> _HALF) | np.uint64(rank << 32))
    return slots


def bands(signatures: np.ndarray) -> np.ndarray:
    """A hash for each band of each signature, different from band to band."""
    parts = signatures.reshape(len(signatures), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(BAND_ROWS):
        keys = mix(keys * _ODD[i] + parts[:, :, i])
    return keys


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for first, data, offsets in text_groups(batch.column(1)):
            words, at = word_hashes(data, offsets)
            n = len(offsets) - 1
            sizes, keys, marks = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64), np.zeros((n, BANDS * BAND_ROWS), np.uint64)
            for i in range(n):
                own = shingles(words[at[i] : at[i + 1]])
                sizes[i] = len(own)
                if len(own):
                    keys[i] = own.sum(dtype=np.uint64), mix(own ^ _STEP).sum(dtype=np.uint64)
                    marks[i] = signature(own)
            flat = pa.array(bands(marks).view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [ids.slice(first, n), pa.array(sizes), pa.array(keys[:, 0].view(np.int64)), pa.array(keys[:, 1].view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), flat)],
                ["doc_id", "n_shingles", "key_a", "key_b", "bands"],
            )


def linked_groups(ids: list[int], sets: list[np.ndarray]) -> dict[int, int]:
    """The smallest id reachable from each id over links between ``sets``, all of which are compared.

    A walk visits one document after the other and takes along all documents linked to it, so those
    already reached are never compared again. Sets with the same id are one document, so they are linked.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sizes, numbers = np.array([len(s) for s in sets]), np.array(ids)
    ends = np.cumsum(sizes)
    mark = np.zeros(int(codes.max()) + 1, bool)
    left = np.ones(len(sets), bool)
    rest_codes, rest_owner, stale = codes, owner, 0
    group = {}
    for root in np.argsort(numbers, kind="stable"):
        if not left[root]:
            continue
        left[root], queue = False, [root]
        while queue:
            one = queue.pop()
            group[ids[one]] = ids[root]
            if stale * 4 > len(rest_codes):
                keep = left[rest_owner]
                rest_codes, rest_owner, stale = rest_codes[keep], rest_owner[keep], 0
            own = codes[ends[one] - sizes[one] : ends[one]]
            mark[own] = True
            shared = np.bincount(rest_owner[mark[rest_codes]], minlength=len(sets))
            mark[own] = False
            similar = (100 * shared >= SIMILARITY_PERCENT * (sizes + sizes[one] - shared)) & (shared > 0)
            near = np.flatnonzero(left & (similar | (numbers == numbers[one])))
            left[near] = False
            stale += int(sizes[near].sum())
            queue.extend(near)
    return group


def _confirmed(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.drop_duplicates(["doc_id", "text"])
    ids, sets = [], []
    texts = pa.array(rows["text"], pa.string())
    numbers = rows["doc_id"].tolist()
    for first, data, offsets in text_groups(texts):
        words, at = word_hashes(data, offsets)
        for i in range(len(offsets) - 1):
            own = shingles(words[at[i] : at[i + 1]])
            if len(own):
                ids.append(int(numbers[first + i]))
                sets.append(own)
    group = linked_groups(ids, sets) if len(ids) > 1 else {}
    return pd.DataFrame({"a": list(group.keys()), "b": list(group.values())}, dtype="int64")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links, ``kept`` marks that document.
    Null and empty texts have no shingles and stand alone. Rows that repeat a doc_id are one document:
    their texts count as linked. A row without doc_id is linked with nothing, has a null component and
    is kept. Other columns are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = saved(
        docs.mapInArrow(_described, "doc_id long, n_shingles long, key_a long, key_b long, bands array<long>"), "signatures"
    )
    filled = described.where("doc_id is not null and n_shingles > 0")
    sets = saved(
        filled.groupBy("key_a", "key_b").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first"))
        .select("key_a", "key_b", "first.*"),
        "distinct-sets",
    )
    entries = sets.select("doc_id", F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    candidates = entries.join(buckets, "band").where("doc_id > low").select(F.col("doc_id").alias("a"), F.col("low").alias("b"))
    clusters = connected_components(candidates.distinct()).withColumnRenamed("node", "doc_id")
    clusters = saved(clusters.join(sets.select("doc_id", "n_shingles"), "doc_id"), "clusters")

    blocks = clusters.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    tasks = (
        clusters.join(blocks, "component")
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", "component", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column"))
    )
    members = docs.hint("merge").join(tasks, "doc_id").groupBy("component", "row", "column")
    links = saved(members.applyInPandas(lambda rows: _confirmed(rows), "a long, b long"), "confirmed-links")
    copies = filled.select("doc_id", "key_a", "key_b").join(
        sets.select("key_a", "key_b", F.col("doc_id").alias("first_id")), ["key_a", "key_b"]
    )
    repeated = filled.groupBy("doc_id").agg(F.min("key_a").alias("x"), F.max("key_a").alias("y")).where("x < y").select("doc_id")
    repeated = copies.join(repeated, "doc_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    groups = saved(connected_components(links.union(repeated)), "groups")

    named = sets.join(groups, sets.doc_id == groups.node, "left").select(
        "key_a", "key_b", F.coalesce("component", "doc_id").alias("component_id")
    )
    return (
        described.drop("bands")
        .join(saved(named, "set-groups"), ["key_a", "key_b"], "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
            .otherwise(F.col("doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
