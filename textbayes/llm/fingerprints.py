"""Near-duplicate documents by SimHash fingerprints, found through the binary Golay code.

A fingerprint has 64 bits; two documents are linked when theirs differ in two bits at most.

1. A fingerprint is cut into three segments. With two errors, some segment is equal in both and the
   next one, in a ring, differs in one bit at most. So three keys are enough: an exact segment with the
   codeword of the segment after it.
2. The Golay code has a codeword within three bits of every 23-bit string. Decoding a segment and all its
   neighbours one bit away gives one to six codewords. A segment that differs in one bit has its own
   codeword among them, so each fingerprint looks up a few keys and is filed under three.
3. The pairs found are checked on all 64 bits, and union-find over the links gives the groups.

Equal fingerprints are folded into one beforehand. Those of a key that very many look up are not compared
pair by pair. Two strings differ in two bits at most exactly if flipping one bit or none in each can make
them equal, so these fingerprints are grouped by what their flips lead to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textbayes.llm.components import connected_components
from textbayes.llm.tables import saved

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_DIFFERENT_BITS = 2
# Fingerprints that look up one key and are still compared pair by pair.
MAX_LOOKUPS = 256
# (lowest bit, bits) of the three segments.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 of the Golay code.
GENERATOR = 0b110001110101
SLICE_SHINGLES = 1 << 16


def syndromes(strings: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit string by the generator: 0 for codewords, and 11 bits that tell the error."""
    rest = strings.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


def _nearby_patterns() -> np.ndarray:
    """Row s: what leads from a string with syndrome s to the codewords of itself and its neighbours.

    The first entry is the string's own error pattern; -1 fills rows with fewer than six."""
    single = 1 << np.arange(23)
    pairs = (single[:, None] | single)[np.triu_indices(23, 1)]
    triples = np.unique((pairs[:, None] | single).ravel())
    errors = np.concatenate([[0], single, pairs, triples[np.bitwise_count(triples) == 3]])
    pattern = np.zeros(2048, np.int64)
    pattern[syndromes(errors)] = errors
    around = np.concatenate([[0], single])
    found = pattern[np.arange(2048)[:, None] ^ syndromes(around)] ^ around
    out = np.full((2048, 6), -1)
    for row, patterns in zip(out, found):
        others = np.setdiff1d(patterns, patterns[:1])
        row[: len(others) + 1] = [patterns[0], *others]
    return out


NEARBY = _nearby_patterns()


def golay_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Keys of each fingerprint by exact segment and codeword; -1 fills up to six codewords.

    A fingerprint is filed under the first codeword's key and looks up all of them."""
    parts = [(fingerprints >> np.uint64(low) & np.uint64((1 << bits) - 1)).astype(np.int64) for low, bits in SEGMENTS]
    keys = []
    for i, exact in enumerate(parts):
        fuzzy = parts[(i + 1) % len(parts)]
        patterns = NEARBY[syndromes(fuzzy)]
        codewords = (fuzzy[:, None] ^ patterns) >> 11
        keys.append(np.where(patterns < 0, -1, (codewords << 22 | exact[:, None]) << 2 | i))
    return np.stack(keys, axis=1)


def fingerprint(text: bytes) -> int:
    """SimHash of a lower-case text over its runs of three words, repeats included; fewer words are one run."""
    words = text.split()
    if not words:
        return 0
    line, n = b" ".join(words), min(SHINGLE_WORDS, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[: len(words) - n + 1].tolist(), ends[n - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), SLICE_SHINGLES):
        part = slice(at, at + SLICE_SHINGLES)
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in zip(starts[part], ends[part])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def _fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = np.fromiter((fingerprint((text.as_py() or "").encode().lower()) for text in batch.column(1)), np.uint64, len(batch))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["doc_id", "mark"])


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = golay_keys(batch.column(1).to_numpy().view(np.uint64)).reshape(-1)
        at = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * (len(keys) // max(1, len(batch))))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(at, pa.array(keys))], ["id", "mark", "keys"])


def similar_fingerprints(marks: DataFrame, max_lookups: int = MAX_LOOKUPS) -> DataFrame:
    """Links (a, b) between the ids of ``marks`` (id, mark), whose 64-bit marks are all different.

    Linked marks differ in two bits at most, and any two such marks are linked directly or over others."""
    keyed = saved(marks.mapInArrow(_keyed, "id long, mark long, keys array<long>"), "fingerprint-keys")
    lookups = keyed.select("id", "mark", F.posexplode("keys").alias("place", "key")).where("key >= 0")
    lookups = lookups.select("id", "mark", "key", (F.col("place") % 6 == 0).alias("filed"))
    sizes = lookups.groupBy("key").agg(F.count("*").alias("lookups"), F.count_if("filed").alias("files"))
    sizes = saved(sizes.where("lookups > 1 and files > 0").drop("files"), "fingerprint-key-sizes")

    few = lookups.join(sizes.where(F.col("lookups") <= max_lookups).select("key"), "key")
    filed = few.where("filed").select("key", F.col("id").alias("other"), F.col("mark").alias("other_mark"))
    near = F.bit_count(F.col("mark").bitwiseXOR(F.col("other_mark"))) <= MAX_DIFFERENT_BITS
    links = few.join(filed, (few.key == filed.key) & (few.id != filed.other) & near).select(F.col("id").alias("a"), F.col("other").alias("b"))

    many = sizes.where(F.col("lookups") > max_lookups).select("key")
    if many.isEmpty():
        return links
    crowded = lookups.join(many, "key").select("id", "mark").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << bit if bit < 63 else -(1 << 63)).cast("long") for bit in range(64)])
    # At most 65 marks have a neighbour in common, so these groups are small whatever the input.
    around = crowded.select("id", F.explode(F.transform(flips, lambda flip: F.col("mark").bitwiseXOR(flip))).alias("neighbour"))
    groups = around.groupBy("neighbour").agg(F.collect_list("id").alias("ids")).where(F.size("ids") > 1)
    return links.union(groups.select(F.explode("ids").alias("a"), F.array_min("ids").alias("b")).where("a > b"))


def fingerprint_groups(documents: DataFrame, max_lookups: int = MAX_LOOKUPS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``documents`` (doc_id, text).

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the smallest doc_id reachable over links,
    the row's own included. Texts without words have fingerprint zero and are linked like any other. A row
    without doc_id is linked with nothing and has a null component. Each row is a document of its own, so
    rows that repeat a doc_id are linked only if their fingerprints are. Other columns are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    marked = saved(docs.mapInArrow(_fingerprinted, "doc_id long, mark long"), "fingerprints")
    firsts = saved(marked.where("doc_id is not null").groupBy("mark").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = connected_components(similar_fingerprints(firsts.select("id", "mark"), max_lookups))
    named = firsts.join(groups, firsts.id == groups.node, "left").select("mark", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id")
    return marked.join(saved(named, "fingerprint-groups"), "mark", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("mark")), 16, "0").alias("fingerprint"), component
    )
