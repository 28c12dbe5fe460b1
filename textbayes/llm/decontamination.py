"""Benchmark passages in training documents, found by latent semantic retrieval.

1. Words are hashed to features, whose inverse passage frequencies are counted over the whole corpus.
2. Items are cut into parts no longer than a passage. A distributed randomised singular value
   decomposition of the TF-IDF vectors of these parts and of all passages of the corpus gives a latent
   space, which so learns from the corpus which words go together. Parts and passages have equal weight
   as a whole.
3. Each document's overlapping passages are compared with the parts by cosine in that space. A part with
   less weight than the passage fills only a share of it, so it needs only that share of the cosine.
4. The whole items of close parts are confirmed on their words: by the longest common subsequence alone,
   or, for looser paraphrases, together with the item's telling words (its answer, or else its rarest
   words).

One pass over the documents searches for up to ``BLOCK_PARTS`` parts, about 1.3 million words of benchmark.
A larger benchmark is taken in blocks of that size, so what is sent to the tasks is bounded by that and the
longest item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textbayes.llm.tables import saved
from textbayes.llm.words import text_groups, word_hashes

FEATURE_BITS = 18
PASSAGE_WORDS = 40
STRIDE = 20
BLOCK_PARTS = 32768
# Parts compared with a group of passages at once.
TILE_PARTS = 1024
# Words of texts taken together.
GROUP_WORDS = 1 << 17
# Words in fewer than one of so many passages get no latent coordinates, unless an item has them.
PASSAGES_PER_WORD = 4096
RANK = 96
MIN_COSINE = 0.35
SAME_TEXT = 0.75
PARAPHRASE = 0.5
TELLING_WORDS = 4

# ASCII characters other than letters and digits separate words.
_FOLD = np.array([c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words, at = word_hashes(_FOLD[data], offsets)
    return (words >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), at


def _encoded(texts: pa.Array) -> pa.Array:
    """The features of each text's words; a null text has none."""
    features, ends = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for _, data, offsets in text_groups(texts):
        found, at = _features(data, offsets)
        features.append(found)
        ends.append(ends[-1][-1] + at[1:])
    return pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(features)))


def _word_groups(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts as (index of the first, their features, where each text begins among them and the end)."""
    offsets, features = column.offsets.to_numpy().astype(np.int64), column.values.to_numpy()
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + GROUP_WORDS, "right")) - 1)
        yield first, features[offsets[first] : offsets[last]].astype(np.int64), offsets[first : last + 1] - offsets[first]
        first = last


def _passages(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts cut evenly into passages: each one's text and first word, and the passage of each word."""
    length = np.diff(at)
    count = -(-length // PASSAGE_WORDS)
    text = np.repeat(np.arange(len(count)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    start = at[text] - -(number * length[text]) // count[text]
    return text, start, np.repeat(np.arange(len(text)), np.diff(np.append(start, at[-1])))


def passage_frequencies(documents: DataFrame) -> tuple[np.ndarray, int]:
    """Inverse passage frequency of each feature over ``documents`` (words array<int>), and the number of passages."""
    size = 1 << FEATURE_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, passages = np.zeros(size, np.int64), 0
        for batch in batches:
            for _, features, at in _word_groups(batch.column(0)):
                _, start, passage = _passages(at)
                once = np.sort((passage << FEATURE_BITS) | features)
                seen += np.bincount(once[np.diff(once, prepend=-1) != 0] & (size - 1), minlength=size)
                passages += len(start)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(seen[used], passages))], ["feature", "n"])

    rows = documents.select("words").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    known = rows["feature"] >= 0
    total = int(rows.loc[~known, "n"].sum())
    out = np.full(size, np.log1p(max(total, 1)))
    out[rows.loc[known, "feature"]] = np.log1p(total / rows.loc[known, "n"].to_numpy())
    return out, total


def _parts(words: np.ndarray) -> list[np.ndarray]:
    """An item's words cut evenly into parts no longer than a passage."""
    return np.array_split(words, -(-len(words) // PASSAGE_WORDS))


def _part_count(items: DataFrame) -> int:
    return items.agg(F.sum(F.ceil(F.size("words") / PASSAGE_WORDS))).first()[0] or 0


def latent_space(texts: DataFrame, frequencies: np.ndarray, item_weight: float = 1.0, rarest: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
    """Features of ``texts`` (words array<int>, item boolean) and a row of latent coordinates for each, weakest direction first.

    A randomised decomposition: the vectors of the texts' passages are multiplied with a basis, and only
    sums over all passages leave the tasks. The basis is first turned towards the items, then multiplied
    with every passage of all texts. Passages of items count ``item_weight`` times. Words with an inverse
    passage frequency over ``rarest`` say little about other words, so they only get coordinates if an
    item has them.
    """
    known = frequencies <= rarest
    items = texts.where("item")
    known[items.select(F.explode("words").alias("w")).distinct().toPandas()["w"].to_numpy(np.int64)] = True
    features = np.flatnonzero(known)
    rank = min(RANK, len(features))
    place = np.full(1 << FEATURE_BITS, len(features))
    place[features] = np.arange(len(features))

    def product(of: DataFrame, basis: np.ndarray) -> np.ndarray:
        weighted = np.vstack([frequencies[features, None] * basis, np.zeros(rank)]).astype(np.float32)

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((rank, len(features)), np.float32)
            for batch in batches:
                item = batch.column(1).to_numpy(zero_copy_only=False)
                for first, words, at in _word_groups(batch.column(0)):
                    if not len(words):
                        continue
                    text, start, passage = _passages(at)
                    own = place[words]
                    rows = np.full((PASSAGE_WORDS, len(start)), len(features))
                    rows[np.arange(len(words)) - start[passage], passage] = own
                    share = np.where(item[first + text], item_weight, 1.0) / np.add.reduceat(frequencies[words] ** 2, start)
                    vectors = (sum(weighted[row] for row in rows) * share[:, None]).T.astype(np.float64, order="C")
                    placed = own < len(features)
                    own, passage = own[placed], passage[placed]
                    for direction, values in zip(total, vectors):
                        direction += np.bincount(own, values[passage], len(features))
            yield pa.RecordBatch.from_arrays([pa.array(range(rank), pa.int32()), pa.array([row.tobytes() for row in total])], ["direction", "total"])

        def add(rows: pd.DataFrame) -> pd.DataFrame:
            total = sum(np.frombuffer(row, np.float32).astype(np.float64) for row in rows["total"])
            return pd.DataFrame({"direction": rows["direction"][:1], "total": [total.tobytes()]})

        schema = "direction int, total binary"
        sums = of.select("words", "item").mapInArrow(multiply, schema).groupBy("direction").applyInPandas(add, schema).toPandas()
        total = np.zeros((len(features), rank))
        for direction, row in zip(sums["direction"], sums["total"]):
            total[:, direction] = np.frombuffer(row)
        return frequencies[features, None] * total

    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((len(features), rank)))[0]
    for _ in range(2):
        # Directions that items don't fill stay as they are.
        basis = np.linalg.qr(product(items, basis) + basis)[0]
    image = product(texts, basis)
    strength, turn = np.linalg.eigh(basis.T @ image)
    strength = np.maximum(strength, 1e-6 * max(strength[-1], 1e-300))
    return features, np.linalg.svd(image @ turn / np.sqrt(strength), full_matrices=False)[0][:, ::-1]


def common_subsequence(left: np.ndarray, right: np.ndarray) -> int:
    """Length of the longest common subsequence of two word sequences.

    The row of the usual table is kept as the bits of one number, where a zero marks a place of ``left``
    at which the length grows, so each word of ``right`` takes a few operations on whole numbers.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(left.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(left)) - 1
    for word in right.tolist():
        if word in places:
            both = row & places[word]
            row = (row + both | row - both) & full
    return len(left) - row.bit_count()


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start_word, cosine, overlap) for each benchmark item found in a document.

    ``documents`` has doc_id and text; ``benchmark`` has item_id, text and perhaps answer. Case and
    punctuation are ignored. ``overlap`` is the longest common subsequence as a share of the item's words:
    0.75 is a match, 0.5 is one if the item's telling words are there too. Null and empty texts match
    nothing, nor do rows without an id. Rows that repeat an item or a document repeat its matches only
    where their texts differ. Other columns are ignored.
    """
    spark = documents.sparkSession
    docs = documents.where("doc_id is not null").select(F.lower("text").alias("text"), F.col("doc_id").cast("long"))
    answer = F.lower("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.where("item_id is not null").select(F.lower("text").alias("text"), F.col("item_id").cast("long"), answer.alias("answer")).distinct()

    def encode_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(1), _encoded(batch.column(0)), _encoded(batch.column(2))], ["item_id", "words", "answer"])

    def encode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(1), _encoded(batch.column(0))], ["doc_id", "words"])

    items = saved(items.mapInArrow(encode_items, "item_id long, words array<int>, answer array<int>").where("size(words) > 0"), "benchmark-items")
    schema = "doc_id long, item_id long, start_word long, cosine double, overlap double"
    parts = _part_count(items)
    blocks = -(-parts // BLOCK_PARTS)
    if not blocks:
        return spark.createDataFrame([], schema)
    docs = saved(docs.mapInArrow(encode_documents, "doc_id long, words array<int>"), "document-words")
    frequencies, total = passage_frequencies(docs)
    texts = items.select("words", F.lit(True).alias("item")).union(docs.select("words", F.lit(False)))
    # Items weigh as much as the corpus, and a part no less than a passage. A word of one passage alone says nothing about others.
    space = latent_space(texts, frequencies, max(1.0, total / parts), np.log1p(min(total / 1.5, PASSAGES_PER_WORD)))
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == block)
        rows = own.orderBy("item_id", "words").collect()
        if rows:
            matches = docs.mapInArrow(_search(rows, *space, frequencies), schema)
            found = matches if found is None else found.union(matches)
    best = F.max_by(F.struct("start_word", "cosine", "overlap"), F.struct("overlap", "cosine", -F.col("start_word"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def _search(items: list, features: np.ndarray, basis: np.ndarray, frequencies: np.ndarray):
    words = [np.array(row.words) for row in items]
    telling = [np.array(row.answer) if row.answer else w[np.argsort(-frequencies[w], kind="stable")[:TELLING_WORDS]] for row, w in zip(items, words)]
    item_ids = [row.item_id for row in items]
    place = np.full(1 << FEATURE_BITS, len(features), np.int32)
    place[features] = np.arange(len(features))
    basis = np.vstack([frequencies[features, None] * basis, np.zeros(basis.shape[1])]).astype(np.float32)
    parts = [part for w in words for part in _parts(w)]
    item_of = np.repeat(np.arange(len(words)), [len(_parts(w)) for w in words])
    lengths = np.array([len(w) for w in words])
    latent = np.stack([basis[place[part]].sum(0) for part in parts])
    length = np.linalg.norm(latent, axis=1)
    weight = np.array([np.linalg.norm(frequencies[part]) for part in parts], np.float32)
    least = (MIN_COSINE * length / weight).astype(np.float32)
    latent = (latent / length[:, None]).T
    energy, present = frequencies**2, np.zeros(1 << FEATURE_BITS, bool)

    def confirmed(text: np.ndarray, start: int, last: int, item: int) -> float:
        """The item's overlap with the text around the passages from ``start`` to ``last``; 0 if it is no match."""
        margin = len(words[item])
        region = text[max(0, start - margin) : last + PASSAGE_WORDS + margin]
        if len(region) < PARAPHRASE * margin:
            return 0.0
        present[region] = True
        possible = np.count_nonzero(present[words[item]]) >= PARAPHRASE * len(words[item])
        present[region] = False
        if not possible:
            return 0.0
        overlap = common_subsequence(words[item], region) / len(words[item])
        told = overlap < SAME_TEXT and overlap >= PARAPHRASE and np.isin(telling[item], region).all()
        return overlap if overlap >= SAME_TEXT or told else 0.0

    def best_place(text: np.ndarray, starts: list[int], item: int) -> tuple[int, float]:
        """Which of ``starts`` has the greatest overlap, the first one if several have, and that overlap.

        What lies around all of them bounds the overlap around each, so most are never compared alone.
        """
        most = confirmed(text, min(starts), max(starts), item)
        if not most or len(starts) == 1:
            return 0, most
        best = 0, 0.0
        for i, start in enumerate(starts):
            overlap = confirmed(text, start, start, item)
            if overlap > best[1]:
                best = i, overlap
            if overlap == most:
                break
        return best

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = batch.column(0), []
            for first, text, at in _word_groups(batch.column(1)):
                count = -(-np.diff(at) // STRIDE)
                if not count.any():
                    continue
                doc = np.repeat(np.arange(len(count)), count)
                start = at[doc] + STRIDE * (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count))
                paired = np.append(doc[1:] == doc[:-1], False)
                # A passage is a stride of words and the next one of the same text.
                block = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(text))))
                rows = np.full((STRIDE, len(start)), len(features), np.int32)
                rows[np.arange(len(text)) - start[block], block] = place[text]
                vectors = sum(basis[row] for row in rows)
                vectors[paired] += vectors[1:][paired[:-1]]
                norm = np.add.reduceat(energy[text], start)
                norm[paired] += norm[1:][paired[:-1]]
                norm = np.sqrt(norm).astype(np.float32)[:, None]
                close = []
                for tile in range(0, len(parts), TILE_PARTS):
                    own = slice(tile, tile + TILE_PARTS)
                    product = vectors @ latent[:, own]
                    i, part = np.nonzero(product >= least[own] * np.minimum(norm, weight[own]))
                    close.append((i, part + tile, product[i, part]))
                i, part, product = map(np.concatenate, zip(*close))
                if not len(i):
                    continue
                cosine, item = product / norm[i, 0], item_of[part]
                # Of an item's parts, the closest one counts for a passage.
                pair = i * len(words) + item
                order = np.lexsort((-cosine, pair))
                order = order[np.append(True, np.diff(pair[order]) != 0)]
                i, cosine, item = i[order], cosine[order], item[order]
                # Close passages within an item's length of each other are confirmed together, nearest first.
                begin = start[i] - at[doc[i]]
                keys = np.stack([doc[i], item, begin // lengths[item]])
                order = np.lexsort((begin, -cosine, *keys[::-1]))
                keys = keys[:, order]
                edges = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0)))
                begins, cosines = begin[order].tolist(), cosine[order].tolist()
                for low, high, one, own in zip(edges.tolist(), [*edges[1:].tolist(), len(order)], keys[0, edges].tolist(), keys[1, edges].tolist()):
                    best, overlap = best_place(text[at[one] : at[one + 1]], begins[low:high], own)
                    if overlap:
                        out.append((ids[first + one].as_py(), item_ids[own], begins[low + best], cosines[low + best], overlap))
            columns = list(zip(*out)) or [[]] * 5
            kinds = [pa.int64()] * 3 + [pa.float64()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "item_id", "start_word", "cosine", "overlap"])

    return search
