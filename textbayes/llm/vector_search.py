"""Exact top-k search by inner product, as tiled matrix products.

Vectors are packed into shards of a few thousand rows, queries into tiles. Groups of shards and groups of
tiles span a grid, and each cell of it is the work of one task: it holds its tiles, lets its shards pass by
one after another, and keeps each query's best candidates so far. A vector is therefore moved once for each
group of tiles (131,072 queries), a query once for each group of shards (524,288 vectors), rather than once
for each shard. The cells' short lists are merged in a tree, so no task gathers the lists of all shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textbayes.llm.tables import saved

SHARD_ROWS = 8192
TILE_ROWS = 2048
GROUP_PARTS = 64
FAN_IN = 16
# Queries multiplied at once: with a shard, a product of 32 MB.
PRODUCT_ROWS = 512
NO_ID = np.iinfo(np.int64).max
NO_SCORE = np.iinfo(np.int64).min

_PACKED = "part long, ids binary, vectors binary, width int"


def quantized(vector: str, scale: int = 1024):
    """Components as whole numbers, floor(scale * x); null if the vector is null or has a null or non-finite component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _packed(rows: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["vector"].map(len).to_numpy()
            for width in np.unique(lengths):
                own = batch[lengths == width]
                for at in range(0, len(own), rows):
                    piece = own.iloc[at : at + rows]
                    ids = piece["id"].to_numpy(np.int64)
                    matrix = np.array(piece["vector"].tolist(), np.int64).reshape(len(piece), width)
                    yield pd.DataFrame({"part": [int(ids[0])], "ids": [ids.tobytes()], "vectors": [matrix.tobytes()], "width": [int(width)]})

    return pack


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products; as a floating-point product where no sum can pass 2**53."""
    if not queries.size or not vectors.size:
        return np.zeros((len(queries), len(vectors)), np.int64)
    if float(np.abs(queries).max()) * float(np.abs(vectors).max()) * queries.shape[1] < 2**53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    return queries @ vectors.T


def best_of_shard(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's k best candidates of one shard, without itself.

    ``ids`` ascend, and ties go to the smaller one. Both results have a row for each query and at most k
    columns, in no order; places without a candidate hold ``NO_ID`` and ``NO_SCORE``.
    """
    scores = products(queries, vectors)
    own = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
    itself = np.flatnonzero(ids[own] == query_ids)
    scores[itself, own[itself]] = NO_SCORE
    n = min(k, len(ids))
    least = np.partition(scores, len(ids) - n, axis=1)[:, len(ids) - n, None]
    picked = scores >= least
    # Where more are tied at the last place than fit, those with the smallest ids stay.
    for row in np.flatnonzero(np.count_nonzero(picked, axis=1) > n):
        tied = np.flatnonzero(scores[row] == least[row])
        picked[row, tied[len(tied) - (np.count_nonzero(picked[row]) - n) :]] = False
    at = np.nonzero(picked)[1].reshape(-1, n)
    best = np.take_along_axis(scores, at, 1)
    return np.where(ids[at] == query_ids[:, None], NO_ID, ids[at]), best


def _search(k: int):
    """Searches the cells of a partition, each of which has its tiles before its shards."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, tiles = None, []

        def lists() -> Iterator[pd.DataFrame]:
            for query_ids, _, ids, scores in tiles:
                query, at = np.nonzero(ids != NO_ID)
                yield pd.DataFrame({"query_id": query_ids[query], "vec_id": ids[query, at], "score": scores[query, at], "part": cell[1]})

        for batch in batches:
            for row in batch.itertuples():
                if cell != (row.width, row.shards, row.tiles):
                    yield from lists()
                    cell, tiles = (row.width, row.shards, row.tiles), []
                ids, matrix = np.frombuffer(row.ids, np.int64), np.frombuffer(row.vectors, np.int64).reshape(-1 if row.width else len(row.ids) // 8, row.width)
                if not row.candidates:
                    for at in range(0, len(ids), PRODUCT_ROWS):
                        own = slice(at, at + PRODUCT_ROWS)
                        tiles.append((ids[own], matrix[own], np.zeros((len(ids[own]), 0), np.int64), np.zeros((len(ids[own]), 0), np.int64)))
                    continue
                order = np.argsort(ids, kind="stable")
                ids, matrix = ids[order], matrix[order]
                for i, (query_ids, queries, known, known_scores) in enumerate(tiles):
                    found, scores = best_of_shard(query_ids, queries, ids, matrix, k)
                    found, scores = np.hstack([known, found]), np.hstack([known_scores, scores])
                    # ~score puts the highest first and can't overflow.
                    order = np.lexsort((found, ~scores), axis=1)[:, :k]
                    tiles[i] = query_ids, queries, np.take_along_axis(found, order, 1), np.take_along_axis(scores, order, 1)
        yield from lists()

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest inner products over all ``vectors``.

    Both tables have (id long, vector array<long>). A query's own id is no candidate. Ties go to the
    smaller id, ranks start at 1, and a query with fewer candidates gets them all. Null ids and null
    vectors take no part, vectors of another length are no candidates, and of rows that repeat an id the
    one with the smallest vector counts.
    """
    def one_each(rows: DataFrame) -> DataFrame:
        return rows.where("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector"))

    shards = saved(one_each(vectors).mapInPandas(_packed(SHARD_ROWS), _PACKED), "shards")
    tiles = saved(one_each(queries).mapInPandas(_packed(TILE_ROWS), _PACKED), "query-tiles")
    count, cores = shards.count(), vectors.sparkSession.sparkContext.defaultParallelism
    # Few shards are spread over all cores; many share a group, up to what a task can search in minutes.
    groups = -(-count // max(1, min(GROUP_PARTS, count // (2 * cores)))) or 1
    tile_groups = -(-tiles.count() // GROUP_PARTS) or 1

    def group(n: int) -> Column:
        return F.pmod(F.xxhash64("part"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    cell = ["width", "shards", "tiles"]
    asked = tiles.select("*", group(tile_groups).alias("tiles"), F.lit(False).alias("candidates")).select("*", every(groups).alias("shards"))
    searched = shards.select("*", group(groups).alias("shards"), F.lit(True).alias("candidates")).select("*", every(tile_groups).alias("tiles"))
    cells = asked.unionByName(searched).repartition(groups * tile_groups, *cell).sortWithinPartitions(*cell, "candidates")
    lists = saved(cells.mapInPandas(_search(k), "query_id long, vec_id long, score long, part long"), "top-lists")

    def merged(lists: DataFrame, *keys: str) -> DataFrame:
        best_first = Window.partitionBy("query_id", *keys).orderBy(F.desc("score"), "vec_id")
        return lists.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)

    while groups > FAN_IN:
        groups = -(-groups // FAN_IN)
        lists = merged(lists.withColumn("part", F.pmod(F.xxhash64("part"), F.lit(groups))), "part")
    return merged(lists).select("query_id", "rank", "vec_id", "score")
