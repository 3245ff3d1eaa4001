"""Exact nearest vectors by inner product, in tiles.

Vectors are packed into tiles of bounded size. Each pair of a query tile and a candidate
tile is one matrix product, which keeps the best candidates of each query. The short
lists are then merged in rounds, a bounded number of lists at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.session import stored

SCALE = 1024
TILE_QUERIES = 2048
TILE_CANDIDATES = 16384
#: Scores held at a time within a tile, in numbers.
BLOCK_SCORES = 1 << 22
#: Top lists merged by one task for one query.
MERGED_LISTS = 64
#: Whole numbers up to this are exact in double precision.
EXACT = 2 ** 53

TILE = "tile bigint, size int, ids binary, matrix binary"


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``parts``: each component times ``SCALE``, rounded down.

    Vectors that are null or hold a null, infinite or undefined component are left out.
    Of rows that repeat a ``vec_id``, the smallest vector counts.
    """
    parts = F.expr(f"transform(embedding, x -> floor(CAST(x AS double) * {SCALE}))")
    return (vectors.filter("vec_id IS NOT NULL AND embedding IS NOT NULL AND forall(embedding, "
                           "x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
            .groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min("embedding").alias("embedding"))
            .select("vec_id", parts.alias("parts")))


def _tiles(vectors: DataFrame, tiles: int, width: int) -> DataFrame:
    """One row per tile, with ids in order and vectors filled up with zeros."""

    def pack(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        order = np.argsort(ids)
        parts = table["parts"].combine_chunks()
        matrix = np.zeros((len(ids), width), np.int64)
        lengths = parts.value_lengths().to_numpy()
        matrix[np.arange(width) < lengths[:, None]] = parts.flatten().to_numpy()
        return pa.table({"tile": table["tile"][:1], "size": pa.array([len(ids)], pa.int32()),
                         "ids": [ids[order].tobytes()], "matrix": [matrix[order].tobytes()]},
                        schema=pa.schema([("tile", pa.int64()), ("size", pa.int32()), ("ids", pa.binary()), ("matrix", pa.binary())]))

    return vectors.withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.lit(tiles))).groupBy("tile").applyInArrow(pack, TILE)


def best_in_tile(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int):
    """Query numbers, candidate numbers and scores of each query's ``k`` best; ``ids`` are in order."""
    bound = (float(np.abs(queries).max(initial=0)) + 1) * (float(np.abs(candidates).max(initial=0)) + 1) * max(1, queries.shape[1])
    exact = bound * len(ids) < EXACT
    kind = np.float64 if exact else object
    columns, found = candidates.astype(kind).T, []
    rows = max(1, BLOCK_SCORES // len(ids))
    for begin in range(0, len(queries), rows):
        scores = queries[begin:begin + rows].astype(kind) @ columns
        own = np.searchsorted(ids, query_ids[begin:begin + rows])
        # Numbered from the back, so that equal scores go to the smaller id.
        keys = scores * len(ids) + np.arange(len(ids) - 1, -1, -1)
        has_own = np.flatnonzero((own < len(ids)) & (ids[np.minimum(own, len(ids) - 1)] == query_ids[begin:begin + rows]))
        keys[has_own, own[has_own]] = -np.inf
        many = min(k, len(ids))
        top = np.argpartition(keys, len(ids) - many, axis=1)[:, len(ids) - many:] if exact else np.argsort(keys, axis=1)[:, -many:]
        query = np.repeat(np.arange(len(scores)), many)
        top = top.ravel()
        real = keys[query, top] != -np.inf
        found.append((query[real] + begin, top[real], scores[query[real], top[real]]))
    return tuple(np.concatenate(part) for part in zip(*found))


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """For each query the ``k`` other vectors with the highest inner products.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition in SQL on
    ``vec_id``. Components are made whole numbers first, see ``whole_vectors``, so that
    scores are exact. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties
    to the smaller id. Missing components of shorter vectors count as 0, and scores
    beyond 64 bits as the largest or smallest number. With fewer than ``k`` other vectors all
    are returned; without queries nothing is.
    """
    whole = stored(whole_vectors(vectors), "whole-vectors")
    queries = whole.filter(is_query)
    count, width = whole.agg(F.count("*"), F.max(F.size("parts"))).first()
    n_candidates, n_queries = 1 + count // TILE_CANDIDATES, 1 + queries.count() // TILE_QUERIES
    candidates = stored(_tiles(whole, n_candidates, width or 0), "candidate-tiles")
    asked = stored(_tiles(queries, n_queries, width or 0), "query-tiles")
    pairs = candidates.join(
        asked.select(F.explode(F.expr(f"sequence(0L, {n_candidates - 1}L)")).alias("tile"),
                     F.col("tile").alias("query_tile"), F.col("size").alias("query_size"),
                     F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix")), "tile")
    low, high = -(1 << 63), (1 << 63) - 1

    def multiply(table: pa.Table) -> pa.Table:
        out = []
        for row in table.to_pylist():
            query_ids, ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
            query_matrix, matrix = (np.frombuffer(row[c], np.int64).reshape(row[n], width or 0)
                                    for c, n in (("query_matrix", "query_size"), ("matrix", "size")))
            query, top, scores = best_in_tile(query_matrix, query_ids, matrix, ids, k)
            scores = np.array([min(high, max(low, int(s))) for s in scores.tolist()], np.int64)
            out.append(pa.table({"query_id": query_ids[query], "vec_id": ids[top], "score": scores,
                                 "part": np.full(len(query), row["tile"], np.int64)}))
        return pa.concat_tables(out)

    lists = pairs.groupBy("tile", "query_tile").applyInArrow(multiply, "query_id bigint, vec_id bigint, score bigint, part bigint")
    best = [F.desc("score"), F.asc("vec_id")]
    while True:
        n_candidates = -(-n_candidates // MERGED_LISTS)
        lists = lists.withColumn("part", F.expr(f"part DIV {MERGED_LISTS}"))
        lists = (lists.withColumn("rank", F.row_number().over(Window.partitionBy("query_id", "part").orderBy(*best)))
                 .filter(F.col("rank") <= k))
        if n_candidates == 1:
            return lists.select("query_id", "rank", "vec_id", "score")
