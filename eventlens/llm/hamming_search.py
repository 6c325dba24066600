"""Exact nearest neighbours of binary codes by multi-index hashing.

Vectors become codes of one bit per dimension (set where the value is positive).
A code is cut into byte segments, and each segment has its own index.  For a
query, the segment search radius grows from zero: all codes with a segment at
exactly that distance from the query's are fetched and their full Hamming
distance is verified.  With ``m`` segments searched to radius ``r``, every code
within distance ``m * (r + 1) - 1`` has been seen, so a query is finished when
its k-th verified distance is at most that.

Codes are dealt into shards and queries into blocks.  Each (shard, block) pair
is one task of bounded size that returns at most ``k`` rows per query, and the
shards' answers are merged by rank.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
BLOCK_QUERIES = 5_000
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1).astype(np.uint8)
_BY_BITS = [np.flatnonzero(_BITS == n) for n in range(9)]


def sign_code(vector: Column) -> Column:
    """Text of 0 and 1, one per dimension: 1 where the value is positive."""
    return F.array_join(F.transform(vector, lambda x: F.when(x > 0, "1").otherwise("0")), "")


def _pack(codes: pd.Series) -> np.ndarray:
    """Rows of bytes; the last byte is filled up with zero bits."""
    bits = np.frombuffer("".join(codes).encode(), dtype=np.uint8).reshape(len(codes), -1) - 48
    return np.packbits(bits, axis=1)


class SegmentIndex:
    """Row numbers by segment value, for every byte segment of the codes."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.order = [np.argsort(column, kind="stable") for column in codes.T]
        self.starts = [
            np.searchsorted(column[order], np.arange(257))
            for column, order in zip(codes.T, self.order)
        ]

    def at_radius(self, query: np.ndarray, radius: int) -> np.ndarray:
        """Marks the rows with at least one segment at exactly ``radius`` from the query's."""
        found = np.zeros(len(self.codes), dtype=bool)
        for value, order, starts in zip(query, self.order, self.starts):
            for near in _BY_BITS[radius] ^ value:
                found[order[starts[near] : starts[near + 1]]] = True
        return found

    def nearest(self, query: np.ndarray, own: int, ids: np.ndarray, k: int) -> tuple:
        """Ids and distances of the ``k`` nearest rows but ``own``, by distance, then id."""
        segments = len(query)
        seen = np.zeros(len(ids), dtype=bool)
        near_ids, near = np.empty(0, dtype=ids.dtype), np.empty(0, dtype=np.int64)
        for radius in range(9):
            rows = np.flatnonzero(self.at_radius(query, radius) & ~seen)
            seen[rows] = True
            rows = rows[ids[rows] != own]
            distance = _BITS[self.codes[rows] ^ query].sum(axis=1, dtype=np.int64)
            near_ids = np.concatenate([near_ids, ids[rows]])
            near = np.concatenate([near, distance])
            best = np.lexsort((near_ids, near))[:k]
            near_ids, near = near_ids[best], near[best]
            if len(near) == k and near[-1] <= segments * (radius + 1) - 1:
                break
        return near_ids, near


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest codes of every query: query, rank, neighbor, distance.

    Both inputs have ``id`` and ``code`` (text of 0 and 1).  Ties go to the
    smaller id, and a code is not its own neighbor.  Rows with a null or empty
    code or a null id take no part, and codes are compared with codes of the same
    length only.  Repeated rows of an id count once each way: as one query, and as
    one neighbor.
    """
    usable = "id is not null and length(code) > 0"
    codes = codes.select("id", "code").where(usable).dropDuplicates(["id"])
    queries = queries.select("id", "code").where(usable).dropDuplicates(["id"])
    shards = max(1, math.ceil(codes.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))

    def dealt(df: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        return df.select(
            "id",
            "code",
            F.length("code").alias("bits"),
            F.pmod(F.xxhash64("id"), F.lit(own_parts)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_parts - 1).cast("long"))).alias(other),
        )

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            index, ids = SegmentIndex(_pack(rows["code"])), rows["id"].to_numpy()
            for own, query in zip(asked["id"].to_numpy(), _pack(asked["code"])):
                near_ids, near = index.nearest(query, own, ids, k)
                found.append(pd.DataFrame({"query": own, "neighbor": near_ids, "distance": near}))
        if not found:
            return pd.DataFrame({"query": [], "neighbor": [], "distance": []}, dtype="int64")
        return pd.concat(found)

    keys = ["bits", "shard", "block"]
    # A fixed number of tasks: the rows are few bytes but take long, so they must not be merged.
    tasks = shards * blocks
    near = (
        dealt(codes, "shard", shards, "block", blocks)
        .repartition(tasks, *keys)
        .groupBy(*keys)
        .cogroup(dealt(queries, "block", blocks, "shard", shards).repartition(tasks, *keys).groupBy(*keys))
        .applyInPandas(search, "query long, neighbor long, distance long")
    )
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "neighbor"))
    return near.select("query", rank.alias("rank"), "neighbor", "distance").where(F.col("rank") <= k)
