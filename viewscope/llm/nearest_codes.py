"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into 16-bit segments, each with an index of its own.  A search
first looks up the query's own segment values, then all values one bit away,
two bits away, and so on.  After radius ``r`` every code at a distance below
``segments * (r + 1)`` has been seen in some segment, so a query is finished
once its k-th verified distance is below that.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewscope.llm.storage import stored

SEGMENT_BITS = 16
CANDIDATES_AT_ONCE = 2_000_000


def sign_code(vectors: list, bits: int) -> np.ndarray:
    """One row of 64-bit words per vector: a bit is set where the value is above 0.

    Missing values count as 0; values beyond ``bits`` are an error.
    """
    table = np.zeros((len(vectors), bits), bool)
    for i, vector in enumerate(vectors):
        table[i, :len(vector)] = np.asarray(vector, float) > 0
    return np.packbits(table, axis=1).view(np.uint64).reshape(len(vectors), bits // 64)


class SegmentIndex:
    """Codes with one lookup table for each 16-bit segment; rows must be sorted by id."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.segments = codes.view(np.uint16)
        self.order = [np.argsort(column, kind="stable") for column in self.segments.T]
        self.offsets = [np.searchsorted(column[order], np.arange((1 << SEGMENT_BITS) + 1))
                        for column, order in zip(self.segments.T, self.order)]

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(query, row, distance)`` of the ``k`` nearest rows of each query, ties by row."""
        n, segments = len(self.codes), queries.view(np.uint16)
        best = np.empty(0, np.int64)  # (query, distance, row) as one sortable number
        span = (64 * queries.shape[1] + 1) * n
        open_ = np.arange(len(queries))
        for radius in range(SEGMENT_BITS + 1):
            flips = np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)], np.uint16)
            step = max(1, int(CANDIDATES_AT_ONCE / (len(flips) * max(1, n >> SEGMENT_BITS))))
            for at in range(0, len(open_), step):
                some = open_[at:at + step]
                found = [best[np.isin(best // span, some)]]
                for s, (order, offsets) in enumerate(zip(self.order, self.offsets)):
                    value = (segments[some, s][:, None] ^ flips).astype(np.int64)
                    low, count = offsets[value].ravel(), (offsets[value + 1] - offsets[value]).ravel()
                    total = np.cumsum(count)
                    row = order[np.repeat(low - total + count, count) + np.arange(total[-1])]
                    query = np.repeat(np.repeat(some, len(flips)), count)
                    distance = np.bitwise_count(self.codes[row] ^ queries[query]).sum(axis=1, dtype=np.int64)
                    found.append(query * span + distance * n + row)
                found = np.unique(np.concatenate(found))
                query = found // span
                rank = np.arange(len(found)) - np.searchsorted(query, query)
                best = np.concatenate([best[~np.isin(best // span, some)], found[rank < k]])
            best.sort()
            count = np.bincount(best // span, minlength=len(queries))
            last = np.zeros(len(queries), np.int64)
            last[count > 0] = best[np.cumsum(count)[count > 0] - 1] % span // n
            covered = (count >= min(k, n)) & (last < segments.shape[1] * (radius + 1))
            open_ = np.flatnonzero(~covered)
            if not len(open_):
                break
        return best // span, best % n, best % span // n


def _blocks(rows: DataFrame, bits: int, size: int, name: str) -> DataFrame:
    """Rows ``(id, vector)`` as stored blocks of codes, at most ``size`` in each."""
    kind = rows.schema["id"].dataType.simpleString()

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = 0
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.iloc[at:at + size]
                yield pd.DataFrame({"block": [(int(part["part"].iloc[0]) << 32) + number], "ids": [part["id"].tolist()],
                                    "codes": [sign_code(part["vector"].tolist(), bits).tobytes()]})
                number += 1

    return stored(rows.withColumn("part", F.spark_partition_id())
                  .mapInPandas(apply, f"block long, ids array<{kind}>, codes binary"), name)


def nearest_codes(vectors: DataFrame, is_query: Column, *, id_col: str = "vec_id", vector_col: str = "embedding",
                  k: int = 10, bits: int = 64, shard_rows: int = 200_000, query_rows: int = 2_000) -> DataFrame:
    """The ``k`` nearest other rows of each query row, by Hamming distance between sign codes.

    Returns ``query_id``, ``rank`` (from 1), ``neighbor_id`` and ``distance``;
    ties go to the smaller id.  Blocks of queries meet every shard of rows,
    and only the best ``k`` of each shard are merged.  Rows with a null id or
    vector neither search nor are found.  A repeated id is one row to find and
    one query.  Other columns are not read.
    """
    if bits % 64:
        raise ValueError("bits must be a multiple of 64")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks")).dropna(
        subset=["id", "vector"])
    kind = rows.schema["id"].dataType.simpleString()
    shards = _blocks(rows.select("id", "vector"), bits, shard_rows, "code-shards")
    queries = _blocks(rows.where("asks").select("id", "vector"), bits, query_rows, "code-queries")
    numbers = [r["block"] for r in shards.select("block").collect()]

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, ids, codes, asking, asked in batch.itertuples(index=False):
                ids, asking = np.asarray(ids), np.asarray(asking)
                codes, asked = (np.frombuffer(x, np.uint64).reshape(-1, bits // 64) for x in (codes, asked))
                order = np.argsort(ids, kind="stable")
                # Of equal codes only the first can be among the nearest, and one more for the query itself.
                _, group = np.unique(codes[order], axis=0, return_inverse=True)
                table = pd.DataFrame({"group": group.ravel(), "id": ids[order]})
                table = table[~table["id"].duplicated()]
                kept = table.index[table.groupby("group").cumcount() <= k].to_numpy()
                index = SegmentIndex(np.ascontiguousarray(codes[order][kept]))
                query, row, distance = index.nearest(asked, k + 1)
                found = pd.DataFrame({"query_id": asking[query], "neighbor_id": ids[order][kept][row], "distance": distance})
                yield found[found["query_id"] != found["neighbor_id"]]

    asked = queries.select(F.explode(F.array(*map(F.lit, numbers)) if numbers else F.array().cast("array<long>")).alias("block"),
                           F.col("ids").alias("asking"), F.col("codes").alias("asked"))
    found = shards.join(asked, "block").mapInPandas(apply, f"query_id {kind}, neighbor_id {kind}, distance long")
    nearest = F.slice(F.array_sort(F.collect_set(F.struct("distance", "neighbor_id"))), 1, k)
    return (found.groupBy("query_id").agg(nearest.alias("near")).select("query_id", F.posexplode("near").alias("at", "n"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "n.neighbor_id", "n.distance"))
