"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Equal fingerprints are merged first.  Two fingerprints within the radius must
agree in at least two of ``radius + 2`` bands of bits, so every pair of bands
names a shard that brings such fingerprints together.  Each shard is searched
with a BK-tree: a node's children are keyed by their Hamming distance to it,
and a search follows only the edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewscope.llm.storage import stored

BITS = 64
LOWER = bytes(range(256)).lower()
QUERIES_AT_ONCE = 4096


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash over word shingles, as a signed 64-bit number; 0 for a text without words.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer
    words than ``shingle`` is one shingle.  A bit is set if it is set in more
    than half of the shingles' XXH64 values with seed 42.
    """
    words = text.encode().translate(LOWER).split() if text else []
    if not words:
        return 0
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(b" ".join(words[i:i + shingle]), 42) for i in range(max(1, len(words) - shingle + 1))])
    table = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(table), 65536):
        votes += np.unpackbits(table[at:at + 65536], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(table)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``(doc_id, code)`` for every row, over its whole text."""
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "code": np.array([fingerprint(t, shingle) for t in batch["text"]], np.int64)})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(apply, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, code long")


def shard_keys(code: Column, radius: int) -> Column:
    """The shards of a fingerprint: one for each pair of its ``radius + 2`` bands."""
    edges = [BITS * i // (radius + 2) for i in range(radius + 3)]
    bands = [F.shiftrightunsigned(code, low).bitwiseAND(F.lit((1 << (high - low)) - 1)) for low, high in zip(edges, edges[1:])]
    return F.array(*[F.xxhash64(F.lit(i), bands[a], bands[b]) for i, (a, b) in enumerate(combinations(range(radius + 2), 2))])


class Forest:
    """BK-trees over the distinct codes of several shards, one tree for each shard.

    ``shard`` must be sorted.  An edge is stored as ``parent * 65 + distance``,
    so the edges of a node within a range of distances are neighbours.
    """

    def __init__(self, shard: np.ndarray, codes: np.ndarray):
        self.codes = codes
        starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
        self.roots = np.repeat(starts, np.diff(np.r_[starts, len(codes)]))
        at, edges, children = self.roots.copy(), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        waiting = np.flatnonzero(self.roots != np.arange(len(codes)))
        while len(waiting):
            edge = at[waiting] * (BITS + 1) + np.bitwise_count(codes[waiting] ^ codes[at[waiting]])
            new, first, place = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(new)
            children.append(waiting[first])
            at[waiting] = waiting[first][place]
            waiting = np.delete(waiting, first)
        edges, children = np.concatenate(edges), np.concatenate(children)
        order = np.argsort(edges)
        self.edges, self.children = edges[order], children[order]

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``(query, node)`` of positions whose codes differ by at most ``radius`` bits, itself included."""
        query, node, found = queries, self.roots[queries], []
        while len(query):
            distance = np.bitwise_count(self.codes[query] ^ self.codes[node]).astype(np.int64)
            near = distance <= radius
            found.append((query[near], node[near]))
            low = np.searchsorted(self.edges, node * (BITS + 1) + np.maximum(distance - radius, 1))
            high = np.searchsorted(self.edges, node * (BITS + 1) + np.minimum(distance + radius, BITS), side="right")
            count = high - low
            query = np.repeat(query, count)
            node = self.children[np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(query))]
        return tuple(np.concatenate(side) for side in zip(*found)) if found else (queries[:0], queries[:0])


def link_shards(shard: np.ndarray, codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all codes of a shard that are within reach of each other, at most one per code."""
    forest, label = Forest(shard, codes), np.arange(len(codes))
    for at in range(0, len(codes), QUERIES_AT_ONCE):
        a, b = forest.search(np.arange(at, min(at + QUERIES_AT_ONCE, len(codes))), radius)
        while (open_ := label[a] != label[b]).any():
            a, b = a[open_], b[open_]
            low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
            np.minimum.at(label, high, low)
            while (label[label] != label).any():
                label = label[label]
    linked = np.flatnonzero(label != np.arange(len(codes)))
    return codes[linked], codes[label[linked]]


def find_links(codes: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` between distinct codes, enough to connect every two within ``radius`` bits."""
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, code = np.empty(0, np.int64), np.empty(0, np.uint64)

        def linked(shard: np.ndarray, code: np.ndarray) -> pd.DataFrame:
            same = shard[1:] == shard[:-1]
            shared = np.r_[False, same] | np.r_[same, False] if len(shard) else same
            a, b = link_shards(shard[shared], code[shared], radius)
            return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

        for batch in batches:
            shard = np.r_[shard, batch["shard"].to_numpy(np.int64)]
            code = np.r_[code, batch["code"].to_numpy(np.int64).view(np.uint64)]
            if len(shard):
                whole = np.searchsorted(shard, shard[-1])  # the last shard may go on in the next batch
                yield linked(shard[:whole], code[:whole])
                shard, code = shard[whole:], code[whole:]
        yield linked(shard, code)

    return (codes.select("code", F.explode(shard_keys(F.col("code"), radius)).alias("shard"))
            .repartition("shard").sortWithinPartitions("shard").select("shard", "code")
            .mapInPandas(apply, "a long, b long"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``; the root is the component's least node.

    Large-star and small-star steps alternate until every link is one from a
    node to its root.  Each round is stored, so a lost executor costs one round.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(),
                   "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (large.join(least, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .unionByName(least.select("a", F.col("root").alias("b"))).distinct())
        links = stored(small, "links")
        last, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    radius: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row.

    Documents are linked if their fingerprints differ by at most ``radius``
    bits; ``component_id`` is the least id that links lead to.  Null and empty
    texts have the fingerprint 0 and are linked like any other.  Repeated rows
    each appear; null ids never name a component; other columns are not read.
    """
    rows = stored(fingerprints(docs, id_col=id_col, text_col=text_col, shingle=shingle), "fingerprints")
    codes = stored(rows.groupBy("code").agg(F.min("doc_id").alias("least_id")), "codes")
    roots = connected_components(find_links(codes.select("code"), radius))
    placed = (codes.join(roots, codes["code"] == roots["node"], "left")
              .select("code", "least_id", F.coalesce("root", "code").alias("root")))
    names = placed.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = placed.join(names, "root").select("code", "component_id")
    return rows.join(named, "code").select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
