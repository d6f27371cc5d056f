"""Removal of long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes picks the least hash among its short grams
as its anchor.  Equal strings pick equal anchors, so strings around anchors
that occur once need no further look.  The rest are dealt out by anchor into
shards.  Each shard sorts its suffixes into a suffix array, and common
prefixes of neighbours show which strings repeat.  Anchors with more text
than one shard holds get several, merged by binary search.

An anchor that very many places share would keep one task busy.  Its strings
are dealt out again by the text around the anchor and compared by 128-bit
hashes: first whole runs of starts, then one of each kind of run in short
ranges, and last one of each kind of range string by string.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewscope.llm.storage import stored

GRAM = 32
SHARD_BYTES = 1 << 20  # at most 2^21: positions fit in 21 bits, so two ranks and a position fit in one integer
BITS = 21
COMMON = 4096  # an anchor with more places than this is dealt out over many tasks
STEP = 24  # starts in one range of such an anchor's strings; shorter than any string
BLOCK = 1 << 16  # positions compared at once, so that the comparison needs little memory beside the suffix array


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(first, last, key, place)``: runs of string starts that share an anchor, the anchor's hash and its place."""
    if len(data) < length:
        return (np.empty(0, np.int64),) * 4
    grams = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    for size in (1, 2, 4, 8, 16):
        grams = grams[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + grams[size:]
        grams ^= grams >> np.uint64(29)
    # The least hash wins; of equal ones the last.
    low = np.uint64(0xFFFFFFFF)
    least = (grams & ~low) | (low - np.arange(len(grams), dtype=np.uint64))
    window, size = length - GRAM + 1, 1
    while 2 * size <= window:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < window:
        least = np.minimum(least[:size - window], least[window - size:])
    place = (low - (least & low)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    return first, np.r_[first[1:], len(place)] - 1, grams[place[first]].view(np.int64), place[first]


def suffix_array(data: bytes) -> np.ndarray:
    """Suffixes in order, by Larsson-Sadakane refinement: ranks by ``h`` bytes give ranks by ``2h``.

    Only suffixes whose rank is shared are sorted again.  At most 2^21 bytes.
    """
    n = len(data)
    padded = np.frombuffer(data + bytes(5), np.uint8)
    ordered = np.zeros(n, np.int64)
    for i in range(5):
        ordered <<= 8
        ordered |= padded[i:i + n]
    at = np.arange(n, dtype=np.int32)
    ordered <<= BITS
    ordered |= at
    ordered.sort()
    order = _low_bits(ordered)
    fresh = _differs_from_last(ordered)
    del ordered
    rank = np.zeros(n + 1, np.int32)
    rank[order] = np.maximum.accumulate(np.where(fresh, at, 0)) + 1  # rank 0 is the end of the text
    h = 5
    open_ = at[~fresh | ~np.r_[fresh[1:], True]] if n else at
    while len(open_):
        suffix = order[open_]
        ordered = rank[suffix].astype(np.int64)
        ordered <<= BITS
        ordered |= rank[np.minimum(suffix + h, n)]
        ordered <<= BITS
        ordered |= at[:len(open_)]
        ordered.sort()
        suffix = suffix[_low_bits(ordered)]
        order[open_] = suffix
        fresh = _differs_from_last(ordered)
        del ordered
        rank[suffix] = open_[np.maximum.accumulate(np.where(fresh, at[:len(open_)], 0))] + 1
        open_ = open_[~fresh | ~np.r_[fresh[1:], True]]
        h *= 2
    return order


def _low_bits(packed: np.ndarray) -> np.ndarray:
    """The positions in the lowest bits of packed numbers."""
    low = packed.astype(np.int32)  # keeps the lowest 32 bits
    low &= (1 << BITS) - 1
    return low


def _differs_from_last(packed: np.ndarray) -> np.ndarray:
    """Whether each packed number differs from the one before in more than its position; shifts the positions out."""
    packed >>= BITS
    fresh = np.ones(len(packed), bool)
    np.not_equal(packed[1:], packed[:-1], out=fresh[1:])
    return fresh


def _words_at(data: bytes) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def common_prefixes(data: bytes, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the suffix before it in order (or -1), and the prefix they share.

    By Kasai's rule a shared prefix shrinks by one from a position to the
    next when the bytes before both suffixes are equal.  So only the other
    positions are compared, a block at a time.
    """
    n, text = len(data), np.frombuffer(data, np.uint8)
    before = np.full(n, -1, np.int32)
    before[order[1:]] = order[:-1]
    at = np.arange(n, dtype=np.int32)
    follows = before > 0
    follows[:1] = False
    follows[follows] = text[at[follows] - 1] == text[before[follows] - 1]
    shared = np.zeros(n, np.int32)
    words = _words_at(data)
    compared = at[~follows & (before >= 0)]
    for i in range(0, len(compared), BLOCK):
        a = compared[i:i + BLOCK]
        while len(a):
            left, right = a + shared[a], before[a] + shared[a]
            inside = np.maximum(left, right) < n
            a, left, right = a[inside], left[inside], right[inside]
            differ = words[left] ^ words[right]
            lowest = differ & (~differ + np.uint64(1))
            same = np.where(differ == 0, 8, np.bitwise_count(lowest - np.uint64(1)) // 8)
            shared[a] += np.minimum(same, n - np.maximum(left, right)).astype(np.int32)
            a = a[differ == 0]
    last = np.maximum.accumulate(np.where(follows, 0, at))
    return before, np.where(follows, shared[last] - (at - last), shared)


def _mark(i: int) -> bytes:
    """Eight bytes that stand for a number and, being no UTF-8, share nothing with any text."""
    return bytes(0xF8 + (i >> 3 * digit & 7) for digit in range(8))


class Shard:
    """Distinct pieces of text in one buffer, each ended by a mark of its own."""

    def __init__(self, pieces: list[bytes], length: int):
        self.length = length
        self.data = b"".join(p + _mark(i) for i, p in enumerate(pieces))
        sizes = np.array([len(p) + 8 for p in pieces])
        self.begins = np.cumsum(sizes) - sizes
        self.order = suffix_array(self.data)
        before, shared = common_prefixes(self.data, self.order)
        self.repeated = np.zeros(len(self.data), bool)
        long = np.flatnonzero(shared >= length)
        self.repeated[long] = self.repeated[before[long]] = True

    def mark_common(self, other: "Shard") -> None:
        """Mark the strings that both shards have, by binary search for this one's in the other's order."""
        starts = np.concatenate([np.arange(b, e - 7 - self.length, dtype=np.int32)
                                 for b, e in zip(self.begins, np.r_[self.begins[1:], len(self.data)])])
        for i in range(0, len(starts), BLOCK):
            self._mark_common(starts[i:i + BLOCK], other)

    def _mark_common(self, own: np.ndarray, other: "Shard") -> None:
        mine, theirs = _words_at(self.data), _words_at(other.data)
        offsets = [*range(0, self.length - 7, 8), self.length - 8]
        low, high = np.zeros(len(own), np.int64), np.full(len(own), len(other.order))

        def below(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Whether each suffix of the other shard comes before this one's string, and whether it begins with it."""
            less, active = np.zeros(len(own), bool), np.arange(len(own))
            for offset in offsets:
                at = other.order[place[active]] + offset
                a = theirs[np.minimum(at, len(theirs) - 1)].byteswap()
                a[at >= len(theirs)] = 0
                b = mine[own[active] + offset].byteswap()
                less[active] = a < b
                active = active[a == b]
                if not len(active):
                    break
            equal = np.zeros(len(own), bool)
            equal[active] = True
            return less, equal

        while (low < high).any():
            middle = np.minimum((low + high) // 2, len(other.order) - 1)
            less, _ = below(middle)
            open_ = low < high
            low = np.where(open_ & less, middle + 1, low)
            high = np.where(open_ & ~less, middle, high)
        place = np.minimum(low, len(other.order) - 1)
        _, equal = below(place)
        equal &= low < len(other.order)
        self.repeated[own[equal]] = True
        # The same string may begin several suffixes there; those are marked already, one alone is not.
        other.repeated[other.order[place[equal]]] = True


def _repeated_runs(shard: Shard, piece: int, size: int) -> np.ndarray:
    """Byte ranges ``(start, end)`` of a piece that repeated strings cover."""
    mask = shard.repeated[shard.begins[piece]:shard.begins[piece] + size - shard.length + 1]
    edges = np.flatnonzero(np.diff(np.r_[False, mask, False].astype(np.int8))).reshape(-1, 2)
    edges[:, 1] += shard.length - 1
    return edges


def _solve(groups: list[tuple[int, dict[bytes, list]]], length: int) -> Iterator[tuple]:
    """Covered ranges ``(row keys, start, end)`` in the documents, for whole anchors."""
    batches, batch, size = [], [], 0
    for _, pieces in groups:
        for piece, places in pieces.items():
            if size + len(piece) + 8 > SHARD_BYTES:
                batches.append(batch)
                batch, size = [], 0
            batch.append((piece, places))
            size += len(piece) + 8
    batches.append(batch)
    shards = [Shard([piece for piece, _ in b], length) for b in batches if b]
    for i, shard in enumerate(shards):
        for other in shards[:i]:
            shard.mark_common(other)
    for shard, batch in zip(shards, [b for b in batches if b]):
        for i, (piece, places) in enumerate(batch):
            runs = [(0, len(piece))] if len(places) > 1 else _repeated_runs(shard, i, len(piece)).tolist()
            for a, b, begin in places:
                for start, end in runs:
                    yield a, b, begin + start, begin + end


def _few(batches: Iterator[pd.DataFrame], rows: int = 1000) -> Iterator[pd.DataFrame]:
    """The same rows in smaller frames, so that what is made of them stays small."""
    return (batch[i:i + rows] for batch in batches for i in range(0, len(batch), rows))


def _halves(data: bytes) -> tuple[int, int]:
    """A 128-bit hash as two signed longs."""
    digest = xxhash.xxh3_128_digest(data)
    return int.from_bytes(digest[:8], "big", signed=True), int.from_bytes(digest[8:], "big", signed=True)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _common_runs(data: bytes, length: int, keys: set[int]) -> Iterator[tuple]:
    """``(first, last, place, n, spans, core, whole)`` for each kind of run that the anchors ``keys`` have in a text.

    ``core`` and ``whole`` are the hash of all the text a run covers, ``n``
    says how often that text is there, and ``spans`` where.
    """
    kinds: dict[tuple[int, int], list] = {}
    for first, last, key, place in zip(*(x.tolist() for x in anchors(data, length))):
        if key in keys:
            kinds.setdefault(_halves(data[first:last + length]), []).append((first, last, place))
    for hashes, runs in kinds.items():
        spans = _merged([(first, last + length) for first, last, _ in runs])
        yield *runs[0], len(runs), [{"start": start, "end": end} for start, end in spans], *hashes


def _ranges(data: bytes, length: int, first: int, last: int, place: int) -> Iterator[tuple[int, int, int, int]]:
    """``(first, last, core, whole)`` for short ranges of the string starts in a run with its anchor at ``place``.

    Ranges are counted from the anchor, so equal strings lie in equal ranges.
    ``core`` is the hash of the text that all strings of a range contain,
    ``whole`` that of all the text they cover.
    """
    for i in range((place - last) // STEP, (place - first) // STEP + 1):
        end, begin = place - i * STEP, place - i * STEP - STEP + 1
        low, high = max(begin, first), min(end, last)
        yield low, high, _halves(data[end:begin + length])[0] ^ i, _halves(data[low:high + length])[1]


def _spans_of_common(rows: DataFrame, runs: DataFrame, common: DataFrame, length: int) -> DataFrame:
    """Repeated ranges ``(a, b, start, end)`` around the anchors ``common``, however many places have one.

    Each step hashes texts inside their tasks and counts equal hashes, which
    Spark combines before it shuffles.  Copies of a run end with the first
    step, and those within one text need no look at other texts.
    """
    def cut(wanted: DataFrame, column: str, cut_text: Callable[[bytes, list], Iterable[tuple]], schema: str, name: str) -> DataFrame:
        """What ``cut_text`` makes of each text and its list of ``wanted``."""
        names = [field.split()[0] for field in schema.split(", ")]

        def cut_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for a, b, data, found in zip(batch["a"], batch["b"], batch["data"], batch[column]):
                    yield pd.DataFrame(list(cut_text(data, found)), columns=names).assign(a=a, b=b)

        return stored(rows.select("a", "b", "data").join(wanted, ["a", "b"]).mapInPandas(cut_texts, f"{schema}, a long, b int"), name)

    def one_of_each(kinds: DataFrame, *columns: str) -> DataFrame:
        return kinds.groupBy("one.a", "one.b").agg(F.collect_set(F.struct(*(f"one.{c}" for c in columns))).alias("found"))

    def repeated(found: DataFrame, kinds: DataFrame) -> DataFrame:
        return found.join(kinds.where("n > 1"), ["core", "whole"], "left_semi")

    # A text of one repeated character has an anchor at every byte, all with the same key.
    holders = stored(runs.where("not again").join(common, "key", "left_semi").groupBy("a", "b").agg(F.collect_set("key").alias("keys")),
                     "common-anchors")
    whole_runs = cut(holders, "keys", lambda data, keys: _common_runs(data, length, set(keys.tolist())),
                     "first int, last int, place int, n long, spans array<struct<start:int,end:int>>, core long, whole long", "common-runs")
    kinds = stored(whole_runs.groupBy("core", "whole").agg(F.sum("n").alias("n"), F.min(F.struct("a", "b", "first", "last", "place")).alias("one")),
                   "kinds-of-run")

    ranges = cut(one_of_each(kinds, "first", "last", "place"), "found",
                 lambda data, found: (x for run in found for x in _ranges(data, length, run["first"], run["last"], run["place"])),
                 "first int, last int, core long, whole long", "ranges")
    kinds_of_range = stored(ranges.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct("a", "b", "first", "last")).alias("one")),
                            "kinds-of-range")
    several = kinds_of_range.groupBy("core").agg(F.count("*").alias("n_kinds")).where("n_kinds > 1").select("core")

    strings = cut(one_of_each(kinds_of_range.join(several, "core", "left_semi"), "first", "last"), "found",
                  lambda data, found: ((i, i, *_halves(data[i:i + length])) for x in found for i in range(x["first"], x["last"] + 1)),
                  "first int, last int, core long, whole long", "strings")
    twice = strings.groupBy("core", "whole").agg(F.count("*").alias("n"))

    copies = whole_runs.where("n > 1").unionByName(repeated(whole_runs.where("n = 1"), kinds))
    parts = repeated(ranges, kinds_of_range).unionByName(repeated(strings, twice))
    return copies.select("a", "b", F.inline("spans")).union(
        parts.select("a", "b", F.col("first").alias("start"), (F.col("last") + length).alias("end")))


def remove_repeated(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """Each document's UTF-8 bytes without those that a repeated string of ``length`` bytes covers.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (removed ranges, each as long
    as possible) and ``kept`` (what remains).  A string repeats if it also
    starts at any other place of any row, repeated rows included.  Strings
    never cross rows.  Null texts are empty.  Other columns are not read.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM} bytes")
    text = F.coalesce(F.encode(F.col(text_col), "UTF-8"), F.lit(b""))
    # Equal rows may share their keys, since all that is found for one holds for the other.
    rows = docs.select(F.xxhash64(id_col, text_col).alias("a"), F.hash(text_col, id_col).alias("b"),
                       F.col(id_col).alias("doc_id"), text.alias("data"))

    def find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _few(batches):
            found = [(a, b, *anchors(data, length)) for a, b, data in zip(batch["a"], batch["b"], batch["data"])]
            sizes = [len(x[2]) for x in found]
            if sum(sizes):
                runs = pd.DataFrame({"a": np.repeat([x[0] for x in found], sizes), "b": np.repeat([x[1] for x in found], sizes),
                                     "first": np.concatenate([x[2] for x in found]), "last": np.concatenate([x[3] for x in found]),
                                     "key": np.concatenate([x[4] for x in found])})
                yield runs.assign(again=runs.duplicated(["a", "b", "key"]))

    runs = stored(rows.select("a", "b", "data").mapInPandas(find_anchors, "a long, b int, first int, last int, key long, again boolean"),
                  "anchors")
    # Stored, so that the join below can split a key that many rows have.
    repeated = stored(runs.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "repeated-anchors")
    in_common = _spans_of_common(rows, runs, repeated.where(F.col("n") > COMMON).select("key"), length)
    by_row = runs.join(repeated.where(F.col("n") <= COMMON).select("key"), "key").groupBy("a", "b").agg(F.collect_set(F.struct("first", "last", "key")).alias("runs"))

    def cut_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def table(pieces: dict) -> pd.DataFrame:
            return pd.DataFrame({"key": [k for k, _ in pieces], "piece": [p for _, p in pieces], "places": list(pieces.values())})

        for batch in batches:
            pieces: dict = {}
            size = 0
            for a, b, data, found in zip(batch["a"], batch["b"], batch["data"], batch["runs"]):
                for run in found:
                    piece = data[run["first"]:run["last"] + length]
                    pieces.setdefault((run["key"], piece), []).append({"a": a, "b": b, "at": run["first"]})
                    size += len(piece)
                if size > 8 * SHARD_BYTES:
                    yield table(pieces)
                    pieces, size = {}, 0
            if pieces:
                yield table(pieces)

    place = "array<struct<a: long, b: int, at: int>>"
    # The same columns as in the last join, so that Spark shuffles the texts once for both.
    pieces = (rows.join(by_row, ["a", "b"]).select("a", "b", "doc_id", "data", "runs")
              .mapInPandas(cut_pieces, f"key long, piece binary, places {place}")
              .repartition("key").sortWithinPartitions("key"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups: list[tuple[int, dict]] = []
        size = 0

        def solved(groups: list) -> pd.DataFrame:
            spans: dict = {}
            for a, b, start, end in _solve(groups, length):
                spans.setdefault((a, b), []).append((start, end))
            found = [(a, b, *span) for (a, b), x in spans.items() for span in _merged(x)]
            return pd.DataFrame(found, columns=["a", "b", "start", "end"])

        for batch in batches:
            for key, piece, places in zip(batch["key"], batch["piece"], batch["places"]):
                if not groups or groups[-1][0] != key:
                    if size > SHARD_BYTES * 3 // 4:
                        yield solved(groups)
                        groups, size = [], 0
                    groups.append((key, {}))
                known = groups[-1][1]
                if piece not in known:
                    size += len(piece) + 8
                known.setdefault(piece, []).extend((p["a"], p["b"], p["at"]) for p in places)
        if groups:
            yield solved(groups)

    spans = (pieces.mapInPandas(search, "a long, b int, start int, end int").union(in_common).groupBy("a", "b")
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _few(batches):
            removed = [_merged([(s["start"], s["end"]) for s in x]) if x is not None else [] for x in batch["spans"]]
            kept = [b"".join(data[a:b] for a, b in zip([0, *(e for _, e in x)], [*(s for s, _ in x), len(data)]))
                    for data, x in zip(batch["data"], removed)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["data"].map(len),
                                "spans": [[{"start": s, "end": e} for s, e in x] for x in removed], "kept": kept})

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.join(spans, ["a", "b"], "left").select("doc_id", "data", "spans").mapInPandas(
        remove, f"doc_id {kind}, n_bytes long, spans array<struct<start: int, end: int>>, kept binary")
