"""Mixture-controlled packing of tokenised documents into fixed-length sequences.

Documents wait in one queue per source.  Deficit round-robin decides whose
turn it is: a source earns tokens by its target share of a window and serves
as many, and the rest of a document waits at the head of its queue.  The
ordered stream is then cut into sequences, so each holds the target mixture
for as long as all sources last.

The work is split into blocks of a few million tokens.  Documents are spread
over them by a hash, so each block has all sources in about their overall
shares, however the table is stored.  A block packs all of
its documents, so what each source is owed when the next block starts follows
from token counts alone, and all blocks pack at the same time.
"""

from __future__ import annotations

import json
import os
from array import array
from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewscope.llm.storage import stored

MEMO_ENTRIES = 450_000
MEMO_WORD_BYTES = 48
SLICE_BYTES = 1 << 24  # text encoded at once

# How the files with a fast path split words, and the same for Arrow, where only what isn't a letter needs a match.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NOT_LETTERS = r"'(?:s|t|re|ve|m|ll|d)|\pN|[^\pL\pN]+"
# Special tokens, blanks beyond ASCII, and letters that composing or lower-casing may change in other ways than Arrow does.
UNUSUAL = r"<\||[^\x{0}-\x{84}\x{86}-\x{9F}\x{A1}-\x{12F}\x{131}-\x{24F}\x{2010}-\x{2027}]"

# Byte-level vocabularies write bytes that don't print as the letters from U+0100 on.
UNPRINTABLE = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(UNPRINTABLE)}


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Memo(dict):
    """Remembers the ids of words; long words are encoded anew each time."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= MEMO_WORD_BYTES:
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[word] = ids
        return ids


class WordTokenizer:
    """Token ids of whole texts, with each distinct word encoded once.

    Only for tokenizers that drop white space, where a text's ids are those
    of its words in a row.  Words of Latin letters are split further and go
    straight to the merge model if the file lower-cases and splits the way
    ``_is_direct`` knows; all others take the tokenizer's full path.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.model = self.tokenizer.model
        self.pack = partial(array, "H" if self.dtype.itemsize == 2 else "I")
        self.direct = self._is_direct(json.loads(definition))
        self.words = Memo(self._encode_word)
        self.cores = Memo(self._encode_core)

    @staticmethod
    def _is_direct(definition: dict) -> bool:
        """Whether the file only composes, lower-cases, splits as ``SPLIT`` says and maps bytes."""
        normal = (definition.get("normalizer") or {}).get("normalizers", [])
        split = (definition.get("pre_tokenizer") or {}).get("pretokenizers", [])
        return ([x["type"] for x in normal] == ["NFC", "Replace", "Lowercase"] and normal[1]["pattern"] == {"Regex": "\\s+"}
                and [x["type"] for x in split] == ["Split", "ByteLevel"] and not split[1]["use_regex"]
                and not split[1]["add_prefix_space"] and (split[0]["behavior"], split[0]["invert"]) == ("Removed", True)
                and split[0]["pattern"] == {"Regex": SPLIT})

    def encode(self, text: str) -> bytes:
        """The ids as packed little-endian integers of ``dtype``."""
        return self.encode_all(pa.array([text]))[0]

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """``encode`` for many texts."""
        step = max(1, SLICE_BYTES * len(texts) // max(1, texts.nbytes))
        slices = (texts.slice(i, step) for i in range(0, len(texts), step))
        return [ids for part in slices for ids in self._joined(part, self._encode_words).to_pylist()]

    @staticmethod
    def _joined(texts: pa.Array, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """For each text the ids of its blank-separated words in a row; ``encode`` gets each distinct word once."""
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        ids = encode(coded.dictionary).take(coded.indices)
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(ids).to_numpy())])
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(texts), [None, pa.py_buffer(ends[words.offsets.to_numpy()]), ids.buffers()[2]])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if not self.direct:
            return self._remembered(self.words, words)
        unusual = pc.match_substring_regex(words, UNUSUAL)
        # Unusual words are left empty here and filled in after.
        usual = pc.utf8_lower(pc.if_else(unusual, "", words))
        ids = self._joined(pc.replace_substring_regex(usual, NOT_LETTERS, r" \0 "), partial(self._remembered, self.cores))
        return pc.replace_with_mask(ids, unusual, self._remembered(self.words, words.filter(unusual)))

    @staticmethod
    def _remembered(memo: Memo, words: pa.Array) -> pa.Array:
        return pa.array(map(memo.__getitem__, words.to_pylist()), pa.large_binary(), size=len(words))

    def _encode_word(self, word: str) -> bytes:
        return self.pack(self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _encode_core(self, core: str) -> bytes:
        spelled = core if core.isascii() and core.isprintable() else core.encode().decode("latin-1").translate(BYTE_LETTERS)
        return self.pack([t.id for t in self.model.tokenize(spelled)]).tobytes()


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs, so that it keeps the words it knows."""
    return WordTokenizer(definition)


def tokenize(docs: DataFrame, tokenizer_file: str, *, id_col: str, text_col: str, source_col: str,
             end_id: int, block_tokens: int) -> DataFrame:
    """Blocks of tokenised documents, one row each: ids of documents, their sources, lengths and tokens."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        tokenizer = word_tokenizer(definition.value)
        end = np.array([end_id], tokenizer.dtype).tobytes()
        block, size, number = [], 0, 0
        for batch in batches:
            encoded = tokenizer.encode_all(pa.array(batch["text"], pa.string()).fill_null(""))
            for doc_id, ids, source, part in zip(batch["doc_id"], encoded, batch["source"], batch["part"]):
                tokens = ids + end
                block.append((doc_id, source, tokens))
                size += len(tokens) // tokenizer.dtype.itemsize
                if size >= block_tokens:
                    yield row(part, number, block, tokenizer.dtype.itemsize)
                    block, size, number = [], 0, number + 1
        if block:
            yield row(part, number, block, tokenizer.dtype.itemsize)

    def row(part: int, number: int, block: list, width: int) -> pd.DataFrame:
        ids, sources, tokens = zip(*block)
        return pd.DataFrame({"part": [part], "block": [number], "width": [width], "doc_ids": [list(ids)],
                             "sources": [list(sources)], "lengths": [[len(t) // width for t in tokens]],
                             "tokens": [b"".join(tokens)]})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"))
    # Sorted too, because a partition that fills several blocks receives its rows in the table's order.
    spread = rows.withColumn("spread", F.xxhash64("doc_id", "text")).repartition("spread").sortWithinPartitions("spread")
    rows = spread.select("doc_id", "text", "source", F.spark_partition_id().alias("part"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(apply, f"part int, block int, width int, doc_ids array<{kind}>, sources array<string>, "
                            "lengths array<long>, tokens binary")


def opening_deficits(blocks: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """What each source is owed, in tokens, when each block starts, and its target share.

    Without ``targets`` a source's share is its part of all tokens.  A source
    that ``targets`` does not name gets share 0 and comes last in each block.
    """
    counts = (blocks.select("part", "block", F.explode(F.arrays_zip("sources", "lengths")).alias("d"))
              .groupBy("part", "block", F.col("d.sources").alias("source")).agg(F.sum("d.lengths").alias("n")))

    def before(frame: DataFrame, *keys: str) -> DataFrame:
        """Adds ``before``: the tokens of earlier blocks, for each value of ``keys``."""
        parts = frame.groupBy("part", *keys).agg(F.sum("n").alias("part_n"))
        earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        parts = parts.select("part", *keys, F.coalesce(F.sum("part_n").over(earlier), F.lit(0)).alias("parts_before"))
        within = Window.partitionBy("part", *keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        return (frame.withColumn("blocks_before", F.coalesce(F.sum("n").over(within), F.lit(0)))
                .join(parts, ["part", *keys]).withColumn("before", F.col("parts_before") + F.col("blocks_before"))
                .drop("parts_before", "blocks_before"))

    by_source = before(counts, "source").withColumnRenamed("before", "served")
    by_block = before(counts.groupBy("part", "block").agg(F.sum("n").alias("n"))).drop("n")
    if targets is None:
        totals = counts.groupBy("source").agg(F.sum("n").alias("total"))
        shares = totals.join(totals.agg(F.sum("total").alias("all")), F.lit(True)).select(
            "source", (F.col("total") / F.col("all")).alias("share"))
    else:
        whole = sum(targets.values())
        shares = blocks.sparkSession.createDataFrame([(s, float(x) / whole) for s, x in targets.items()],
                                                     "source string, share double")
    owed = F.coalesce("share", F.lit(0.0)) * F.col("before") - F.col("served")
    return (by_source.join(by_block, ["part", "block"]).join(shares, "source", "left")
            .groupBy("part", "block").agg(F.sort_array(F.collect_list(F.struct(
                "source", F.coalesce("share", F.lit(0.0)).alias("share"), owed.alias("owed")))).alias("queues")))


def round_robin(sources: list[str], lengths: list[int], queues: list[tuple[str, float, float]],
                window: int) -> list[tuple[int, int, int]]:
    """``(document, start, length)`` of the runs of tokens that deficit round-robin serves, in order.

    ``queues`` lists each source with its target share and opening deficit.
    In each turn the sources that still wait earn a window's tokens together.
    """
    waiting: dict[str, deque[int]] = defaultdict(deque)
    for i, source in enumerate(sources):
        waiting[source].append(i)
    # Small shares earn at least a little each turn, so every queue drains.
    shares = {s: max(share * window, 1e-3) for s, share, _ in queues}
    deficit = {s: owed for s, _, owed in queues}
    served = [0] * len(lengths)
    runs: list[tuple[int, int, int]] = []
    turn = sorted(waiting)
    while turn:
        scale = window / sum(shares[s] for s in turn)
        earns = {s: shares[s] * scale for s in turn}
        # Turns in which nobody could serve are skipped in one step.
        idle = min(max(0.0, -deficit[s] / earns[s]) for s in turn)
        for s in turn:
            deficit[s] += earns[s] * (int(idle) + 1)
            queue = waiting[s]
            while queue and (earned := int(deficit[s] + 1e-6)) > 0:
                i = queue[0]
                start, length = served[i], min(earned, lengths[i] - served[i])
                if runs and runs[-1][0] == i:
                    runs[-1] = (i, runs[-1][1], runs[-1][2] + length)
                else:
                    runs.append((i, start, length))
                served[i] += length
                deficit[s] -= length
                if served[i] == lengths[i]:
                    queue.popleft()
        turn = [s for s in turn if waiting[s]]
    return runs


def sequence_sizes(tokens: int, window: int) -> list[int]:
    """Full sequences, then powers of two for the rest, so that nothing is padded."""
    rest = tokens % window
    return [window] * (tokens // window) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer_file: str, *, id_col: str = "doc_id", text_col: str = "text",
         source_col: str = "source", targets: dict[str, float] | None = None, window: int = 4096,
         end_id: int = 2, block_tokens: int = 2_000_000) -> DataFrame:
    """Pack every document, each followed by ``end_id``, into sequences of at most ``window`` tokens.

    Returns a row per piece: ``doc_id``, ``start`` (the document's tokens
    before the piece), ``length``, ``ids`` (packed little-endian 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset``.  Only the last sequences
    of a block are shorter than ``window``; their lengths are powers of two.
    A null or empty text is its end id alone, null sources share one queue,
    repeated rows are each packed, and other columns are not read.
    """
    blocks = stored(tokenize(docs, tokenizer_file, id_col=id_col, text_col=text_col, source_col=source_col,
                             end_id=end_id, block_tokens=block_tokens), "packing-tokens")
    queues = stored(opening_deficits(blocks, targets), "packing-deficits")
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                lengths = np.asarray(row.lengths, np.int64)
                # What earlier blocks left owed is made up for by a window's share at most, or it would crowd out others.
                queues = [(q["source"], q["share"], float(np.clip(q["owed"], -q["share"] * window, q["share"] * window)))
                          for q in row.queues]
                order, begun, sizes = np.array(round_robin(list(row.sources), lengths.tolist(), queues, window), np.int64).T
                ids = np.frombuffer(row.tokens, f"<u{row.width}")
                ends = np.cumsum(sizes)
                limits = np.cumsum(sequence_sizes(int(ends[-1]), window))
                cuts = np.union1d(ends, limits)
                begins = np.concatenate([[0], cuts[:-1]])
                place = np.searchsorted(ends, begins, side="right")
                doc = order[place]
                start = begun[place] + begins - (ends - sizes)[place]
                sequence = np.searchsorted(limits, begins, side="right")
                first = (np.cumsum(lengths) - lengths)[doc] + start
                yield pd.DataFrame({
                    "doc_id": pd.Series(row.doc_ids)[doc].to_numpy(), "start": start, "length": cuts - begins,
                    "ids": [ids[a:b].astype("<u4").tobytes() for a, b in zip(first, first + cuts - begins)],
                    "doc_tokens": lengths[doc],
                    "sequence_id": (int(row.part) << 40) + (int(row.block) << 20) + sequence,
                    "offset": begins - np.concatenate([[0], limits])[sequence]})

    return blocks.join(queues, ["part", "block"]).mapInPandas(
        apply, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Pieces with ``ids_crc32`` in place of the ids themselves."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
