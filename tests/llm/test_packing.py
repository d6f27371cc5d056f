"""Packed pieces put together again give every document's tokens."""

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.rows import documents, prose
from viewscope.llm import packing


@pytest.fixture(scope="module")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return packing.default_tokenizer()


def test_words_give_the_ids_of_whole_texts(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        words = packing.WordTokenizer(file.read())
    texts = ["It's we'll x\x1cy\x7f dońt ÀÉ ß İx 中文 a\xa0b ½² ΟΔΟΣ", "<|endoftext|> q<|endoftext|>z", "", " \n\t", prose(1, 500), "a" * 300]
    for text in texts * 2:
        assert np.frombuffer(words.encode(text), words.dtype).tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_each_distinct_word_is_encoded_once(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    words = packing.word_tokenizer(definition)
    assert packing.word_tokenizer(definition) is words
    encoded = []
    words.cores = packing.Memo(lambda core: encoded.append(core) or words._encode_core(core))
    texts = ["Red, red fish", "fish\tred", "", "RED fish, blue"]
    for _ in range(2):
        ids = words.encode_all(pa.array(texts))
        assert [np.frombuffer(x, words.dtype).tolist() for x in ids] == [
            words.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert sorted(filter(None, encoded)) == [",", "blue", "fish", "red"]


def test_every_character_gives_the_ids_of_whole_texts(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        words = packing.WordTokenizer(file.read())
    for char in map(chr, [*range(0x380), *range(0x2000, 0x2070)]):
        text = f"Ab{char}c {char}'S {char}{char} 7{char}"
        assert np.frombuffer(words.encode(text), words.dtype).tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_round_trip(spark, tokenizer_file):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file)
    texts = [None, "", prose(1, 900)] + [prose(i, 5 + i % 40) for i in range(200)]
    sources = [None if i % 7 == 0 else "hot" if i % 3 else "rare" for i in range(len(texts))]
    pieces = packing.pack(documents(spark, texts, sources=sources), tokenizer_file, window=256, block_tokens=3000).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append(p)
    for i, text in enumerate(texts):
        parts = sorted(docs[i], key=lambda p: p["start"])
        ids = np.concatenate([np.frombuffer(p["ids"], "<u4") for p in parts]).tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert [p["start"] for p in parts] == np.cumsum([0] + [p["length"] for p in parts])[:-1].tolist()
        assert {p["doc_tokens"] for p in parts} == {len(ids)}
    sizes = Counter()
    for parts in sequences.values():
        parts.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in parts] == np.cumsum([0] + [p["length"] for p in parts])[:-1].tolist()
        size = sum(p["length"] for p in parts)
        assert size <= 256 and size & (size - 1) == 0
        sizes[size == 256] += 1
    assert sizes[True] > sizes[False]


def served(sources, runs):
    """The source of each token in turn."""
    return [sources[i] for i, _, length in runs for _ in range(length)]


def test_sources_keep_their_shares_across_blocks():
    lengths, sources = [10] * 900, ["a"] * 600 + ["b"] * 300
    order = served(sources, packing.round_robin(sources, lengths, [("a", 2 / 3, 0.0), ("b", 1 / 3, 0.0)], 60))
    for at in range(0, 9000, 900):
        assert abs(order[at:at + 900].count("b") - 300) <= 40
    owed = served(sources, packing.round_robin(sources, lengths, [("a", 2 / 3, -600.0), ("b", 1 / 3, 600.0)], 60))
    assert owed[:600].count("b") >= 550


def test_long_documents_do_not_fill_windows_alone():
    lengths, sources = [5000, 3000, 1000, 1000, 7], ["a", "b", "b", "b", "c"]
    runs = packing.round_robin(sources, lengths, [("a", 0.5, 0.0), ("b", 0.5, 0.0), ("c", 0.0, 0.0)], 100)
    order = served(sources, runs)
    assert all(abs(order[at:at + 100].count("a") - 50) <= 2 for at in range(0, 10_000, 100)) and order[10_000:] == ["c"] * 7
    for i, length in enumerate(lengths):
        assert [t for d, start, n in runs if d == i for t in range(start, start + n)] == list(range(length))


def test_blocks_mix_sources_of_a_table_stored_by_source(spark, tokenizer_file):
    sources = ["a"] * 400 + ["b"] * 400
    docs = documents(spark, [prose(i, 30) for i in range(800)], sources=sources).repartitionByRange(2, "source").sortWithinPartitions("source")
    blocks = defaultdict(Counter)
    for p in packing.pack(docs, tokenizer_file, window=256, block_tokens=10_000).collect():
        blocks[p["sequence_id"] >> 20][sources[p["doc_id"]]] += p["length"]
    full = [b for b in blocks.values() if b.total() >= 10_000]
    assert full and all(0.3 < b["a"] / b.total() < 0.7 for b in full)


def test_empty_table(spark, tokenizer_file):
    assert packing.pack(documents(spark, ["a"]).limit(0), tokenizer_file).count() == 0
