"""Near-duplicate groups equal those of comparing all fingerprints."""

import numpy as np
import xxhash

from tests.llm.rows import documents, prose
from viewscope.llm import simhash as s


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(
        {i: " " for i in (9, 10, 11, 12, 13)}).split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(codes, radius):
    """Least position reachable from each, by comparing all codes."""
    near = np.bitwise_count(codes[:, None] ^ codes[None]) <= radius
    label = np.arange(len(codes))
    while True:
        new = np.where(near, label[None], len(codes)).min(axis=1)
        if (new == label).all():
            return label
        label = new


def test_documents(spark):
    base = prose(1, 300)
    texts = [None, "", " \n", base, base.upper(), base + " tail", base.replace(" a", " b", 1), prose(2, 300), "one", "One two",
             "Été  x y", prose(2, 299), prose(3, 50)]
    found = {r["doc_id"]: r for r in s.near_duplicates(documents(spark, texts)).collect()}
    codes = np.array([plain_fingerprint(t) for t in texts], np.uint64)
    assert [found[i]["fingerprint"] for i in range(len(texts))] == [f"{int(c):016x}" for c in codes]
    assert [found[i]["component_id"] for i in range(len(texts))] == groups(codes, 3).tolist()


def test_chains_of_close_codes(spark):
    draw = np.random.default_rng(0)
    codes = [int(x) for x in draw.integers(0, 2**63, 40)]
    for code in codes[:8]:
        for _ in range(30):
            for bit in draw.choice(64, draw.integers(1, 5), replace=False):
                code ^= 1 << int(bit)
            codes.append(code)
    codes = np.unique(np.array(codes, np.uint64))
    frame = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "code long")
    roots = {r["node"]: r["root"] for r in s.connected_components(s.find_links(frame, 3)).collect()}
    signed = codes.view(np.int64)
    label = groups(codes, 3)
    for root in set(label):
        members = signed[label == root].tolist()
        assert {roots.get(c, c) for c in members} == {min(members)}


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = documents(spark, ["a b c d", "a b c d", "a b c d", None], ids=[5, 5, None, 9])
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in s.near_duplicates(docs).collect()) == [(0, 5), (5, 5), (5, 5), (9, 9)]
    assert s.near_duplicates(docs.limit(0)).count() == 0
