"""Near duplicates against a brute-force search over all pairs of small tables."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from changeflow.llm.components import connected_components
from changeflow.llm.simhash import close_pairs, drop_near_duplicates, near_duplicates, text_fingerprint


def slow_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(values: dict[int, int], distance: int = 2) -> dict[int, int]:
    label = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= distance and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    words = ["Ab", "cd", "ÉF", "gh", "ij", "kl", "x y"]
    texts = ["", None, " \n", "one", "One two", "ab\tcd"]
    for _ in range(30):
        base = [rng.choice(words) for _ in range(rng.choice([3, 60, 400]))]
        for _ in range(4):
            texts.append(" ".join(base))
            base[rng.randrange(len(base))] = rng.choice(words)
    rows = [(i * 3, t, "clash") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in near_duplicates(df).collect()}
    expected = {i: slow_fingerprint(t) for i, t, _ in rows}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == expected
    groups = components(expected)
    assert {i: r.component_id for i, r in got.items()} == groups
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_close_pairs_finds_every_pair():
    rng = np.random.default_rng(1)
    values = np.unique(rng.integers(0, 1 << 9, 150).astype(np.uint64) << np.uint64(20))
    block = np.arange(len(values)) % 3
    left, right = close_pairs(block, values, 2)
    expected = {(a, b) for a in range(len(values)) for b in range(a)
                if block[a] == block[b] and int(values[a] ^ values[b]).bit_count() <= 2}
    assert {(max(p), min(p)) for p in zip(left.tolist(), right.tolist())} == expected


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_empty_table_null_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (None, "quite another text")]
    got = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in got) == [(-1, -1), (-1, 4), (4, 4), (4, 4)]


def test_very_long_text():
    assert text_fingerprint(b"the same words " * 100_000) == text_fingerprint(b"the same words " * 200_000)
