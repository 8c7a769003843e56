"""SimHash components against a comparison of all pairs, on small texts made up for the test."""

import random

import numpy as np
import xxhash

from clickworth.llm.simhash import codewords, fingerprint, linked, meeting_keys, simhash_components


def brute_components(rows):
    prints = [fingerprint(t or "") for _, t in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for i in range(len(rows)):
            for j in range(len(rows)):
                if (prints[i] ^ prints[j]).bit_count() <= 2:
                    root[i] = root[j] = min(root[i], root[j])
    ids = [min(rows[j][0] for j in range(len(rows)) if root[j] == r) for r in root]
    return sorted((d, format(p, "016x"), c) for (d, _), p, c in zip(rows, prints, ids, strict=True))


def test_fingerprint_is_the_bit_majority():
    text = "The  cat\tsat on\nthe Mat the cat sat on"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) == expected
    assert fingerprint(" \n") == 0
    assert fingerprint("One two") == xxhash.xxh64_intdigest("one two", 42)


def test_golay_names_are_shared_by_neighbours():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 500)
    names = codewords(words)
    assert set((names >= 0).sum(axis=1)) == {1, 6}
    for bit in range(23):
        for mine, other in zip(names, codewords(words ^ 1 << bit), strict=True):
            assert set(mine[mine >= 0]) & set(other[other >= 0])


def test_prints_within_two_bits_share_a_key():
    rng = random.Random(2)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 2)))
        keys, rows = meeting_keys(np.array([a, b], np.uint64))
        assert set(keys[rows == 0]) & set(keys[rows == 1])


def test_large_groups_connect_like_small_ones():
    rng = random.Random(3)
    prints = [rng.getrandbits(64)]
    while len(prints) < 200:  # a chain of prints two bits apart, far longer than the pairwise limit
        prints.append(prints[-1] ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    prints = np.unique(np.array([*prints, 1, 2**63], np.uint64))
    a, b = linked(np.zeros(len(prints), np.int64), prints)
    assert len(set(b.tolist())) <= 3 and len(a) >= len(prints) - 3


def test_components_match_all_pairs(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(50)]
    rows = [(0, None), (1, ""), (2, "  "), (3, "one"), (4, "ONE")]
    for i in range(5, 60):
        if i % 3 and i > 6:
            words = rows[rng.randrange(5, i)][1].split()
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        else:
            words = rng.choices(vocabulary, k=300)
        rows.append((i, " ".join(words)))
    rows.append(rows[-1])
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, component long, print string")
    got = sorted(tuple(r) for r in simhash_components(docs).collect())
    assert got == brute_components(rows)
    assert simhash_components(docs.limit(0)).count() == 0
