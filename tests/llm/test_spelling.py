"""Spelling variants against a comparison of all words, on texts made up for the test."""

import random
import re
from collections import Counter

from clickworth.llm.spelling import spelling_variants


def _near(a, b):
    """Exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def _expected(texts):
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    counts = Counter(w for t in lower for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [o for o in words if _near(w, o)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None
    rows = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return rows


def _texts(seed):
    """Words over few letters, so that many are near each other and bigrams repeat; frequencies of many sizes."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abÀé") for _ in range(rng.randint(5, 9))) for _ in range(60)]
    for w in words[:40]:
        i = rng.randrange(len(w))
        words.append(rng.choice([w[:i] + w[i + 1:], w[:i] + "b" + w[i:], w[:i] + "ß" + w[i + 1:]]))
    bag = [w for w in words for _ in range(rng.choice([1, 4, 5, 6, 30, 160, 900]))]
    rng.shuffle(bag)
    return [rng.choice([" ", "-", "1"]).join(bag[i:i + 500]) for i in range(0, len(bag), 500)]


def test_variants_match_a_comparison_of_all_words(spark):
    for seed in range(4):
        texts = [*_texts(seed), None, "", "AAAAAAB aaaaaab", "long" * 4000]
        docs = spark.createDataFrame([(t, 1, "y") for t in texts], "text string, word int, n string")
        assert {tuple(r) for r in spelling_variants(docs).collect()} == _expected(texts)


def test_chains_of_forms_end_at_one_root(spark):
    chain = ["aaaaaa", "aaaaab", "aaaabb", "aaabbb", "aabbbb"]
    docs = spark.createDataFrame([(" ".join([w] * 5 * 6**i),) for i, w in enumerate(chain)], "text string")
    rows = {r.word: r for r in spelling_variants(docs).collect()}
    assert {r.root for r in rows.values()} == {chain[-1]} and rows[chain[0]].form == chain[1]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("short",)], "text string")).count() == 0
