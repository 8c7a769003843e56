"""Runs of repeated phrases against a check of every period, on sequences made up for the test."""

import hashlib
import random

import numpy as np

from clickworth.llm.periodic import find_runs, run_digests, with_runs


def every_run(words):
    """Try each period: maximal stretches in which every word equals the one a period on."""
    runs = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                runs.setdefault((i, j + q - i), q)  # the smallest period comes first
            i = j + 1
    return sorted((s, n, q) for (s, n), q in runs.items())


def _text(rng):
    """Random words of a small vocabulary with phrases repeated a few times, some of them with one word changed."""
    words = []
    for _ in range(rng.randint(0, 6)):
        words += [rng.choice("abc") for _ in range(rng.randint(0, 8))]
        phrase = [rng.choice("abc") for _ in range(rng.randint(1, 7))]
        words += (phrase * 9)[:rng.randint(1, 8 * len(phrase))]
        if words and rng.random() < 0.3:
            words[rng.randrange(len(words))] = "d"
    return words


def test_runs_match_a_check_of_every_period():
    rng = random.Random(5)
    for _ in range(1500):
        words = _text(rng)
        numbers = np.array([ord(w) for w in words], np.int64)
        assert find_runs(numbers) == every_run(words), words


def test_runs_of_documents(spark):
    rng = random.Random(6)
    texts = [" ".join(_text(rng)) for _ in range(60)] + [None, "", " \t ", "x " * 3000, "é  É " * 9, "a b " * 4, "a b " * 4]
    rows = [(i // 2, t, 1, "y") for i, t in enumerate(texts)] + [(None, "z " * 7, 1, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, periodic int, runs string")
    got = with_runs(docs, "found").collect()
    assert len(got) == len(rows) and got[0].periodic == 1 and got[0].runs == "y"
    digests = {}
    for r in run_digests(docs).collect():
        digests.setdefault(r.doc_id, []).append(r)
    for r in got:
        words = (r.text or "").encode().split()
        runs = every_run(words)
        assert [tuple(x) for x in r.found.runs] == runs and r.found.n_words == len(words)
        repeats = {i for s, n, q in runs for i in range(s + q, s + n)}
        collapsed = b" ".join(w for i, w in enumerate(words) if i not in repeats)
        assert r.found.collapsed == collapsed.decode()
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        best = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=(None,) * 3)
        expected = (len(runs), *best, 1000 * best[1] // best[2] if runs else None, hashlib.sha256(lines.encode()).hexdigest(),
                    hashlib.sha256(collapsed).hexdigest())
        assert expected in [tuple(d)[1:] for d in digests[r.doc_id]]


def test_no_documents(spark):
    assert run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
