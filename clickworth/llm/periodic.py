"""Stretches of text that repeat themselves, such as a phrase generated over and over.

A run of period q is a stretch of words in which every word equals the one q places on.  Two
places q apart in it begin with the same long stretch, so runs show where places with long common
beginnings lie close together:

1. Sort all places of a text by what follows them; neighbours share the longest beginnings.
2. Unite neighbours from the longest common beginning to the shortest, as Kruskal's algorithm
   takes edges.  Each class keeps its places in order.
3. Two places that become adjacent in a class, no further apart than a fraction of their common
   beginning, belong to a run with that distance as its smallest period.
"""

from __future__ import annotations

from bisect import bisect, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickworth.llm.tables import chunks

MIN_LENGTH = 6
MIN_REPEATS = 4
CHUNK_BYTES = 1 << 21
RUNS = "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def _repeating(words: np.ndarray, length: int) -> np.ndarray:
    """Places whose next ``length`` words probably occur elsewhere too (equal hashes); none is missed."""
    if len(words) < length:
        return np.zeros(0, np.int64)
    hashed = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        hashed = hashed * np.uint64(0x9E3779B97F4A7C15) + words[i:len(words) - length + 1 + i].astype(np.uint64)
        hashed ^= hashed >> np.uint64(31)
    ordered = np.sort(hashed)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(0, np.int64)
    return np.flatnonzero(twice[np.minimum(np.searchsorted(twice, hashed), len(twice) - 1)] == hashed)


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places sorted by the words from there on, and how many words each shares with the one before it.

    Built by doubling: the order by 2k words follows from the order by k words.
    """
    n = len(words)
    ranks = [np.unique(words, return_inverse=True)[1]]
    while ranks[-1].max(initial=0) < n - 1:
        step = 1 << len(ranks) - 1
        after = np.zeros(n, np.int64)  # the end of the words comes before every word
        after[:max(n - step, 0)] = ranks[-1][step:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + after, return_inverse=True)[1])
    order = np.argsort(ranks[-1])
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(max(n - 1, 0), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.maximum(a, b) < n
        same = inside & (ranks[level][np.minimum(a, n - 1)] == ranks[level][np.minimum(b, n - 1)])
        for x in (a, b, common):
            x += same << level
    return order, np.concatenate([[0], common])


def find_runs(words: np.ndarray, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every maximal run in a sequence of numbers, by start and period.

    A run has at least ``min_length`` words and ``min_repeats`` (3 or more) periods.
    """
    def least(period: int) -> int:  # common beginning of two places one period apart in the shortest run
        return max(min_length - period, (min_repeats - 1) * period)

    order, common = suffix_order(words)
    shortest = min(least(q) for q in range(1, min_length + 1))
    root = list(range(len(order)))
    places = [[p] for p in order.tolist()]
    starts: dict[tuple[int, int], int] = {}

    def find(k: int) -> int:
        while root[k] != k:
            root[k] = k = root[root[k]]
        return k

    def seed(left: int, right: int, shared: int) -> None:
        if shared >= least(right - left):
            run = right + shared, right - left
            starts[run] = min(left, starts.get(run, left))

    edges = np.flatnonzero(common >= shortest)
    for k in edges[np.argsort(-common[edges], kind="stable")].tolist():
        a, b = find(k - 1), find(k)
        if len(places[a]) < len(places[b]):
            a, b = b, a
        large, small, shared = places[a], places[b], int(common[k])
        for i, p in enumerate(small):
            at = bisect(large, p)
            if at and (i == 0 or small[i - 1] < large[at - 1]):
                seed(large[at - 1], p, shared)
            if at < len(large) and (i + 1 == len(small) or small[i + 1] > large[at]):
                seed(p, large[at], shared)
        for p in small:
            insort(large, p)
        root[b], places[b] = a, []
    return sorted((start, end - start, period) for (end, period), start in starts.items())


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words without those that repeat an earlier period of a run, joined by one space."""
    kept = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        kept[start + period:start + length] = bytes(length - period)
    return b" ".join([w for w, k in zip(words, kept, strict=True) if k]).decode()


def runs_of_texts(texts: list[bytes]) -> list[tuple[list[bytes], list[tuple[int, int, int]]]]:
    """Words and runs of each text.  Only texts in which some words come back together are sorted."""
    split = [t.split() for t in texts]
    number = {w: i for i, w in enumerate({w for words in split for w in words})}
    flat = np.fromiter((number[w] for words in split for w in words), np.int64)
    ends = np.cumsum([len(words) for words in split])
    text = np.repeat(np.arange(len(split)), [len(words) for words in split])
    shortest = min(max(MIN_LENGTH - q, (MIN_REPEATS - 1) * q) for q in range(1, MIN_LENGTH + 1))
    suspects = set(text[_repeating(flat + text * len(number), shortest)].tolist())
    return [(words, find_runs(flat[ends[i] - len(words):ends[i]]) if i in suspects else [])
            for i, words in enumerate(split)]


def _periodic(texts: pa.Array) -> pa.Array:
    counts, runs, collapsed = [], [], []
    raw = [(t.as_py() or "").encode() for t in texts]
    for lo, hi in chunks([len(t) for t in raw], CHUNK_BYTES):
        for words, found in runs_of_texts(raw[lo:hi]):
            counts.append(len(words))
            runs.append([{"start": s, "length": n, "period": q} for s, n, q in found])
            collapsed.append(_collapsed(words, found))
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(runs, pa.list_(run)),
                                       pa.array(collapsed, pa.string())], names=["n_words", "runs", "collapsed"])


def with_runs(docs: DataFrame, name: str = "periodic") -> DataFrame:
    """``docs`` with a column ``name``: n_words, runs (start, length, period) and collapsed text.

    Words are what lies between ASCII white space, compared exactly.  The collapsed text keeps the first
    period of every run.  A null or empty text has no words, no runs and an empty collapsed
    text; rows are neither dropped nor merged.  ``name`` replaces a column of that name.
    """
    periodic = F.arrow_udf(_periodic, RUNS).asNondeterministic()  # evaluated once, though several expressions read it
    return docs.select(*[c for c in docs.columns if c != name], periodic("text").alias(name))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the collapsed text."""
    runs = F.col("periodic.runs")

    def order(run: Column) -> Column:
        return F.struct((-run["length"]).alias("shortness"), run["start"].alias("start"), run["period"].alias("period"))

    longest = F.array_min(F.transform(runs, order))
    start, length, period = longest["start"], -longest["shortness"], longest["period"]
    lines = F.array_join(F.transform(runs, lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"],
                                                              F.lit("\n"))), "")
    return with_runs(docs.select("doc_id", "text")).select(
        "doc_id", F.size(runs).cast("bigint").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("periodic.collapsed", 256).alias("collapsed_sha256"))
