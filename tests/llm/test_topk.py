"""Top-k search against all scores, on small vectors made up for the test."""

import math

import numpy as np

from clickworth.llm import topk
from clickworth.llm.topk import top_k


def brute(rows, every, k):
    vectors = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            vectors[i] = max(vectors.get(i, []), [math.floor(256 * x) for x in v])
    out = []
    for q, a in vectors.items():
        if q % every == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b, strict=False)), i) for i, b in vectors.items() if i != q)
            out += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_matches_all_scores(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=8).round(1).tolist()) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 320)] + [(7, rows[8][1]), rows[3]]
    rows += [(400, None), (450, [1.0, None]), (500, [math.nan] * 8), (550, [math.inf] * 8), (None, [1.0] * 8), (600, [2.0])]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<double>, score int, block int")
    got = top_k(table, every=50, k=5, query_block=3, block=40)
    assert sorted(tuple(r) for r in got.collect()) == brute(rows, 50, 5)


def test_few_rows(spark):
    rows = [(0, [-1.0, 0.5]), (1, [1.0, 1.0]), (2, [-3.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(tuple(r) for r in top_k(table).collect()) == brute(rows, 50, 5)
    assert top_k(table.limit(0)).count() == 0
    assert top_k(table.limit(1)).count() == 0


def test_the_cutoff_spares_most_of_the_work(monkeypatch):
    rng = np.random.default_rng(6)
    vectors = np.floor(rng.normal(size=(4000, 64)) * 256).astype(np.int64)
    queries, vectors = topk.comparable(vectors[:50], vectors)
    q, _, listed = topk.local_list(queries, vectors, 48)
    cutoffs = np.sort(listed.reshape(50, -1), axis=1)[:, -6]
    resolved, rest = [], topk.rest_of_scores
    monkeypatch.setattr(topk, "rest_of_scores", lambda query, v: resolved.append(len(v)) or rest(query, v))
    q, v, score = topk.sufficient(queries, vectors, cutoffs)
    whole = queries @ vectors.T
    assert {*zip(q.tolist(), v.tolist())} == {*map(tuple, np.argwhere(whole >= cutoffs[:, None]).tolist())}
    assert np.array_equal(score, whole[q, v]) and sum(resolved) < 0.4 * whole.size


def test_copies_of_the_queries_are_not_broadcast(spark):
    rows = [(i, [float(i % 7), 1.0]) for i in range(200)]
    found = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=2, block=10)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [block" in plan and "BroadcastHashJoin [block" not in plan


def test_a_block_passes_on_no_more_than_the_wanted_entries():
    q, ids, scores = (np.array(x) for x in ([1, 0, 1, 1, 0], [5, 9, 4, 3, 2], [7, 1, 7, 8, 1]))
    assert topk.best_of_each(q, ids, scores, 2).tolist() == [4, 1, 3, 2]
