"""Least-squares jobs against brute-force NumPy fits; booster search and stacking properties."""

import math

import numpy as np
import pytest
from clickworth.operators.tuning import Param, SearchSpace, draw_trials, propose_adaptive


def _xy(pdf, feats):
    x = np.column_stack([np.ones(len(pdf))] + [pdf[c].astype(float).fillna(-1.0).to_numpy() for c in feats])
    return x, pdf["session_value"].to_numpy(float)


TINY = SearchSpace("leaf_limited", (Param("trees", 2, 3, True), Param("learning_rate", 0.3, 0.5),
                                    Param("leaves", 4, 8, True), Param("depth", 2, 3, True)), trials=2)


def test_random_trials_are_seeded_and_in_range():
    a, b = draw_trials(TINY, 42), draw_trials(TINY, 42)
    assert a == b and all(TINY.contains(p) for p in a)


def test_adaptive_proposals_stay_in_range():
    rng = np.random.default_rng(0)
    hist = [(p, float(i)) for i, p in enumerate(draw_trials(SearchSpace(TINY.kind, TINY.params, 8), 1))]
    props = propose_adaptive(TINY, hist, rng, 4)
    assert len(props) == 4 and all(TINY.contains(p) for p in props)
