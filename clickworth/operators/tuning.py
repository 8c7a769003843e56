"""Hyperparameter search by k-fold cross-validated MSE, resumable from the shared folder.

Every finished trial is written as its own small table under the search folder, so a
restarted search skips finished trials and an interrupted one loses at most the
trials in flight.  Several trials and all their folds grow in the same passes over the rows.

Two samplers:

* ``random``    every trial drawn independently and uniformly from the ranges (inclusive,
  linear scale) by a generator seeded once, so the trial list is fixed by the seed.
* ``adaptive``  after a few random trials, each new batch is proposed from the scores of
  the finished ones, a tree-structured Parzen estimator: the finished trials are split
  into the best quarter and the rest, candidates are drawn around the good ones and the
  candidate with the highest good-to-rest density ratio is run.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworth.operators.boosters import Settings, fit_boosters, predictions
from clickworth.runtime import finished_attempt, list_children, stored


@dataclass(frozen=True)
class Param:
    name: str
    low: float
    high: float
    integer: bool = False

    def draw(self, rng: np.random.Generator) -> float | int:
        if self.integer:
            return int(rng.integers(int(self.low), int(self.high) + 1))
        return float(rng.uniform(self.low, self.high))


@dataclass(frozen=True)
class SearchSpace:
    kind: str
    params: tuple[Param, ...]
    trials: int
    folds: int = 5

    @property
    def names(self) -> list[str]:
        return [p.name for p in self.params]

    def midpoint(self) -> dict:
        return {p.name: (int(round((p.low + p.high) / 2)) if p.integer else (p.low + p.high) / 2) for p in self.params}

    def contains(self, point: dict) -> bool:
        return all(p.low <= point[p.name] <= p.high for p in self.params)


def _space(kind: str, trials: int, **ranges) -> SearchSpace:
    params = tuple(Param(name, lo, hi, isinstance(lo, int) and isinstance(hi, int)) for name, (lo, hi) in ranges.items())
    return SearchSpace(kind, params, trials)


# The full search spaces: documented version (three models) and first version (two models).
FULL_V2 = {
    "leaf_limited": _space("leaf_limited", 100, trees=(300, 1000), learning_rate=(0.01, 0.05), leaves=(30, 80),
                           depth=(8, 15)),
    "subsampled": _space("subsampled", 100, trees=(300, 1000), learning_rate=(0.01, 0.05), depth=(8, 15),
                         row_fraction=(0.7, 1.0), column_fraction=(0.7, 1.0)),
    "regularized": _space("regularized", 75, trees=(300, 1000), learning_rate=(0.01, 0.05), depth=(6, 10),
                          leaf_penalty=(0.01, 1.0)),
}
FULL_V1 = {
    "leaf_limited": _space("leaf_limited", 30, trees=(200, 800), learning_rate=(0.01, 0.05), leaves=(25, 60),
                           depth=(6, 12)),
    "subsampled": _space("subsampled", 20, trees=(200, 800), learning_rate=(0.01, 0.05), depth=(6, 12),
                         row_fraction=(0.6, 0.9), column_fraction=(0.6, 0.9)),
}


def draw_trials(space: SearchSpace, seed: int = 42) -> list[dict]:
    """The random sampler's trial list: fixed by the seed, drawn in trial order."""
    rng = np.random.default_rng(seed)
    return [{p.name: p.draw(rng) for p in space.params} for _ in range(space.trials)]


def _to_unit(space: SearchSpace, point: dict) -> np.ndarray:
    return np.array([(point[p.name] - p.low) / ((p.high - p.low) or 1.0) for p in space.params])


def _from_unit(space: SearchSpace, u: np.ndarray) -> dict:
    out = {}
    for p, v in zip(space.params, np.clip(u, 0.0, 1.0)):
        x = p.low + v * (p.high - p.low)
        out[p.name] = int(round(x)) if p.integer else float(x)
    return out


def propose_adaptive(space: SearchSpace, history: list[tuple[dict, float]], rng: np.random.Generator,
                     n: int = 1, startup: int = 5, candidates: int = 32, gamma: float = 0.25) -> list[dict]:
    """Propose ``n`` points from finished (point, score) pairs, lower scores being better."""
    if len(history) < startup:
        return [{p.name: p.draw(rng) for p in space.params} for _ in range(n)]
    ordered = sorted(history, key=lambda h: h[1])
    n_good = max(1, int(np.ceil(gamma * len(ordered))))
    good = np.array([_to_unit(space, h[0]) for h in ordered[:n_good]])
    rest = np.array([_to_unit(space, h[0]) for h in ordered[n_good:]]) if len(ordered) > n_good else good
    bw = max(0.05, 1.0 / (len(history) ** (1 / (len(space.params) + 4))) * 0.5)

    def density(x: np.ndarray, centers: np.ndarray) -> float:
        d = ((x[None, :] - centers) / bw) ** 2
        return float(np.mean(np.exp(-0.5 * d.sum(axis=1)))) + 1e-12

    out = []
    for _ in range(n):
        picks = good[rng.integers(0, len(good), candidates)]
        cands = np.clip(picks + rng.normal(0.0, bw, picks.shape), 0.0, 1.0)
        scores = [density(c, good) / density(c, rest) for c in cands]
        out.append(_from_unit(space, cands[int(np.argmax(scores))]))
    return out


def cross_val_mse(train: DataFrame, features: Sequence[str], points: Sequence[dict], fold_col: str, folds: int,
                  seed: int = 42, label: str = "session_value", null_as: float = -1.0) -> list[tuple[float, list[float]]]:
    """For each point: the unweighted mean over folds of the MSE on fold f of a fit on the others, and the MSE per fold.

    All points and folds grow in the same passes over the rows.
    """
    fits = [(Settings(**p), f) for f in range(folds) for p in points]
    models = fit_boosters(train, features, fits, label, fold=fold_col, null_as=null_as, seed=seed)
    errors = []
    for f in range(folds):
        held_out = predictions(models[f * len(points):(f + 1) * len(points)], null_as)
        rows = train.where((F.col(fold_col) == f) & F.col(label).isNotNull()).select(label, held_out.alias("p"))
        errors.append(rows.agg(*[F.avg(F.pow(F.get("p", F.lit(i)) - F.col(label), 2)) for i in range(len(points))]).first())
    return [(float(np.mean(per_fold)), list(per_fold)) for per_fold in zip(*errors, strict=True)]


@dataclass
class SearchResult:
    trials: DataFrame
    best: dict
    best_cv_mse: float
    extra: dict = field(default_factory=dict)


def _read_trials(spark: SparkSession, folder: str) -> list[dict]:
    kept = [finished_attempt(spark, f"{folder}/trials/{c}") for c in list_children(spark, f"{folder}/trials")]
    done = [path for path in kept if path]
    if not done:
        return []
    rows = spark.read.parquet(*done).collect()
    return [{"trial": r["number"], "params": json.loads(r["params"]), "cv_mse": r["cv_mse"]} for r in rows]


def _write_trial(spark: SparkSession, folder: str, trial: int, params: dict, cv: float, per_fold: list[float]) -> None:
    row = [(trial, json.dumps(params, sort_keys=True), cv, per_fold)]
    df = spark.createDataFrame(row, "number int, params string, cv_mse double, fold_mse array<double>")
    stored(spark, f"{folder}/trials/{trial:05d}", lambda: df.coalesce(1))


def run_search(spark: SparkSession, train: DataFrame, features: Sequence[str], space: SearchSpace, folder: str,
               fold_col: str = "cfold", seed: int = 42, sampler: str = "random", together: int = 10,
               evaluate: Callable[[list[dict]], list[tuple[float, list[float]]]] | None = None) -> SearchResult:
    """Run (or resume) the search and return every trial with the best one flagged.

    ``together`` trials advance in the same passes; the adaptive sampler proposes as many at once.
    """
    evaluate = evaluate or (lambda points: cross_val_mse(train, features, points, fold_col, space.folds, seed))
    finished = {t["trial"]: t for t in _read_trials(spark, folder)}

    def run(trials: list[tuple[int, dict]]) -> None:
        for (i, params), (cv, per_fold) in zip(trials, evaluate([p for _, p in trials]), strict=True):
            _write_trial(spark, folder, i, params, cv, per_fold)
            finished[i] = {"trial": i, "params": params, "cv_mse": cv}

    if sampler == "random":
        todo = [(i, p) for i, p in enumerate(draw_trials(space, seed)) if i not in finished]
        for start in range(0, len(todo), together):
            run(todo[start:start + together])
    elif sampler == "adaptive":
        rng = np.random.default_rng(seed + len(finished))
        while len(finished) < space.trials:
            history = [(t["params"], t["cv_mse"]) for t in finished.values()]
            start = max(finished, default=-1) + 1
            batch = min(together, space.trials - len(finished))
            points = propose_adaptive(space, history, rng, batch, startup=max(2, space.trials // 4))
            run([(start + k, p) for k, p in enumerate(points)])
    else:
        raise ValueError(f"unknown sampler {sampler!r}")

    ordered = sorted(finished.values(), key=lambda t: t["trial"])
    best = min(ordered, key=lambda t: (t["cv_mse"], t["trial"]))
    cols = space.names
    schema = ", ".join(["trial int"] + [f"{p.name} {'int' if p.integer else 'double'}" for p in space.params]
                       + ["cv_mse double", "is_best boolean"])
    rows = [tuple([t["trial"]] + [t["params"][c] for c in cols] + [t["cv_mse"], t["trial"] == best["trial"]])
            for t in ordered]
    return SearchResult(spark.createDataFrame(rows, schema), best["params"], best["cv_mse"])
