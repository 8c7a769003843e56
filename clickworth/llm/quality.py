"""Quality filter: text statistics judged by a decision list learned from labelled documents.

The list is learned by sequential covering: one conjunction of thresholds after another is
grown until it covers only poor documents, cut back while that helps on rows held out from
growing, and the rows it covers are set aside.  The result is an ordered list of readable
conditions, applied as one Spark ``CASE WHEN``.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworth.llm.tables import documents

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_lines", "n_distinct_words", "n_capitals", "n_marks")
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
SPACES = b" \t\n\x0b\x0c\r"


def text_statistics(text: str) -> tuple[int, ...]:
    """Values of ``STATISTICS`` for one text; words are runs of anything but ASCII white space.

    ``n_repeat_words`` counts the words inside three-word windows that occur at least twice,
    ``n_dup_lines`` the lines with a word that equal an earlier line.
    """
    raw = text.encode()
    words = raw.split()
    n = len(words)
    repeated = 0
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        again = np.fromiter((times[w] > 1 for w in windows), bool, len(windows))
        covered = np.zeros(n, bool)
        for shift in range(3):
            covered[shift:n - 2 + shift] |= again
        repeated = int(covered.sum())
    lines = [line for line in raw.split(b"\n") if line.strip()]

    def count(which: bytes) -> int:
        return len(raw) - len(raw.translate(None, which))

    return (n, len(text) - count(SPACES), count(SYMBOLS), len(lines) - len(set(lines)), repeated,
            len(lines), len(set(words)), count(CAPITALS), count(MARKS))


def _statistics_column() -> object:
    returns = "struct<" + ",".join(f"{name}:bigint" for name in STATISTICS) + ">"

    @F.arrow_udf(returns)
    def measure(texts: pa.Array) -> pa.Array:
        rows = [text_statistics(t.as_py() or "") for t in texts]
        columns = zip(*rows, strict=True) if rows else [[] for _ in STATISTICS]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(STATISTICS))

    return measure.asNondeterministic()  # evaluated once, though several expressions read it


def features(s: Column) -> dict[str, Column]:
    """The measures that conditions may test, from a struct of ``STATISTICS``."""
    words, lines = F.greatest(s["n_words"], F.lit(1)), F.greatest(s["n_lines"], F.lit(1))
    chars = F.greatest(s["word_chars"], F.lit(1))
    return {
        "symbols_per_word": s["n_symbols"] / words,
        "repeated_share": s["n_repeat_words"] / words,
        "duplicate_line_share": s["n_dup_lines"] / lines,
        "distinct_share": s["n_distinct_words"] / words,
        "chars_per_word": s["word_chars"] / words,
        "capital_share": s["n_capitals"] / chars,
        "mark_share": s["n_marks"] / chars,
        "words_per_line": s["n_words"] / lines,
    }


class Condition(NamedTuple):
    feature: int
    above: bool
    threshold: float

    def holds(self, x: np.ndarray) -> np.ndarray:
        return (x[:, self.feature] > self.threshold) == self.above


def _covers(rule: list[Condition], x: np.ndarray) -> np.ndarray:
    covered = np.ones(len(x), bool)
    for c in rule:
        covered &= c.holds(x)
    return covered


def _grow(x: np.ndarray, poor: np.ndarray, max_conditions: int, cuts: int) -> list[Condition]:
    """Add the condition with the most information gained on poor rows until no good row is covered."""
    rule: list[Condition] = []
    covered = np.ones(len(x), bool)
    while len(rule) < max_conditions and poor[covered].any() and not poor[covered].all():
        p, n = poor[covered].sum(), covered.sum()
        best, chosen = 1e-9, None
        for f in range(x.shape[1]):
            values = x[covered, f]
            for t in np.unique(np.quantile(values[poor[covered]], np.linspace(0, 1, cuts))):
                for above, threshold in ((True, np.nextafter(t, -np.inf)), (False, t)):
                    hit = (values > threshold) == above
                    p1, n1 = poor[covered][hit].sum(), hit.sum()
                    gain = p1 * (np.log2(p1 / n1) - np.log2(p / n)) if p1 else 0.0
                    if gain > best:
                        best, chosen = gain, Condition(f, above, float(threshold))
        if chosen is None:
            break
        rule.append(chosen)
        covered &= chosen.holds(x)
    return rule


def learn_decision_list(x: np.ndarray, poor: np.ndarray, min_precision: float = 0.95, min_covered: int = 5,
                        max_rules: int = 12, max_conditions: int = 4, cuts: int = 24) -> list[list[Condition]]:
    """Ordered rules that pick out ``poor`` rows of ``x``.

    Every third row is held out from growing and decides how far a rule is cut back, and
    whether it is precise enough to be kept at all.
    """
    held = np.arange(len(x)) % 3 == 2
    left = np.ones(len(x), bool)
    rules: list[list[Condition]] = []
    while len(rules) < max_rules and poor[left & ~held].sum() >= min_covered:
        rule = _grow(x[left & ~held], poor[left & ~held], max_conditions, cuts)
        hx, hp = x[left & held], poor[left & held]

        def worth(r: list[Condition], hx: np.ndarray = hx, hp: np.ndarray = hp) -> float:
            c = _covers(r, hx)
            return (hp[c].sum() - (~hp[c]).sum()) / max(c.sum(), 1)

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        covered = _covers(rule, x) & left
        if not rule or covered.sum() < min_covered or poor[covered].mean() < min_precision:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def rule_expression(rules: list[list[Condition]], measures: dict[str, Column]) -> Column:
    """Number (from 1) of the first rule that a row meets, null if it meets none."""
    columns = list(measures.values())
    verdict = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        met = F.lit(True)
        for c in rule:
            met &= (columns[c.feature] > c.threshold) if c.above else (columns[c.feature] <= c.threshold)
        verdict = F.when(met, i).otherwise(verdict)
    return verdict


def fit_quality_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> list[list[Condition]]:
    """Learn the rules from at most ``max_labelled`` labelled documents, chosen by a hash of their id.

    Labels whose ``quality`` is null, and labels of unknown documents, teach nothing.  Of several texts
    with one doc_id, the first in binary order counts.
    """
    chosen = (labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled))
    # the sample has at most max_labelled rows of two numbers
    known = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "quality")
             .agg(F.min("text").alias("text")))
    measured = known.select("doc_id", "quality", _statistics_column()("text").alias("s"))
    rows = measured.select("doc_id", (F.col("quality") == 0).alias("poor"), *features(F.col("s")).values()).toPandas()
    rows = rows.sort_values(list(rows.columns)[:2] + list(rows.columns)[2:], kind="stable")
    if rows.empty:
        return []
    order = np.argsort(rows.iloc[:, 0].to_numpy() * 2654435761 % 2**32, kind="stable")
    return learn_decision_list(rows.iloc[order, 2:].to_numpy(np.float64), rows.iloc[order, 1].to_numpy(bool))


def judged(docs: DataFrame, rules: list[list[Condition]], into: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``into``: the statistics, ``base_failed``, ``rule`` and ``kept``.

    A null text has no words and fails the base check: fewer than 50 words, or more than
    half of the words in repeated windows.
    """
    kept = [c for c in docs.columns if c != into]
    measured = docs.select(*kept, _statistics_column()("text").alias(into))
    s = F.col(into)
    failed = (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])
    rule = rule_expression(rules, features(s))
    return measured.select(*kept, F.struct(*[s[name].alias(name) for name in STATISTICS], failed.alias("base_failed"),
                                           rule.alias("rule"), (~failed & rule.isNull()).alias("kept")).alias(into))


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by the rules learned from the quality labels."""
    docs = documents(spark, folder)
    rules = fit_quality_rules(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    result = judged(docs.select("doc_id", "text"), rules)
    return result.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")])
