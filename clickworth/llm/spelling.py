"""Groups the spelling variants of a corpus's words: rare forms one letter away from a frequent one.

Comparing all words with each other is out of the question, so words meet through bigrams:

* Bigrams are ranked by how many words have them, the rarest first.  A word is indexed under
  its three rarest bigrams, its gram prefix.
* Of these, two that do not overlap are its pivots, chosen to be as rare as possible.  One edit
  can destroy only one of them, so of two words one edit apart, one has a pivot in the other's
  prefix.
* The edit moves a bigram by one place at most, and leaves one half of the word untouched.  Both are
  part of the key, so only words that agree there are compared.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickworth.runtime import reliable_checkpoint

WORD = re.compile("[a-zÀ-ÿ]+")  # after lower-casing A to Z
PREFIX = 3
PIVOTS = 2
COUNTED_WORDS = 1 << 19
KEYED = "key bigint, word string, n bigint"


def _counts(found: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                      names=["word", "n"])


def word_counts(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """(word, n) of all words of ``text`` with that many letters and occurrences; counted before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in pc.ascii_lower(batch.column("text")):
                found.update(WORD.findall(text.as_py() or ""))
                if len(found) > COUNTED_WORDS:
                    yield _counts(found)
                    found.clear()
        yield _counts(found)

    return (docs.select("text").mapInArrow(count, "word string, n bigint").where(F.length("word") >= min_length)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def bigram_ranks(words: DataFrame) -> dict[str, int]:
    """Every bigram with its place from rare to frequent.  There are at most 90 letters, so 8,100 bigrams."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for word in batch.column("word").to_pylist():
                found.update(map("".join, zip(word, word[1:])))
        yield _counts(found)

    rows = words.select("word").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"]: i for i, r in enumerate(rows.orderBy("n", "word").collect())}


def gram_prefix(ranks: list[int]) -> list[int]:
    """Places of a word's ``PREFIX`` rarest bigrams, and of further ones equal to the last of them."""
    last = sorted(ranks)[PREFIX - 1]
    return [i for i, r in enumerate(ranks) if r <= last]


def choose_pivots(places: list[int], ranks: list[int]) -> tuple[int, ...]:
    """Those ``PIVOTS`` of the places that do not overlap and have the smallest sum of ranks.

    ``best[i][k]`` is the cheapest choice of k among the first i places.
    """
    best = [[(0, ())] + [(float("inf"), ())] * PIVOTS]
    for i, p in enumerate(places):
        apart = best[bisect_right(places, p - 2)]
        best.append([best[i][0]] + [min(best[i][k], (apart[k - 1][0] + ranks[p], (*apart[k - 1][1], p)))
                                    for k in range(1, PIVOTS + 1)])
    return best[-1][PIVOTS][1]


def _key(gram: str, place: int, length: int, half: str, head: bool) -> int:
    return xxhash.xxh64_intdigest(f"{gram}{place},{length},{head:d}{half}") - (1 << 63)


def index_keys(word: str, ranks: list[int]) -> list[int]:
    """Keys under which a word is found: each bigram of its prefix, with either half of the word."""
    length = len(word)
    return [_key(word[p:p + 2], p, length, half, head) for p in gram_prefix(ranks)
            for half, head in ((word[:length // 2], True), (word[length // 2:], False))]


def search_keys(word: str, ranks: list[int]) -> list[int]:
    """Keys of all words one edit away that kept one of this word's pivots."""
    keys = set()
    for p in choose_pivots(gram_prefix(ranks), ranks):
        gram = word[p:p + 2]
        for shift in (-1, 0, 1):  # how much longer the other word is
            length = len(word) + shift
            half = length // 2
            for place in {p, p + shift}:
                if place == p or place >= half:  # the first half may be untouched
                    keys.add(_key(gram, place, length, word[:half], True))
                if place == p + shift or place + 2 <= half:
                    keys.add(_key(gram, place, length, word[half - shift:], False))
    return list(keys)


def near_words(words: DataFrame) -> DataFrame:
    """(word, other, n of other) for all pairs of ``words`` (word, n) that are exactly one edit apart."""
    order = bigram_ranks(words)

    def keyed(keys_of):
        def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = [keys_of(w, [order[w[i:i + 2]] for i in range(len(w) - 1)]) for w in batch.column("word").to_pylist()]
                rows = pa.array([i for i, k in enumerate(keys) for _ in k], pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array([x for k in keys for x in k], pa.int64()),
                                                  batch.column("word").take(rows), batch.column("n").take(rows)],
                                                 names=["key", "word", "n"])
        return words.select("word", "n").mapInArrow(emit, KEYED)

    asked, indexed = keyed(search_keys), keyed(index_keys).toDF("key", "other", "other_n")
    pairs = (asked.join(indexed, "key").where((F.col("word") != F.col("other")) & (F.levenshtein("word", "other", 1) == 1))
             .select("word", "n", "other", "other_n"))
    return (pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"),
                                           F.col("word").alias("other"), F.col("n").alias("other_n")))
            .select("word", "other", "other_n").distinct())


def roots(links: DataFrame) -> DataFrame:
    """(word, root) for links (word, form): the end of each word's chain of forms.

    Every pass doubles the distance covered, and a form is several times as frequent as its variant, so few passes do.
    """
    reached = links.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = reliable_checkpoint(reached.join(further, "root", "left"))
        reached = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.where("further is not null").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """word, form, root, n, n_near and form_n for every frequent word of the column ``text``.

    Words are runs of Latin letters, A to Z in lower case, with at least ``min_length`` letters and
    ``min_count`` occurrences (``n``).  ``n_near`` counts the words one inserted, deleted or replaced letter
    away; the most frequent of them (of equal ones, the first in code-point order) is the word's form
    if it is at least ``ratio`` times as frequent.  ``root`` follows the forms to the last.  Null and empty texts
    have no words; a repeated row counts again; other columns are ignored.
    """
    words = reliable_checkpoint(word_counts(docs, max(min_length, PREFIX + 1), min_count))
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("top"))
    good = -F.col("top.n") >= ratio * F.col("n")
    formed = reliable_checkpoint(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(good, F.col("top.word")).alias("form"),
        F.when(good, -F.col("top.n")).alias("form_n")))
    ends = roots(formed.where("form is not null").select("word", "form"))
    return formed.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near",
                                                    "form_n")
