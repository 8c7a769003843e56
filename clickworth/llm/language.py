"""Language identification by n-gram filters whose slots hold a bit per language.

Training counts letter trigrams per language over all labelled documents and keeps the
characteristic ones.  They fill Bloom filters of equal size that lie side by side, so one
lookup returns the set of all languages that contain a trigram.  A text gets the language
that contains most of its trigrams, after the expected number of false hits is taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworth.llm.tables import chunks, documents

HASHES = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
CHUNK_CHARS = 1_000_000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Trigrams centred on each letter, anything else reading as a space, and each text's number of them."""
    lowered = [t.lower() + " " for t in texts]
    points = np.frombuffer((" " + "".join(lowered)).encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[points]
    codes = np.where(letter, points, 0).astype(np.uint64)
    at = np.flatnonzero(letter)
    grams = codes[at - 1] << np.uint64(42) | codes[at] << np.uint64(21) | codes[at + 1]
    ends = np.cumsum([len(t) for t in lowered]) + 1
    return grams, np.diff(np.searchsorted(at, ends), prepend=0)


class LanguageFilters(NamedTuple):
    """``slots[i]`` has bit l of word l // 64 set if language l has a trigram hashed to slot i."""

    languages: list[str]
    slots: np.ndarray
    false_hits: np.ndarray

    def containing(self, grams: np.ndarray) -> np.ndarray:
        """For each trigram, the bitmask (one row of words) of the languages that contain it."""
        shift = np.uint64(64 - int(len(self.slots)).bit_length() + 1)
        masks = self.slots[(grams * HASHES[0]) >> shift]
        for h in HASHES[1:]:
            masks &= self.slots[(grams * h) >> shift]
        return masks


def build_filters(languages: list[str], grams: dict[str, np.ndarray]) -> LanguageFilters:
    """Filters sized for the language with most trigrams, at 16 slots or more for each."""
    bits = max(10, (16 * max(map(len, grams.values()), default=1)).bit_length())
    slots = np.zeros((1 << bits, -(-max(len(languages), 1) // 64)), np.uint64)
    false_hits = np.zeros(len(languages))
    for i, language in enumerate(languages):
        own = grams.get(language, np.zeros(0, np.uint64))
        for h in HASHES:
            slots[(own * h) >> np.uint64(64 - bits), i // 64] |= np.uint64(1 << i % 64)
        filled = (slots[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean()
        false_hits[i] = filled ** len(HASHES)
    return LanguageFilters(languages, slots, false_hits)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts per language of a task's rows, merged before they leave the task."""
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        langs, texts = batch.column("lang").to_pylist(), batch.column("text").to_pylist()
        for language in sorted(set(langs)):
            own = [t for t, x in zip(texts, langs, strict=True) if x == language]
            for a, b in chunks([len(t) for t in own], CHUNK_CHARS):
                found, n = np.unique(trigrams(own[a:b])[0], return_counts=True)
                if language in totals:
                    old, m = totals[language]
                    merged, where = np.unique(np.concatenate([old, found]), return_inverse=True)
                    totals[language] = merged, np.bincount(where, np.concatenate([m, n])).astype(np.int64)
                else:
                    totals[language] = found, n
    for language, (found, n) in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(n, pa.int64())],
            names=["lang", "gram", "n"])


def learn_filters(labelled: DataFrame, min_rate: float = 2e-5, min_share: float = 0.2) -> LanguageFilters:
    """Learn from all rows of ``labelled`` (``lang``, ``text``) where both are set.

    A language contains a trigram that makes up ``min_rate`` of its trigrams, at least
    ``min_share`` of the rate in the language that uses it most: foreign names and quotes do not
    count.  So a language has at most ``1 / min_rate`` trigrams, whatever the corpus holds.
    """
    counts = (labelled.where("lang is not null and text is not null").select("lang", "text")
              .mapInArrow(_count, "lang string, gram bigint, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    counts = counts.cache()
    try:
        totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
        if not totals:
            return build_filters([], {})
        languages = sorted(totals)
        total = F.create_map(*[F.lit(x) for kv in totals.items() for x in kv])[F.col("lang")]
        rates = counts.withColumn("rate", F.col("n") / total).where(F.col("rate") >= min_rate)
        rows = rates.select("lang", "gram", "rate").toPandas()  # at most 1 / min_rate rows per language
    finally:
        counts.unpersist()
    highest = rows.groupby("gram")["rate"].transform("max")
    rows = rows[rows["rate"] >= min_share * highest]
    return build_filters(languages, {lang: own["gram"].to_numpy().astype(np.uint64)
                                     for lang, own in rows.groupby("lang")})


def predict(texts: list[str], filters: LanguageFilters) -> tuple[list[str], np.ndarray]:
    """Language and score of each text; the score is the share of its trigrams that the language contains."""
    grams, sizes = trigrams(texts)
    if not filters.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    masks = filters.containing(grams)
    ends = np.cumsum(sizes)
    shares = np.empty((len(filters.languages), len(texts)))
    for i, noise in enumerate(filters.false_hits):
        hit = np.concatenate([[0], np.cumsum(masks[:, i // 64] >> np.uint64(i % 64) & np.uint64(1), dtype=np.int64)])
        hits = hit[ends] - hit[ends - sizes]
        shares[i] = (hits - sizes * noise) / (1 - noise) / np.maximum(sizes, 1)
    best = shares.argmax(axis=0)
    names = [filters.languages[b] if n else UNKNOWN for b, n in zip(best, sizes, strict=True)]
    return names, np.where(sizes > 0, shares.max(axis=0).clip(0, 1), 0.0)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row; only ``text`` decides.

    A text that is null or has no letter is ``und`` with score 0, as is every text when
    nothing was learned.  Equal scores go to the first language by name.
    """

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def identify(column: pa.Array) -> pa.Array:
        texts = [t or "" for t in column.to_pylist()]
        names, scores = [], [np.zeros(0)]
        for a, b in chunks([len(t) for t in texts], CHUNK_CHARS):
            found, score = predict(texts[a:b], filters)
            names += found
            scores.append(score)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores))],
                                          names=["lang_pred", "score"])

    return docs.select("doc_id", identify.asNondeterministic()("text").alias("p")).select("doc_id", "p.*")


def identify_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from three quarters of the documents, chosen by their id's checksum, and predict all of them."""
    docs = documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    filters = learn_filters(docs.where(~held_out))
    return identify_languages(docs, filters).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
