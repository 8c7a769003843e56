"""Near-duplicate documents by SimHash fingerprints, found through a Golay code.

Fingerprints of 64 bits link at two differing bits or fewer.  They are cut into segments of
23, 23 and 18 bits.  The binary Golay code of length 23 has a codeword within three bits
of every word, so a segment can be named by the codewords within four bits of it (one or
six), and two segments that differ in at most one bit always share a name.  Two
differing bits can fall on three segments in few ways only; each way leaves some pair of
segments equal or nearly so, and those pairs make the keys that fingerprints meet under.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworth.llm.components import connected_components
from clickworth.llm.tables import documents
from clickworth.runtime import reliable_checkpoint

MAX_BITS = 2
GENERATOR = 0b110001110101  # of the binary Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
SEGMENT = 23
ROUNDS_OF_PAIRS = 32
_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))
_TO_LOWER = bytes.maketrans(_UPPER, _LOWER)


def fingerprint(text: str, shingle: int = 3) -> int:
    """Majority of each bit over the XXH64 of all word shingles, repeats included.

    Words are runs of anything but ASCII white space, A to Z in lower case.  Fewer words than
    a shingle make one shingle; no word gives zero.
    """
    words = text.encode().translate(_TO_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    stops = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, stops, strict=False)], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the generator: which coset of the code it lies in."""
    rest = words.copy()
    for bit in range(SEGMENT - 1, 10, -1):
        rest ^= (rest >> bit & 1) * (GENERATOR << bit - 11)
    return rest


@lru_cache(maxsize=1)
def _errors() -> np.ndarray:
    """For each coset, the words of at most four bits in it (one or six), padded with -1."""
    table = np.full((2048, 6), -1, np.int64)
    used = np.zeros(2048, np.int64)
    for weight in range(5):
        words = np.array([sum(1 << b for b in c) for c in combinations(range(SEGMENT), weight)], np.int64)
        for word, coset in zip(words, _remainder(words), strict=True):
            table[coset, used[coset]] = word
            used[coset] += 1
    return table


def codewords(segments: np.ndarray) -> np.ndarray:
    """Numbers of the codewords within four bits of each 23-bit segment: a row of six, padded with -1."""
    errors = _errors()[_remainder(segments)]
    return np.where(errors < 0, -1, (segments[:, None] ^ errors) >> 11)


def meeting_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key, index) pairs such that any two fingerprints within two bits share a key.

    With a, b, c differing bits in the segments: a = 0 and b <= 1 share key 0, b = 0 and a <= 1
    key 1, c = 0 and a <= 1 key 2, and a = 2 leaves b = c = 0, key 3.
    """
    a, b, c = ((prints >> np.uint64(s) & np.uint64((1 << w) - 1)).astype(np.int64)
               for s, w in ((0, 23), (23, 23), (46, 18)))
    near_a, near_b = codewords(a), codewords(b)
    keys, rows = [], []
    for kind, (names, exact) in enumerate(((near_b, a), (near_a, b), (near_a, c), (b[:, None], c))):
        row, _ = np.nonzero(names >= 0)
        keys.append(kind << 60 | names[names >= 0] << 23 | exact[row])
        rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def _smallest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``n`` indices over the given links."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def linked(keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (print, smaller-index print) that connect what lies within two bits under a common key.

    Rows are sorted by key.  Groups of up to ``ROUNDS_OF_PAIRS`` prints are compared pair by
    pair.  In larger groups two prints are within two bits exactly if a word lies within one bit
    of both, so each print names the 65 words around it and meets others there: the work is
    in proportion to the group, not to its square.
    """
    n = len(keys)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(first, n))
    left, right = [], []
    small = np.repeat(sizes <= ROUNDS_OF_PAIRS, sizes)
    for step in range(1, min(ROUNDS_OF_PAIRS, n)):
        i = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        if not len(i):
            break
        i = i[np.bitwise_count(prints[i] ^ prints[i + step]) <= MAX_BITS]
        left.append(i)
        right.append(i + step)
    around = np.concatenate([[np.uint64(0)], np.uint64(1) << np.arange(64, dtype=np.uint64)])
    for start, size in zip(first[sizes > ROUNDS_OF_PAIRS], sizes[sizes > ROUNDS_OF_PAIRS], strict=True):
        words = (prints[start:start + size, None] ^ around).ravel()
        order = np.argsort(words, kind="stable")
        same = np.flatnonzero(words[order][1:] == words[order][:-1])
        left.append(start + order[same] // 65)
        right.append(start + order[same + 1] // 65)
    if not left:
        return prints[:0], prints[:0]
    root = _smallest(n, np.concatenate(left), np.concatenate(right))
    moved = np.flatnonzero(root != np.arange(n))
    return prints[moved], prints[root[moved]]


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column("print").to_numpy(zero_copy_only=False).view(np.uint64)
        keys, rows = meeting_keys(prints)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[rows].view(np.int64))], names=["key", "print"])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among rows sorted by key; a group cut by the end of a batch waits for the next."""
    keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def found(upto: int) -> pa.RecordBatch:
        a, b = linked(keys[:upto], prints[:upto])
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    for batch in batches:
        keys = np.concatenate([keys, batch.column("key").to_numpy(zero_copy_only=False)])
        prints = np.concatenate([prints, batch.column("print").to_numpy(zero_copy_only=False).view(np.uint64)])
        upto = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if upto > 100_000:
            yield found(upto)
            keys, prints = keys[upto:], prints[upto:]
    if len(keys):
        yield found(len(keys))


def simhash_components(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id`` of every row of ``docs``.

    Documents connect over fingerprints within two bits, directly or through others; the
    component is named by its smallest doc_id.  A null or empty text has fingerprint zero and
    links like any other; repeated rows come back repeated.  Each distinct fingerprint is
    keyed and compared once, however many documents carry it.
    """

    @F.arrow_udf("bigint")
    def prints_of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py() or "") for t in texts], np.uint64).view(np.int64))

    prints = reliable_checkpoint(docs.select("doc_id", prints_of("text").alias("print")))
    keyed = prints.select("print").distinct().mapInArrow(_keys, "key bigint, print bigint")
    links = (keyed.repartition("key").sortWithinPartitions("key", "print").mapInArrow(_links, "a bigint, b bigint"))
    roots = connected_components(links).withColumnRenamed("node", "print")
    smallest = prints.groupBy("print").agg(F.min("doc_id").alias("doc"))
    rooted = smallest.join(roots, "print", "left").withColumn("component", F.coalesce("component", "print"))
    named = rooted.groupBy("component").agg(F.min("doc").alias("component_id"))
    names = rooted.join(named, "component").select("print", "component_id")
    return (prints.join(names, "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def simhash_components_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose fingerprints over three-word shingles lie within two bits."""
    return simhash_components(documents(spark, folder))
