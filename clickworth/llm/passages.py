"""Removal of repeated passages: every string of 100 bytes that occurs earlier in the corpus goes.

Strings are compared across the whole corpus without gathering it:

1. Anchors.  In every run of 100 bytes, the 16-byte piece with the smallest hash is its anchor.
   Equal runs have equal anchors at equal places, so only runs with a common anchor need to be
   compared.  Neighbouring runs mostly share theirs, about 40 to an anchor.
2. Equal surroundings.  Where the bytes that all runs of an anchor span are equal too, all of them
   repeat; only the first place of each distinct surrounding is left to look at.
3. Different surroundings of one anchor are where repeats begin, end or were edited.
   Those short texts are cut out, and the Burrows-Wheeler transform of a block of them
   shows which runs occur earlier (``intervals``).

The order is that of doc_id, then of position.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworth.llm.intervals import repeated_groups
from clickworth.llm.tables import chunks, documents
from clickworth.runtime import reliable_checkpoint

LENGTH = 100
PIECE = 16
RUNS = LENGTH - PIECE + 1  # an anchor serves at most this many runs
CHUNK_BYTES = 1 << 18
BLOCK_BYTES = 1 << 17
NO_ID = -(2**63)
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                               0x85EBCA77C2B2AE63)]

# A place is tag << 32 | start, where the tag of a text tells apart rows with one doc_id.
# An anchor's ``at`` is the place of its first run << 7 | number of further runs.
ANCHOR = "key bigint, around bigint, id bigint, at bigint"
RANGE = "key bigint, id bigint, at bigint, starts int"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * _ODD[0]
    return x ^ x >> np.uint64(29)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - width + done], values[width - done:]) if done < width else values


def anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text number, first run, number of runs, hash and hash of the surroundings of every anchor."""
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    n = int(ends[-1]) if len(ends) else 0
    if n < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    data = np.frombuffer(b"".join(texts) + bytes(64), np.uint8).astype(np.uint64)
    for width in (1, 2, 4):
        data = data[:-width] | data[width:] << np.uint64(8 * width)
    hashed = {8: _mixed(data)}
    for width in (8, 16, 32):
        h = hashed[width]
        hashed[2 * width] = _mixed(h[:-width] * _ODD[1] + h[width:])
    pieces = hashed[PIECE][:n - PIECE + 1]
    # smallest piece of each run and, of equal ones, the first
    anchor = _smallest(pieces >> np.uint64(32) << np.uint64(32) | np.arange(len(pieces), dtype=np.uint64), RUNS)
    inside = np.ones(len(anchor), bool)
    for end in ends[:-1]:
        inside[max(0, end - LENGTH + 1):end] = False  # no run crosses the end of a text
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])])
    first = np.flatnonzero(new)
    runs = np.diff(np.append(first, len(anchor)))[inside[first]]
    first = first[inside[first]]
    where = (anchor[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(ends, first, side="right")
    around = _mixed((where - first).astype(np.uint64) * _ODD[3] + runs.astype(np.uint64))
    for i in range(4):  # four overlapping pieces of 64 bytes cover the surroundings
        around = _mixed(around * _ODD[2] + hashed[64][first + (runs - 1 + LENGTH - 64) * i // 3])
    return text, first - (ends - sizes)[text], runs, pieces[where], around


def _ranges(ids: np.ndarray, at: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """Ranges of repeated run starts; ranges of one document that touch are joined."""
    order = np.lexsort((at, ids))
    ids, at, ends = ids[order], at[order], (at + starts)[order]
    if len(ids):
        first = np.flatnonzero(np.concatenate(
            [[True], (ids[1:] != ids[:-1]) | (at[1:] >> 32 != at[:-1] >> 32) | (at[1:] > ends[:-1])]))
        ids, at, starts = ids[first], at[first], np.maximum.reduceat(ends, first) - at[first]
    return pa.RecordBatch.from_arrays([pa.nulls(len(ids), pa.int64()), pa.array(ids, pa.int64()),
                                       pa.array(at, pa.int64()), pa.array(starts, pa.int32())],
                                      names=["key", "id", "at", "starts"])


def _columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch.column(n).to_numpy(zero_copy_only=False) for n in names]


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of a task's documents, each distinct surrounding once; what repeats in the task is reported as such.

    Anchors have even keys.  A repeat found here has an odd key of its own, so copies of one
    text do not meet in one task, and ``around`` holds its number of run starts.
    """
    for batch in batches:
        ids, tags = _columns(batch, "id", "tag")
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        found = []
        for a, b in chunks([len(t) for t in texts], CHUNK_BYTES):
            text, *rest = anchors(texts[a:b])
            found.append((text + a, *rest))
        if not found:
            continue
        text, start, runs, key, around = (np.concatenate(x) for x in zip(*found, strict=True))
        key &= ~np.uint64(1)
        doc, at = ids[text], (tags[text] << 32 | start) << 7 | runs - 1
        both = _mixed(key) ^ around
        order = np.lexsort((at, doc, both))
        new = np.concatenate([[True], both[order][1:] != both[order][:-1]])[:len(order)]
        again = order[~new]
        original = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))][~new]
        again = again[(doc[again] != doc[original]) | (at[again] != at[original])]  # a repeated row is no earlier text
        repeats = _ranges(doc[again], at[again] >> 7, runs[again])
        r_id, r_at, r_starts = _columns(repeats, "id", "at", "starts")
        kept = order[new]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([key[kept], _mixed(r_at.view(np.uint64) + r_id.view(np.uint64)) | np.uint64(1)])
                     .view(np.int64)),
            pa.array(np.concatenate([around[kept].view(np.int64), r_starts.astype(np.int64)])),
            pa.array(np.concatenate([doc[kept], r_id])), pa.array(np.concatenate([at[kept], r_at]))],
            names=["key", "around", "id", "at"])


def _compare_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated surroundings as ranges, and the first place of each surrounding whose anchor has others.

    Rows are sorted by all columns.  Only the last first place is carried from batch to batch.
    """
    last: tuple[np.ndarray, bool] | None = None
    for batch in batches:
        rows = np.stack(_columns(batch, "key", "around", "id", "at"))
        done = rows[:, rows[0] & 1 == 1]
        rows = rows[:, rows[0] & 1 == 0]
        yield _ranges(done[2], done[3], done[1])
        if not rows.shape[1]:
            continue
        told = False
        if last:
            rows, told = np.concatenate([last[0][:, None], rows], axis=1), last[1]
        new = np.concatenate([[True], (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)])
        first = rows[:, np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        again = ~new & (first[2:] != rows[2:]).any(axis=0)
        yield _ranges(rows[2, again], rows[3, again] >> 7, (rows[3, again] & 127) + 1)
        heads = rows[:, new]
        same = heads[0, 1:] == heads[0, :-1]
        tell = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        last = heads[:, -1], bool(tell[-1] or (told and len(tell) == 1))
        if told:
            tell[0] = False
        heads = heads[:, tell]
        yield pa.RecordBatch.from_arrays([pa.array(heads[0]), pa.array(heads[2]), pa.array(heads[3]),
                                          pa.nulls(heads.shape[1], pa.int32())], names=["key", "id", "at", "starts"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that the runs of each listed anchor span, with their place."""
    for batch in batches:
        texts = batch.column("row").field("text").cast(pa.binary())
        keys, ids, starts, parts = [], [], [], []
        for text, own, id_ in zip(texts, batch.column("places").to_pylist(), *_columns(batch, "id"), strict=True):
            raw = text.as_py()
            for place in own:
                start = place["at"] >> 7 & 0xFFFFFFFF
                keys.append(place["key"])
                ids.append(id_)
                starts.append(place["at"] >> 7)
                parts.append(raw[start:start + (place["at"] & 127) + LENGTH])
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(ids, pa.int64()),
                                          pa.array(starts, pa.int64()), pa.array(parts, pa.binary())],
                                         names=["key", "id", "at", "part"])


def repeated_starts(ids: np.ndarray, at: np.ndarray, sizes: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Part number and offset of every run in the parts laid end to end in ``data`` that occurs at an earlier place."""
    part = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    offset = np.arange(len(part)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    by_document = np.lexsort((at, ids))
    new = (np.diff(ids[by_document], prepend=0) != 0) | (np.diff(at[by_document] >> 32, prepend=0) != 0)
    document = np.empty(len(ids), np.int64)
    document[by_document] = np.cumsum(new)
    place = (document << 32 | at & 0xFFFFFFFF)[part] + offset
    order, group = repeated_groups(data, LENGTH)
    whole = (offset + LENGTH <= sizes[part])[order]
    order, group = order[whole], group[whole]
    head = np.flatnonzero(np.diff(group, prepend=-1))
    place = place[order]
    earliest = np.minimum.reduceat(place, head) if len(head) else place
    later = order[place != np.repeat(earliest, np.diff(np.append(head, len(place))))]
    return part[later], offset[later]


def _compare_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among parts sorted by anchor, block by block; the parts of one anchor stay in one block."""
    held: list[pa.RecordBatch] = []

    def search(rows: pa.Table) -> pa.RecordBatch:
        ids, at = (rows.column(n).to_numpy() for n in ("id", "at"))
        parts = rows.column("part").to_pylist()
        part, offset = repeated_starts(ids, at, np.array([len(p) for p in parts], np.int64),
                                       np.frombuffer(b"".join(parts), np.uint8))
        return _ranges(ids[part], at[part] + offset, np.ones(len(part), np.int64))

    size = 0
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            held.append(batch.slice(start, 500))
            size += held[-1].column("part").nbytes
            if size < BLOCK_BYTES:
                continue
            rows = pa.Table.from_batches(held)
            keys = rows.column("key").to_numpy()
            upto = int(np.searchsorted(keys, keys[-1]))
            if upto:
                yield search(rows.slice(0, upto))
            held = rows.slice(upto).combine_chunks().to_batches()
            size = sum(b.column("part").nbytes for b in held)
    if held:
        yield search(pa.Table.from_batches(held))


def _with_ranges(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (as struct ``row``) with the ranges of repeated runs in its text.

    Both joins below take the documents in the same form, so Spark shuffles the texts once.
    """
    keyed = docs.select(F.struct("*").alias("row"),
                        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("id"),
                        F.xxhash64("text").bitwiseAND(0xFFFFFF).alias("tag"))
    places = (keyed.select("id", "tag", F.col("row.text").alias("text")).where(F.octet_length("text") >= LENGTH)
              .mapInArrow(_find_anchors, ANCHOR)
              .repartition("key").sortWithinPartitions("key", "around", "id", "at")
              .mapInArrow(_compare_surroundings, RANGE))
    places = reliable_checkpoint(places)
    # one list per document: as many places as the document has anchors at most
    edges = (places.where("key is not null").groupBy("id", F.shiftright("at", 39).alias("tag"))
             .agg(F.collect_list(F.struct("key", "at")).alias("places")))
    parts = (keyed.join(edges, ["id", "tag"]).select("row", "id", "places")
             .mapInArrow(_cut_out, "key bigint, id bigint, at bigint, part binary"))
    edited = parts.repartition("key").sortWithinPartitions("key").mapInArrow(_compare_parts, RANGE)
    ranges = (places.where("key is null").unionByName(edited)
              .groupBy("id", F.shiftright("at", 32).alias("tag"))
              .agg(F.collect_list(F.struct(F.col("at").bitwiseAND(0xFFFFFFFF).alias("start"), "starts")).alias("ranges")))
    return keyed.join(ranges, ["id", "tag"], "left").select("row", "ranges")


def repeated_bytes(size: int, ranges: list[dict]) -> np.ndarray:
    """Mask of the bytes covered by runs that start in ``ranges``."""
    depth = np.zeros(size + 1, np.int64)
    for r in ranges:
        depth[r["start"]] += 1
        depth[min(r["start"] + r["starts"] - 1 + LENGTH, size)] -= 1
    return np.cumsum(depth[:-1]) > 0


def _digest(text: bytes, ranges: list[dict]) -> tuple[int, int, int, str]:
    gone = repeated_bytes(len(text), ranges)
    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()


def _remaining(text: bytes, ranges: list[dict]) -> str:
    """What is left of a text; a character that lost a byte is gone as a whole."""
    gone = repeated_bytes(len(text), ranges)
    raw = np.frombuffer(text, np.uint8)
    character = np.cumsum(raw & 0xC0 != 0x80) - 1
    broken = np.bincount(character, gone) > 0
    return raw[~broken[character]].tobytes().decode()


def passage_digests(docs: DataFrame) -> DataFrame:
    """What the removal does to each row: bytes, removed bytes, removed spans and SHA-256 of the rest.

    A string goes if it also starts in a smaller doc_id, or earlier in the same document;
    strings never cross documents and are judged on the input.  A null text is empty, a null
    doc_id comes first, and rows with one doc_id are ordered by a hash of their text.  Equal
    rows count as one document and get equal results.  Other columns are ignored.
    """
    @F.arrow_udf("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string>")
    def digest(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = [_digest(t.as_py() or b"", r.as_py() or []) for t, r in zip(texts.cast(pa.binary()), ranges, strict=True)]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        columns = list(zip(*rows, strict=True)) or [()] * 4
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                          names=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found = _with_ranges(docs.select("doc_id", "text"))
    return (found.select(F.col("row.doc_id").alias("doc_id"), digest.asNondeterministic()("row.text", "ranges").alias("d"))
            .select("doc_id", "d.*"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and ``n_chars`` to match; rows left without text go.

    Order and odd rows are as for ``passage_digests``; rows that had no text stay.
    """
    @F.arrow_udf("string")
    def remaining(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        return pa.array([_remaining(t.as_py(), r.as_py()) if r.is_valid else None
                         for t, r in zip(texts.cast(pa.binary()), ranges, strict=True)], pa.string())

    found = _with_ranges(docs).select("row", remaining.asNondeterministic()("row.text", "ranges").alias("left"))
    changed = {"text": F.col("left"), "n_chars": F.length("left").cast("bigint")}

    def column(name: str) -> Column:
        value = F.col("row")[name]
        return (F.when(F.col("left").isNull(), value).otherwise(changed[name]) if name in changed else value).alias(name)

    return found.where("left is null or left <> ''").select(*[column(c) for c in docs.columns])


def passage_digests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages from all documents and report what is left of each."""
    return passage_digests(documents(spark, folder))
