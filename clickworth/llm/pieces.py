"""SentencePiece ids of texts of any length, in parts that are encoded independently.

The model joins neighbouring pieces by rank until none can be joined.  A row of pieces is its
result exactly if it would leave every two neighbours apart.  So what lies left of a cut matters to
the right only through the piece across the cut.  For each part a small table tells which
pieces across its two ends go together, a scan over the tables of a text finds the piece
across every cut, and then each part is encoded on its own.  So a document of any length is
spread over tasks, with the ids that the whole text would get.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from clickworth.llm.tables import chunks, documents

SPACE = "▁"
PART = 16_384
CHUNK_CHARS = 2_000_000


class Vocabulary:
    """A SentencePiece merge model with byte pieces for unknown characters; texts have ``SPACE`` for blanks."""

    def __init__(self, model: bytes):
        self.model = model
        changed = ModelProto.FromString(model)
        changed.normalizer_spec.add_dummy_prefix = False  # a part may start inside a word
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=changed.SerializeToString())
        self.bytes_of = [b""] * len(self.processor)
        self.lengths = np.ones(len(self.processor), np.int32)  # a byte piece belongs to a single character
        self.pairs: set[str] = set()
        for i in range(len(self.processor)):
            piece = self.processor.id_to_piece(i)
            if self.processor.is_byte(i):
                self.bytes_of[i] = bytes([int(piece[3:5], 16)])
            elif not (self.processor.is_control(i) or self.processor.is_unknown(i) or self.processor.is_unused(i)):
                self.bytes_of[i] = piece.encode()
                self.lengths[i] = len(piece)
                self.pairs.update(map("".join, zip(piece, piece[1:], strict=False)))
        self.longest = int(self.lengths.max())

    def __reduce__(self):
        return Vocabulary, (self.model,)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")

    def gap(self, text: str, places: range) -> int | None:
        """First of ``places`` that no piece can cross, as none has the characters on both sides in a row."""
        return next((i for i in places if text[i - 1:i + 1] not in self.pairs), None)


def border_pieces(v: Vocabulary, text: str, size: int) -> np.ndarray:
    """Lengths of the first and last piece of ``text`` between possible piece ends near both ends of a part.

    Cuts lie ``longest`` characters after the start of a part and of the next one, which starts at
    ``size``.  Entry (a, e) is for the characters from a to e after the second cut; a last part
    ends with the text, and only its entries (a, 0) count.
    """
    states = v.longest
    ends = sorted({min(size + states + e, len(text)) for e in range(states)})
    first = v.gap(text, range(states, ends[0]))
    last = v.gap(text, range(ends[0] - 1, states - 1, -1))
    out = np.zeros((states, states, 2), np.int32)
    if first is not None and last is not None:  # what lies between does not matter
        ids = v.encode([*(text[a:first] for a in range(states)), *(text[last:e] for e in ends)])
        out[:, :, 0] = v.lengths[[i[0] for i in ids[:states]]][:, None]
        out[:, :len(ends), 1] = v.lengths[[i[-1] for i in ids[states:]]]
        return out
    for a in range(states):
        ids = v.encode([text[a:e] for e in ends])
        out[a, :len(ends)] = v.lengths[[(i[0], i[-1]) for i in ids]]
    return out


def piece_ends(tables: np.ndarray) -> list[int]:
    """For each part of a text after the first, how far from its start the piece across the cut ends.

    A piece across a cut must be both the last one of what is before and the first one of what follows.
    """
    states = tables.shape[1]
    after = np.arange(states)
    length, ways = tables[0, 0, :, 1], []
    for table in tables[1:]:
        start = states + after - length
        fits = (start < states)[:, None] & (table[start.clip(max=states - 1), :, 0] == length[:, None])
        way = fits.argmax(axis=0)
        length = np.where(fits.any(axis=0), table[start[way].clip(max=states - 1), after, 1], 0)
        ways.append(way)
    end, out = 0, []
    for way in reversed(ways):
        end = int(way[end])
        out.append(states + end)
    return out[::-1]


def encode_documents(docs: DataFrame, model_path: str, part: int = PART) -> DataFrame:
    """Piece ids of every row of ``docs`` (``doc_id``, ``text``; others are ignored), a row per part of a text.

    Parts are about ``part`` characters, at least two of the longest pieces; ``part`` numbers them from 0,
    ``pieces`` are the ids, and ``decoded`` says that the ids give back the part's characters exactly.
    All parts of a text together have the ids that the model gives the whole text.  A blank is put
    before the text, as the model expects; a null or empty text has no ids.  Repeated rows are repeated.
    """
    with open(model_path, "rb") as file:
        v = Vocabulary(file.read())
    states = v.longest
    part = max(part, 2 * states)
    text = F.when(F.length("text") > 0, F.concat(F.lit(SPACE), F.replace("text", F.lit(" "), F.lit(SPACE)))).otherwise("")
    # the last part is longer than what the part before it looks at
    count = F.greatest(F.ceil((F.length("whole") - 2 * states) / part), F.lit(1)).cast("int")
    parts = (docs.select("doc_id", F.xxhash64("text").alias("tag"), text.alias("whole"))
             .select("doc_id", "tag", "whole", F.length("whole").alias("n"), count.alias("count"),
                     F.explode(F.sequence(F.lit(0), count - 1)).alias("part"))
             .select("doc_id", "tag", "part", (F.col("count") > 1).alias("cut"),
                     F.when(F.col("part") < F.col("count") - 1, part).otherwise(F.col("n") - F.col("part") * part)
                     .alias("size"),
                     F.substring("whole", F.col("part") * part + 1, F.lit(part + 2 * states)).alias("text")))

    @F.arrow_udf("array<int>")
    def borders(texts: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array([border_pieces(v, t.as_py(), s.as_py()).ravel() for t, s in zip(texts, sizes, strict=True)],
                        pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def scan(tables: pa.Array) -> pa.Array:
        found = []
        for t in tables:
            stack = t.values.flatten().to_numpy(zero_copy_only=False).reshape(-1, states, states, 2)
            found.append([0, *piece_ends(stack), 0])
        return pa.array(found, pa.list_(pa.int32()))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch.column("size").to_pylist(), CHUNK_CHARS):
                rows = batch.slice(a, b - a)
                texts = [t[enter:size + leave] for t, enter, size, leave in zip(*(
                    rows.column(c).to_pylist() for c in ("text", "enter", "size", "leave")), strict=True)]
                ids = v.encode(texts)
                same = [v.decode(i) == t for i, t in zip(ids, texts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("part"), pa.array(ids, pa.list_(pa.int32())),
                     pa.array(same, pa.bool_())], names=["doc_id", "part", "pieces", "decoded"])

    key = ["doc_id", "tag"]
    long = parts.where("cut")
    # a long text has one small table for each of its parts
    ways = (long.withColumn("m", borders("text", "size")).groupBy(*key)
            .agg(F.sort_array(F.collect_set(F.struct("part", "m"))).alias("ms"))
            .select(*key, scan(F.transform("ms", lambda x: x["m"])).alias("states")))
    ways = ways.select(F.col("doc_id").alias("way_id"), F.col("tag").alias("way_tag"), "states")
    joined = long.join(ways, long["doc_id"].eqNullSafe(ways["way_id"]) & (long["tag"] == ways["way_tag"]))
    ready = (parts.where(~F.col("cut")).select("doc_id", "part", "size", "text", F.lit(0).alias("enter"),
                                               F.lit(0).alias("leave"))
             .unionByName(joined.select("doc_id", "part", "size", "text", F.col("states")[F.col("part")].alias("enter"),
                                        F.col("states")[F.col("part") + 1].alias("leave"))))
    return ready.mapInArrow(solve, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, part int, "
                                   "pieces array<int>, decoded boolean")


def decode_documents(encoded: DataFrame, model_path: str, key: str = "doc_id") -> DataFrame:
    """(``key``, ``text``) from the ``part`` and ``pieces`` of :func:`encode_documents`.

    ``key`` must name one text; where doc_ids repeat, encode under a key of their own.  The parts are
    joined as bytes, since a character may be spelt by several pieces.  The blank put before the text
    goes, and a text without ids comes back empty.  ``SPACE`` itself comes back as a blank.
    """
    with open(model_path, "rb") as file:
        v = Vocabulary(file.read())

    def spell(pieces: pa.Array) -> pa.Array:
        return pa.array([b"".join(map(v.bytes_of.__getitem__, ids or [])) for ids in pieces.to_pylist()], pa.binary())

    spelt = encoded.select(key, "part", F.arrow_udf(spell, "binary")("pieces").alias("bytes"))
    whole = F.aggregate(F.array_sort(F.collect_list(F.struct("part", "bytes"))), F.lit(b""), lambda a, x: F.concat(a, x["bytes"]))
    text = F.replace(F.decode(whole, "UTF-8"), F.lit(SPACE), F.lit(" "))
    return spelt.groupBy(key).agg(text.alias("text")).select(key, F.substring("text", 2, 2**31 - 1).alias("text"))


def encode_documents_job(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Encode all documents; the model defaults to the 32k-piece file in the folder named by TOKENIZER_DIR."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(documents(spark, folder), path)
