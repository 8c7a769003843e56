"""Conversations written as training text, with the spans a model should learn to produce.

Texts may hold the very strings that mark turns.  ``guard`` breaks such strings with a
backslash (and doubles backslashes), so a turn can neither end early nor be forged, and
``unguard`` gives the text back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworth.llm.templates import compile_template

CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]")
TEMPLATE = ("{% for m in messages %}<s>[INST] {{ m.role | guard }} [/INST]"
            "{% if m.role == 'assistant' %}{% generation %}{{ m.text | guard }}{% endgeneration %}"
            "{% else %}{{ m.text | guard }}{% endif %}</s>{% endfor %}")
FORMATTED = "conv_id bigint, formatted string, loss_spans array<struct<start:int,end:int>>"

_GUARDED = re.compile("|".join(map(re.escape, ("\\", *CONTROLS))))
_TURN = re.compile(r"<s>\[INST\] (.*?) \[/INST\](.*?)</s>", re.DOTALL)


def guard(text: str) -> str:
    """``text`` with no control string left in it."""
    return _GUARDED.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unguard(text: str) -> str:
    """The text that ``guard`` was given."""
    return re.sub(r"\\(\\)?", lambda m: m[1] or "", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in text made by ``TEMPLATE``."""
    return [(unguard(role), unguard(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per conversation: ``conv_id``, the ``formatted`` text and its ``loss_spans`` in code points.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns
    stand in the order of ``turn`` (null first), ties by role and text; a null role or text is
    empty; repeated rows are repeated turns; rows with a null ``conv_id`` form one
    conversation.  Sorted rows stream through each task, which holds one conversation at a time.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fill = compile_template(template, {"guard": guard})

        def formatted(done: list[tuple[int | None, list[dict]]]) -> pa.RecordBatch:
            results = [fill(messages=messages) for _, messages in done]
            return pa.RecordBatch.from_arrays([
                pa.array([conv for conv, _ in done], pa.int64()), pa.array([r.text for r in results], pa.string()),
                pa.array([[{"start": s, "end": e} for s, e in r.spans] for r in results],
                         pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                names=["conv_id", "formatted", "loss_spans"])

        done: list[tuple[int | None, list[dict]]] = []
        for batch in batches:
            for row in batch.to_pylist():
                if not done or done[-1][0] != row["conv_id"]:
                    if len(done) >= 1000:
                        yield formatted(done)
                        done = []
                    done.append((row["conv_id"], []))
                done[-1][1].append({"role": row["role"], "text": row["text"]})
        if done:
            yield formatted(done)

    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn",
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(render, FORMATTED))


def _digest(formatted: str, spans: list[dict]) -> tuple[int, str, int, str, int]:
    turns = read_turns(formatted)
    loss = "".join(unguard(formatted[s["start"]:s["end"]]) for s in spans)
    whole = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss),
            hashlib.sha256(loss.encode()).hexdigest(), len(formatted))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the formatted text says when read back: turns and trained text, counted and hashed."""
    returns = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

    @F.arrow_udf(f"struct<{returns.replace(' ', ':').replace(',:', ',')}>")
    def digest(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [_digest(t, s) for t, s in zip(texts.to_pylist(), spans.to_pylist(), strict=True)]
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                          names=[f.split()[0] for f in returns.split(", ")])

    read = formatted.select("conv_id", digest.asNondeterministic()("formatted", "loss_spans").alias("d"))
    return read.select("conv_id", "d.*")


def format_conversations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Format all conversations and report what reading the text back gives."""
    return conversation_digests(format_conversations(spark.read.parquet(f"{folder}/conversations.parquet")))
