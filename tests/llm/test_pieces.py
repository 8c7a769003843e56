"""Piece encoding against the ids that the model gives whole texts, on texts made up for the test."""

import os
import pickle
import random

import numpy as np
import pytest
import sentencepiece

from clickworth.llm.pieces import SPACE, Vocabulary, border_pieces, decode_documents, encode_documents, piece_ends

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary():
    with open(MODEL, "rb") as file:
        return pickle.loads(pickle.dumps(Vocabulary(file.read())))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def samples():
    rng = random.Random(10)
    words = ["the", "running", "é", "\n", "naïve", "x" * 40, "日本", "🙂", "attention", "0123", "\t", "session", "\0", SPACE]
    texts = [" ".join(rng.choices(words, k=n)) for n in (0, 1, 5, 40, 400)]
    return [*texts, "".join(rng.choices("abcdefghinorst", k=700)), "   a", " " * 300 + "b", "x" * 500,
            "internationalization" * 20, *("a" * n for n in range(78, 86))]


def test_ids_of_merges(vocabulary):
    ids = vocabulary.encode([f"{SPACE}the{SPACE}session"])[0]
    assert [vocabulary.bytes_of[i].decode() for i in ids] == [f"{SPACE}the", f"{SPACE}session"]


def test_parts_join_to_the_ids_of_the_whole(vocabulary, library):
    rng, states = random.Random(11), vocabulary.longest
    for letters in ("ab", "aehint", "xx", "in er"):  # few kinds of letters, so cuts mostly fall inside pieces
        for part in (32, 47, 100):
            text = "".join(rng.choices(letters, k=5 * part))
            marked = SPACE + text.replace(" ", SPACE)
            starts = range(0, len(marked) - 2 * states, part)
            sizes = [part] * (len(starts) - 1) + [len(marked) - starts[-1]]
            ends = piece_ends(np.stack([border_pieces(vocabulary, marked[s:s + part + 2 * states], size)
                                        for s, size in zip(starts, sizes, strict=True)]))
            cuts = [0, *(s + e for s, e in zip(starts[1:], ends, strict=True)), len(marked)]
            ids = vocabulary.encode([marked[a:b] for a, b in zip(cuts, cuts[1:], strict=False)])
            assert sum(ids, []) == library.encode(text)


def test_documents_in_parts(spark, library):
    rows = [*enumerate(samples()), (90, None), (90, None), (91, "a b" * 90), (91, "a b" * 90), (None, "a b" * 90)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, part int, size string")
    for part in (50, 16_384):
        parts = {}
        for r in encode_documents(docs, MODEL, part).collect():
            assert r.decoded
            parts.setdefault(r.doc_id, {}).setdefault(r.part, []).append(r.pieces)
        assert len(parts[4]) > 10 or part > 50
        for doc_id, text in rows:
            copies = 2 if doc_id in (90, 91) else 1
            assert all(len(p) == copies and p[0] == p[-1] for p in parts[doc_id].values())
            assert sum((parts[doc_id][k][0] for k in range(len(parts[doc_id]))), []) == library.encode(text or "")
    assert encode_documents(docs.limit(0), MODEL).count() == 0


def test_ids_decode_to_the_texts(spark):
    texts = [*samples(), None, "", "a b" * 90, "a b" * 90, "🙂é日" * 60, "\U00013000" * 70]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for part in (50, 16_384):
        got = {r.doc_id: r.text for r in decode_documents(encode_documents(docs, MODEL, part).repartition(5), MODEL).collect()}
        assert got == {i: (t or "").replace(SPACE, " ") for i, t in enumerate(texts)}
    assert decode_documents(encode_documents(docs.limit(0), MODEL), MODEL).count() == 0
