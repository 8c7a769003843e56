"""Repeated passages against a search for every 100-byte string, on texts made up for the test."""

import hashlib
import random

import numpy as np

from clickworth.llm.intervals import repeated_groups
from clickworth.llm.passages import passage_digests, remove_repeats


def brute(rows):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            piece = raw[i:i + 100]
            if piece in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(piece)
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out[doc] = (doc, len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def make_rows():
    rng = random.Random(6)

    def prose(n):
        return "".join(rng.choice("abcdefghé ñ\n") for _ in range(n))

    passages = [prose(n) for n in (90, 99, 100, 101, 150, 400)]
    rows = []
    for i in range(120):
        kind = rng.random()
        if kind < 0.3 and i > 5:
            rows.append((i, rows[rng.randrange(i)][1]))
        elif kind < 0.6 and i > 5:  # a near copy
            text = list(rows[rng.randrange(i)][1])
            for _ in range(3):
                if text:
                    text[rng.randrange(len(text))] = "X"
            rows.append((i, "".join(text)))
        else:
            rows.append((i, prose(rng.randrange(300)) + rng.choice(passages) + prose(rng.randrange(300))
                         + rng.choice(passages)))
    rows += [(200, "a" * 5000), (201, "ab" * 700), (202, "ba" * 100), (203, None), (204, ""), (205, "x" * 99),
             (206, "\0" * 300), (207, "0123456789" * 40 + "tail"), (None, rows[3][1])]
    rng.shuffle(rows)
    return rows


def test_groups_of_equal_strings():
    rng = np.random.default_rng(7)
    text = np.concatenate([rng.integers(0, 3, 300), np.tile(rng.integers(0, 3, 40), 4)]).astype(np.uint8)
    order, group = repeated_groups(text, 12)
    ring = np.concatenate([text, text])
    strings = [ring[i:i + 12].tobytes() for i in order]
    assert sorted(order) == list(range(len(text)))
    assert [a == b for a, b in zip(strings, strings[1:])] == (group[1:] == group[:-1]).tolist()


def test_matches_search_for_every_string(spark):
    rows = make_rows()
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, id int, tag int").repartition(5)
    got = {r[0]: tuple(r) for r in passage_digests(docs).collect()}
    assert got == brute(rows)
    assert passage_digests(docs.limit(0)).count() == 0


def test_repeated_rows_are_one_document(spark):
    text = "".join(random.Random(8).choices("abcdef", k=500))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in passage_digests(docs).collect()) == [(1, 0), (1, 0), (2, 500)]


def test_text_keeps_whole_characters(spark):
    text = "".join(random.Random(9).choices("éñabc", k=300))
    docs = spark.createDataFrame([(1, text, 300), (2, "è" + text[1:] + "fin", 303), (3, None, None), (4, text, 300)],
                                 "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in remove_repeats(docs).collect()}
    assert got == {1: (text, 300), 2: ("èfin", 4), 3: (None, None)}
