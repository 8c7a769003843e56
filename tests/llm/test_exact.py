"""Exact copies against a plain comparison, on rows made up for the test."""

import hashlib

from clickworth.llm import exact


def _lower(text):
    return (text or "").encode().lower().decode()


def _expected(rows):
    """(doc_id, keep_id, size, digest) of every row and the number of rows kept."""
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(_lower(text), []).append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str), len(groups)


LONG = "word " * 30_000
ROWS = [(1, "Same"), (2, "sAME"), (3, "same "), (4, None), (5, ""), (6, "É"), (7, "é"), (8, LONG), (9, LONG), (10, LONG + "x"),
        (11, LONG[:-1]), (12, "a" * 64), (13, "a" * 64), (14, "a" * 65), (12, "other"), (12, "other"), (None, "other"),
        (None, "n"), (None, "n"), (15, "x\0y"), (16, "x\0z"), (17, "Ⅷ"), (18, "ⅷ"), (19, "1:2"), *[(i, "Hot text " * 20) for i in range(20, 90)]]


def _documents(spark, rows=ROWS):
    return spark.createDataFrame([(*r, 1, "y", 2) for r in rows], "doc_id long, text string, row int, node string, size int")


def test_equal_texts_match_a_plain_comparison(spark):
    got = exact.equal_texts(_documents(spark).repartition(5)).collect()
    expected, groups = _expected(ROWS)
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got], key=str) == expected
    kept = [r for r in got if r.kept]
    assert len(kept) == groups and all(r.doc_id == r.keep_id for r in kept)


def test_one_row_of_each_group_stays_with_all_columns(spark):
    docs = _documents(spark)
    got = exact.drop_copies(docs)
    assert got.columns == docs.columns
    rows = got.collect()
    assert sorted(_lower(r.text) for r in rows) == sorted({_lower(t) for _, t in ROWS})
    assert {(r.row, r.node, r.size) for r in rows} == {(1, "y", 2)}


def test_empty_table(spark):
    none = _documents(spark).limit(0)
    assert exact.equal_texts(none).count() == 0 and exact.drop_copies(none).count() == 0
