"""The corpus pipeline: every stage on odd rows, and a whole run, with texts and secrets made up for the test."""

import random

import pytest

import corpus_pipeline

# Columns named like those that the stages use inside.
SCHEMA = ("doc_id long, text string, n_chars long, row int, doc string, quality int, secrets string, _text string, "
          "_secrets string, component_id int")
EXTRA = (7, "d", 1, "s", "t", "u", 3)


def _prose(seed, words=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(words))


def _table(spark, rows):
    return spark.createDataFrame([(i, t, None if t is None else len(t), *EXTRA) for i, t in rows], SCHEMA)


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def _after(spark, folder, stage, rows):
    docs = _table(spark, rows)
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns and [f.dataType for f in out.schema] == [f.dataType for f in docs.schema]
    kept = out.collect()
    assert all(tuple(r)[3:] == EXTRA for r in kept)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in kept)
    assert stage(spark, docs.limit(0), folder).count() == 0
    return sorted([(r.doc_id, r.text) for r in kept], key=str)


A, B, C = _prose(1), _prose(2), _prose(3)


def test_quality_stage(spark, folder):
    rows = [(1, A), (1, A), (2, "too short"), (3, None), (4, ""), (None, B), (5, "again and " * 100)]
    assert _after(spark, folder, corpus_pipeline.keep_good_documents, rows) == sorted([(1, A), (1, A), (None, B)], key=str)


def test_near_duplicate_stage_decides_by_row(spark, folder):
    rows = [(1, A), (2, B), (2, A), (2, A), (None, B), (None, C), (None, None), (3, ""), (4, " ")]
    got = _after(spark, folder, corpus_pipeline.keep_one_of_each_group, rows)
    assert sorted((t or "").strip() for _, t in got) == sorted([A, B, C, ""])


def test_passage_stage(spark, folder):
    rows = [(1, A), (2, B + A), (3, A), (4, None), (5, ""), (None, C)]
    got = _after(spark, folder, corpus_pipeline.cut_repeated_passages, rows)
    assert got == sorted([(1, A), (2, B), (4, None), (5, ""), (None, C)], key=str)


def test_secret_stage(spark, folder):
    secret = "my password=Abcd1234efgh and more"  # made up
    rows = [(1, secret), (1, secret), (2, None), (3, ""), (None, A)]
    got = _after(spark, folder, corpus_pipeline.redact_secrets, rows)
    assert got == sorted([(1, "my [assign] and more")] * 2 + [(2, None), (3, ""), (None, A)], key=str)


def test_packing_stage(spark, folder):
    rows = [(1, A), (1, A), (2, None), (None, "")]
    got = corpus_pipeline.pack_batches(spark, _table(spark, rows), folder).collect()
    assert sum(r.length for r in got) == sum(len(t or "") + 1 for _, t in rows)
    assert corpus_pipeline.pack_batches(spark, _table(spark, []), folder).count() == 0


def test_a_whole_run_packs_the_cleaned_texts(spark, folder, tmp_path):
    rows = [(i, _prose(i)) for i in range(20)] + [(20, _prose(5)), (21, "short"), (22, None), (23, _prose(30) + " token=0123456789abc")]
    _table(spark, rows).write.parquet(f"{folder}/documents.parquet")
    out = str(tmp_path / "out")
    batches = corpus_pipeline.run(spark, folder, out).collect()
    cleaned = {r.doc_id: r.text for r in spark.read.parquet(f"{out}/stage_4").collect()}
    assert set(cleaned) - {5, 20} == {*range(20), 23} - {5} and len(cleaned) == 21
    assert cleaned[23].endswith("[assign]")
    assert {r.doc_id: r.length for r in batches} == {i: len(t) + 1 for i, t in cleaned.items()}
