"""The pipeline loses no clean document and no column, whatever the table is like."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from fleetlens.llm.common import read_table

NAMES = ["source-url", "_row", "row", "doc", "id", "score", "spans", "_decoded", "decoded", "restored", "text", "a.b", "n_chars", "doc_id"]


def prose(seed, n=80):
    draw = random.Random(seed)
    return " ".join(draw.choice("alpha beta gamma delta omega sigma kappa zeta theta iota".split()) + str(draw.randrange(90))
                    for _ in range(n))


@pytest.fixture
def folder(spark, tmp_path):
    passage = prose(0, 30)
    # The password is made up for the test.
    texts = [None, "", prose(1), prose(1), prose(2), prose(3) + " " + passage, prose(4) + " password=hunter2hunter2", prose(5), prose(5)]
    rows = [tuple(text if x == "text" else i // 2 if x == "doc_id" else i for x in NAMES) for i, text in enumerate(texts)]
    kinds = ", ".join(f"`{x}` {'string' if x == 'text' else 'long'}" for x in NAMES)
    spark.createDataFrame(rows, kinds).coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_keeps_all_it_should(spark, folder):
    docs = read_table(spark, folder, "documents")
    before = [r.asDict() for r in docs.collect()]
    expected = {"toxicity": range(9), "near_duplicates": [0, 2, 4, 5, 6, 7], "decontamination": [0, 1, 2, 3, 4, 6, 7, 8],
                "secrets": range(9), "pieces": range(9)}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, folder)
        rows = sorted((r.asDict() for r in found.collect()), key=lambda r: r["row"])
        assert found.columns[:len(NAMES)] == NAMES and [r["row"] for r in rows] == list(expected[name])
        for r in rows:
            old = before[r["row"]]
            if name == "secrets" and r["row"] == 6:
                assert "hunter2" not in r["text"] and r["n_chars"] == len(r["text"])
            elif name == "secrets":
                assert r == old | {"n_chars": r["text"] and len(r["text"]) if r["text"] != "" else 0}
            else:
                assert {x: r[x] for x in NAMES} == old
    assert found.columns[len(NAMES):] == ["pieces", "restored_"]


def test_run_applies_all_stages(spark, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r["row"] for r in found) == [0, 2, 4, 6, 7] and all(r["restored_"] for r in found)


def test_an_empty_table_passes_through(spark, folder):
    docs = read_table(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
