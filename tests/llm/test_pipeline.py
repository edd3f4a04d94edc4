"""The corpus pipeline stage by stage, on made-up documents with odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id int, copies string, repeats int, row int, doc string"
SHARED = "This very long line stands in more than one of the documents here."


def sentence(r):
    return " ".join("".join(r.choice("abcdefghi") for _ in range(r.randint(2, 8))) for _ in range(r.randint(9, 15))) + "."


@pytest.fixture(scope="module")
def folder(spark, scratch):
    r = random.Random(5)
    rows = []
    for i in range(120):
        lines = [sentence(r) for _ in range(4)] + ([SHARED] if i % 10 == 1 else [])
        if i % 4 == 0:
            lines.insert(r.randrange(4), sentence(r) + " You grukfoo thing.")  # a made-up insult
        rows.append((i, "\n".join(lines), "en", f"src{i % 3}"))
    rows += [(200, rows[1][1], "en", "src1"), (201, None, None, None), (202, "", "en", "src0"), (203, rows[3][1] + " x", "en", "src2"), rows[5], rows[5]]
    table = spark.createDataFrame([(*row, len(row[1] or ""), 1, "c", 2, 3, "d") for row in rows], SCHEMA)
    table.write.parquet(f"{scratch}/corpus/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/corpus/labels.parquet")
    table.where("false").write.parquet(f"{scratch}/none/documents.parquet")
    spark.createDataFrame(labels[:0], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/none/labels.parquet")
    return f"{scratch}/corpus"


def test_each_stage_acts_and_keeps_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder).cache()
        assert after.columns == docs.columns and after.where("copies <> 'c' or row <> 3 or _id <> 1").count() == 0
        kept[name], docs = after.collect(), after
    ids = lambda name: {r.doc_id for r in kept[name]}
    assert {i for i in range(120) if i % 4} | {200, 201, 202, 203} <= ids("toxicity") and not ids("toxicity") & set(range(0, 120, 4))
    assert len(kept["line_dedup"]) == len(kept["toxicity"])
    assert sum(SHARED in (r.text or "") for r in kept["line_dedup"]) == 1
    assert all(r.n_chars == len(r.text) for r in kept["line_dedup"] if r.text is not None)
    assert {i for i in range(120) if i % 4} <= ids("near_duplicates")
    words = lambda rows: sum(len((r.text or "").split()) for r in rows)
    assert words(kept["source_mix"]) == pytest.approx(1.5 * words(kept["near_duplicates"]), rel=0.05)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids("source_mix")


def test_whole_run_and_empty_table(spark, folder, scratch):
    assert corpus_pipeline.run(spark, folder).agg(F.count_distinct("doc_id")).first()[0] > 80
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
