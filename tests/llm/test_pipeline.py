"""The corpus pipeline from documents to packed windows, on small made-up rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from test_structure import prose

INSULT = "you are a stupid worthless idiot and a pathetic loser"


@pytest.mark.parametrize("columns", ["doc_id long, text string, lang string, source string, n_chars long", "doc_id long, text string, source string"])
def test_every_stage_takes_effect(spark, tmp_path, columns):
    draw = random.Random(1)
    texts = {i: f"{prose(i, 60)}\nAll rights reserved by the made-up press\n{prose(i + 1000, 30)}" for i in range(60)}
    texts |= {i: f"{prose(i, 20)} {INSULT} {prose(i + 1, 20)} {INSULT}" for i in range(100, 140)}
    texts |= {200 + i: " ".join(w for w in texts[i].split(" ") if draw.random() > 0.01) for i in range(10)}
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in texts.items()]
    rows += [(300, None, None, None, None), (301, "", "en", "a", 0), (5, texts[5], "en", "b", len(texts[5])), (None, prose(9, 40), "en", "a", 1)]
    names = [c.split()[0] for c in columns.split(", ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").select(*names)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i >= 100), 1) for i in texts if i < 200]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        before, kept = kept, stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.columns == docs.columns, name
        assert name == "line_dedup" or kept.count() < before.count()
    left = {r.doc_id: r.text for r in kept.collect()}
    assert not any(100 <= i < 140 for i in left if i is not None) and set(range(60)) <= set(left)
    assert not any("made-up press" in t for t in left.values() if t)
    assert kept.where("doc_id = 5").count() == 1 and len([i for i in left if i and 200 <= i < 210]) < 5
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces.where("length > 0").count() == pieces.count() > 0
