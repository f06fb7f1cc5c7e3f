"""The corpus pipeline on small documents with every oddity."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.conftest import prose


def test_stages_bear_odd_documents(spark, odd_docs, tmp_path, monkeypatch):
    """All texts and labels are made up for the test."""
    bad = [(100 + i, " ".join(w + "###" for w in prose(i, 60).split()), "en", "a") for i in range(60)]
    good = [(200 + i, prose(500 + i, 60), "en", "b") for i in range(60)]
    shared = [(300, prose(900 + i, 90), "en", "b") for i in range(3)]
    columns = ["doc_id", "text", "lang", "source"]
    docs = odd_docs.select(*columns).union(spark.createDataFrame([*bad, *good, *shared], "doc_id long, text string, lang string, source string"))
    docs.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i >= 200), 0) for i, *_ in bad + good]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept, store = {}, corpus_pipeline.stored

    def noted(df, name):
        kept[name] = store(df, name)
        return kept[name]

    monkeypatch.setattr(corpus_pipeline, "stored", noted)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert [df.columns for df in kept.values()][:4] == [columns] * 4
    ids = [Counter(r.doc_id for r in df.select("doc_id").collect()) for df in kept.values()]
    assert sum(n for i, n in ids[0].items() if i and 100 <= i < 160) <= 3
    assert sum(n for i, n in ids[0].items() if i and 200 <= i < 260) >= 57
    assert ids[1][300] == ids[0][300] == 3
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(ids[3])
