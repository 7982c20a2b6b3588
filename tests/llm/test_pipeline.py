"""The stages from raw documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_clean_documents(spark, documents):
    # Invented texts and credentials.
    rows = [(i, f"plain words of number {i} " + " ".join(f"w{i * j}" for j in range(1, 60)), "en", "a") for i in range(1, 6)]
    rows += [(10, rows[0][1], "en", "b"), (11, "12 34", "en", "a"), (12, None, None, None), (13, "a token=abcdefgh1 and other things", None, "a")]
    docs = documents(rows)
    for name, stage in corpus_pipeline.STAGES[:4]:
        after = stage(spark, docs, "")
        assert after.columns == docs.columns, name
        docs = after
        if name == "language ID":
            assert str(docs._jdf.queryExecution().optimizedPlan()).count("run(") == 1
        if name == "secret scans":
            kept = {r["doc_id"]: r["text"] for r in docs.collect()}
            assert kept == {r[0]: r[1] for r in rows[:5]} | {13: "a <assign> and other things"}
    assert corpus_pipeline.packed(spark, docs, "").count() > 0
