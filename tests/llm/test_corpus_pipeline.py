"""The stages in turn over a small made-up table with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_follow_each_other(spark, tmp_path):
    rng = random.Random(11)
    text = lambda: " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(80)) + "."
    good = [text() for _ in range(12)]
    texts = good + [good[0], good[1] + " more", None, "", "too short", "same words again " * 40, good[2].replace(".", " mail a.b@c.example.org.")]
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    rows = result.collect()
    assert {"doc_id", "ids", "decoded"} <= set(result.columns)
    kept = {r.doc_id for r in rows}
    assert kept <= set(range(12)) and len(kept) >= 8  # copies, short and repetitive texts are gone
    assert all(r.ids and r.decoded for r in rows)


def test_a_stage_has_one_python_process_for_each_task(spark):
    """Spark keeps every process of a chain, with its memory, for the stages after it."""
    docs = spark.createDataFrame([(1, "write to a.b@c.example.org", "en", "s", 26), (2, None, "en", None, 0)],  # made up for the test
                                 "doc_id long, text string, lang string, source string, n_chars long")
    masked, spelled = corpus_pipeline.personal_data_masked(spark, docs, ""), corpus_pipeline.tokens(spark, docs, "")
    for stage in (masked, spelled):
        assert stage._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert [r.text for r in masked.orderBy("doc_id").collect()] == ["write to [email]", None]
    assert spelled.columns == ["doc_id", "source", "lang", "ids", "decoded"]
    assert [bool(r.ids) for r in spelled.orderBy("doc_id").collect()] == [True, False]
