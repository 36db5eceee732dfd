"""Stages of the corpus pipeline on small invented documents with odd rows."""

import corpus_pipeline
from revstar.llm.quality_rules import judge_texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_key string, kept string"


def prose(seed: int, n: int = 120) -> str:
    """Made-up words that differ from text to text."""
    return " ".join(f"w{(seed * 7919 + i * i * 31) % 100003}" for i in range(n))


def documents(spark, n: int = 40):
    rows = [(i, prose(i), "en" if i % 2 else None, None if i % 5 == 0 else "web", None, "x", None) for i in range(n)]
    rows += [rows[1], rows[1], (100, None, "en", "web", 0, None, None), (101, "", None, None, 0, None, None),
             (102, "too short", "en", "web", 9, None, "y"), (None, prose(500), None, None, None, None, None),
             (103, prose(3), "en", "web", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_first_stage_keeps_the_rows_that_the_rules_keep(spark):
    docs = documents(spark)
    verdicts = judge_texts(docs, "text", "lang", "source").where("kept").select("doc.doc_id").collect()
    kept = corpus_pipeline.keep_good_texts(spark, docs, "")
    assert kept.schema == docs.schema
    key = str
    assert sorted((r.doc_id for r in kept.collect()), key=key) == sorted((r.doc_id for r in verdicts), key=key)
    assert {100, 101, 102}.isdisjoint(r.doc_id for r in kept.collect())


def test_stages_keep_clean_documents_and_one_of_each_copy(spark):
    docs = documents(spark)
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
        assert docs.columns == documents(spark).columns
    left = docs.collect()
    texts = [r.text for r in left]
    assert len(texts) == len(set(texts))
    assert {prose(i) for i in range(40)} | {prose(500)} == set(texts)
