"""The corpus pipeline from end to end over made-up documents with odd rows."""

from collections import Counter

import corpus_pipeline
from tests.llm.rows import documents
from voltscope.llm import near_duplicates, quality_rules


def test_stages_keep_good_texts_once_and_in_order(spark, scratch):
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["quality_rules", "line_dedup", "near_duplicates", "source_mixing", "bpe"]
    rows = [(doc_id, text, "en" if i % 5 else None, source, len(text or "")) for i, (doc_id, text, source, *_) in enumerate(documents())]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{scratch}/documents.parquet")

    left = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        now = stage(spark, left, scratch)
        assert now.columns == docs.columns
        assert not Counter(r.doc_id for r in now.collect()) - Counter(r.doc_id for r in left.collect()), name
        if name == "quality_rules":
            rejected = {r.doc_id for r in quality_rules.document_quality(spark, scratch).where("not kept").collect()}
            assert rejected and not rejected & {r.doc_id for r in now.collect()}
        left = now
    groups = near_duplicates.near_duplicate_groups(left).groupBy("component_id").count().where("count > 1")
    assert groups.count() == 0

    kept = {r.doc_id for r in left.collect()}
    tokens = corpus_pipeline.run(spark, scratch).collect()
    assert tokens and {r.doc_id for r in tokens} <= kept and all(r.n_tokens > 0 for r in tokens)


def test_an_empty_table_goes_through(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
