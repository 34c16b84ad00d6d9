"""The corpus pipeline from documents to packed sequences, on the smallest test tables."""

from __future__ import annotations

import corpus_pipeline
from tradeflow.llm.jobs import table


def test_stages_keep_columns_and_hand_on_their_rows(spark, small_dir):
    docs = table(spark, small_dir, "documents")
    sizes = [docs.count()]
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, small_dir)
        assert kept.columns == docs.columns
        sizes.append(kept.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > sizes[0] / 3
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.select("doc_id").distinct().count() == sizes[-1]
