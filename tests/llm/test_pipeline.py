from __future__ import annotations

import corpus_pipeline
from farebox.sources.files import read_table


def test_stages_keep_the_columns_and_drop_rows(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    result = corpus_pipeline.run(spark, small_dir)
    assert set(docs.columns) < set(result.columns)
    kept = result.count()
    assert 0.5 * docs.count() < kept < docs.count()
    assert result.select("text").distinct().count() == kept
