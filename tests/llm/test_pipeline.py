"""The corpus pipeline as a whole, and each of its stages on odd and empty input."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from demandcast.llm.packing import END_ID, ROW_TOKENS


def test_all_stages_in_order(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).collect()
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    used = {doc_id for row in rows for doc_id in row.doc_ids}
    assert rows and used <= set(docs) and len(used) > len(docs) / 2
    assert len({" ".join(docs[i].split()) for i in used}) == len(used)  # no exact copies are left
    for row in rows:
        ids = np.frombuffer(row.input_ids, np.uint16)
        assert len(ids) == ROW_TOKENS and set(ids[row.cu_seqlens[-1] :]) <= {END_ID}


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1], ids=lambda x: x if isinstance(x, str) else "")
def test_stages_keep_the_columns_and_clean_rows(spark, small_dir, name, stage):
    rows = [(k, " ".join(f"word{k}x{j}" for j in range(30)), None, "s" if k % 2 else None, 5) for k in range(8)]
    rows += [(None, "a text without any id", "en", "s", None), (20, None, None, None, None), (21, "", "en", "s", 0), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = stage(spark, docs, small_dir)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= set(range(8)) or name == "source weights"
    assert stage(spark, docs.limit(0), small_dir).count() == 0
