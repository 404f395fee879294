from __future__ import annotations

import os

import pytest
from invented import sentence

import corpus_pipeline

pytestmark = pytest.mark.skipif(
    not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no folder of tokenizers")


def test_every_stage_takes_effect(spark, odd_documents, scratch_dir):
    # Made up for the test: invented insults, and a passage of an invented benchmark.
    toxic = [(100 + i, sentence(700 + i, 40) + " grumblefoot") for i in range(60)]
    clean = [(200 + i, sentence(800 + i, 40)) for i in range(60)]
    item = sentence(99, 30)
    more = [(300, sentence(900, 20) + " " + item), (301, sentence(901, 60)), (302, sentence(901, 60))]
    extra = spark.createDataFrame(toxic + clean + more, "doc_id long, text string")
    odd_documents.unionByName(extra, allowMissingColumns=True).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(
        [(i, 1, 1) for i, _ in toxic] + [(i, 1, 0) for i, _ in clean],
        "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        f"{scratch_dir}/benchmark.parquet")

    rows = corpus_pipeline.run(spark, scratch_dir)
    ids = {r.doc_id for r in rows.collect()}
    assert not {i for i, _ in toxic} & ids
    assert len({i for i, _ in clean} & ids) >= 57
    assert 300 not in ids and 301 in ids and 302 not in ids
    assert set(rows.columns) == set(odd_documents.columns)
