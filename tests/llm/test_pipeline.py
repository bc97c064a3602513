"""The whole pipeline on a small corpus."""

import os

import corpus_pipeline


def test_pipeline_keeps_columns_and_encodes(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*documents.columns, "piece_ids", "n_pieces"]
    ids = {r["doc_id"] for r in result.select("doc_id").collect()}
    assert 20 < len(ids) <= documents.count()
