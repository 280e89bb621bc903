"""The corpus pipeline from documents to tokens."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from payfacts.llm.byte_bpe import decode
from payfacts.llm.queries import rank_lines


def test_stages_keep_the_columns_of_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] >= sizes[2] >= sizes[3] > 0
    result = corpus_pipeline.run(spark, small_dir)
    assert result.columns == ["doc_id", "n_tokens", "ids", "offsets"]
    assert result.count() == sizes[4]
    texts = decode(result, rank_lines()).select("doc_id", F.decode("decoded", "UTF-8").alias("text"))
    assert sorted(map(tuple, texts.collect())) == sorted(map(tuple, docs.select("doc_id", "text").collect()))
