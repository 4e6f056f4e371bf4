"""The whole way from documents to packed sequences, on regular, odd and empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playtally.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "empty"])
def test_pipeline(spark, data_dir, scratch, folder):
    tables_dir = f"{data_dir}/{folder}"
    if folder == "empty":
        tables_dir = scratch
        for name in ("documents", "labels"):
            read_table(spark, f"{data_dir}/odd", name).limit(0).write.parquet(f"{scratch}/{name}.parquet")
    docs = read_table(spark, tables_dir, "documents")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, kept, tables_dir).persist()
        assert rows.columns == docs.columns
        # Mixing may take a document for several epochs; every other stage only drops some.
        assert name == "mixing" or rows.count() <= kept.count()
        assert rows.join(kept, "doc_id", "left_anti").where("doc_id is not null").isEmpty()
        kept = rows
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, tables_dir)
    assert packed.where("piece = 0").count() == kept.count() and (folder == "empty") == kept.isEmpty()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").isEmpty()
