"""From raw documents to packed training sequences, in five stages.

Each stage takes what its predecessor kept, written as Parquet and read again:

1. quality rules: short, repetitive and boilerplate documents go, the others lose boilerplate lines;
2. toxicity: documents that the model finds toxic go;
3. near duplicates: one document of each group stays;
4. mixing: documents are chosen to the target weights, some for two epochs;
5. packing: every chosen document is placed in sequences of 4096 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm.jaccard_join import one_of_each_group
from playtally.llm.line_rules import keep_good_documents
from playtally.llm.queries import MIX_WEIGHTS
from playtally.llm.sequence_packing import pack_documents
from playtally.llm.source_mixing import mix_documents
from playtally.llm.storage import materialize
from playtally.llm.text_classifiers import fit_toxicity_model, with_toxicity_score
from playtally.sources.tables import read_table

MAX_TOXICITY = 0.7


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    kept = keep_good_documents(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    model = fit_toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    return with_toxicity_score(docs, model, score_col="_toxicity").where(f"_toxicity < {MAX_TOXICITY}").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return one_of_each_group(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mix_documents(docs, MIX_WEIGHTS).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
