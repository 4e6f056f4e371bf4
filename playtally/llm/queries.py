"""Jobs over the text tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm.fill_in_middle import fill_in_middle, restore_text
from playtally.llm.jaccard_join import near_duplicate_components
from playtally.llm.language_id import fit_language_model, in_held_out_fifth, with_language
from playtally.llm.line_rules import document_verdicts
from playtally.llm.page_text import with_main_text
from playtally.llm.phrase_fingerprint import edited_fingerprints
from playtally.llm.sequence_packing import pack_documents
from playtally.llm.source_mixing import length_domain, mix_documents
from playtally.llm.text_classifiers import (
    fit_quality_model,
    fit_toxicity_model,
    is_held_out,
    with_quality_score,
    with_toxicity_score,
)
from playtally.llm.storage import materialize
from playtally.llm.web_archives import assemble_captures, read_records, resolve_revisits, write_archives
from playtally.session import work_dir
from playtally.sources.tables import read_table

# Target shares of the training mix; sources weigh by their size.
MIX_WEIGHTS = {"domain": {"brief": 1, "standard": 6, "long": 3}, "lang": {"en": 5, "de": 2, "fr": 2, "es": 2}}


def near_identical_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of documents whose sets of three-word shingles overlap by nine tenths."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicate_components(docs, width=3, percent=90).drop("row_key")


def _verdicts(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from a model fitted on labels outside the held-out third."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return _verdicts(with_quality_score(docs.select("doc_id", "text"), fit_quality_model(docs, labels)), 0.5)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model fitted on labels outside the held-out third."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return _verdicts(with_toxicity_score(docs.select("doc_id", "text"), fit_toxicity_model(docs, labels)), 0.7)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    return document_verdicts(read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents chosen to the target mix, one row per document and epoch."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "source", "text")
    return mix_documents(docs, MIX_WEIGHTS).select("doc_id", length_domain(F.col("text")).alias("domain"), "lang", "source", "epoch")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, its edited text and their likeness."""
    return edited_fingerprints(read_table(spark, tables_dir, "documents"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return with_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and read their captures back."""
    path = work_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    captures = assemble_captures(read_records(spark, path)).withColumn("response", F.col("response").dropFields("payload", "uri"))
    captures = materialize(captures.select("response", "metadata"), "captures")
    return resolve_revisits(captures).select("page_id", "response.payload_bytes", "response.payload_digest", "response.record_type", "refers_to")


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document is cut for fill-in-the-middle training, with digests of the output and of the text restored from it."""
    cut = fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    restored = restore_text(F.col("output"), F.col("form"))
    digests = [F.sha2(c.cast("binary"), 256).alias(name) for c, name in ((F.col("output"), "output_sha256"), (restored, "restored_sha256"))]
    return cut.select("doc_id", F.col("n_chars").alias("n"), "form", "prefix_chars", "middle_chars", *digests)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, from a model fitted on those outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_language_model(docs.where(~in_held_out_fifth()))
    return with_language(docs.select("doc_id", "text"), model).select("doc_id", in_held_out_fifth().alias("held_out"), "lang_pred", "score")
