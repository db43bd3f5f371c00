"""Corpus preprocessing pipeline, from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory, and processes the full output of
the previous stage. Every stage except the last preserves the input columns. The first stage drops texts that are null
or contain no words, and the second drops duplicate rows. An empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from mixlake.llm.decontamination import drop_contaminated
from mixlake.llm.near_duplicates import drop_near_duplicates
from mixlake.llm.personal_data import fit_span_classifier, redact_personal_data
from mixlake.llm.quality import drop_low_quality, fit_quality_model
from mixlake.llm.queries import build_packing_plan
from mixlake.llm.tables import read_corpus_table
from mixlake.session import IterativeMaterializer


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(docs, fit_quality_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain an item from the dataset's benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII with placeholders such as ``[EMAIL]``, and recompute ``n_chars`` if present."""
    redacted = redact_personal_data(docs, fit_span_classifier(docs))
    return (
        redacted.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their segments into 2048-token sequences."""
    return build_packing_plan(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared directory.

    Each output is deleted once the next is complete, so at most two are stored at a time.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    materializer = IterativeMaterializer()
    for _, stage in STAGES:
        docs = materializer.store(stage(spark, docs, sf_dir))
    return docs
