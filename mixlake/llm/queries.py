"""``query(spark, data_dir)`` entry points that run each operator on a full dataset with production settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, crc32, sha2, size

from mixlake.llm import personal_data, secrets
from mixlake.llm.decontamination import find_benchmark_items
from mixlake.llm.language import fit_language_model, identify_language
from mixlake.llm.near_duplicates import near_duplicate_groups
from mixlake.llm.neighbours import find_nearest_neighbours
from mixlake.llm.packing import pack_pieces, tokenize_pieces
from mixlake.llm.quality import fit_quality_model, score_quality
from mixlake.llm.repeats import remove_repeats
from mixlake.llm.spans import format_spans
from mixlake.llm.tables import read_corpus_table
from mixlake.llm.tokens import read_tokenizer
from mixlake.llm.toxicity import fit_toxicity_model, score_toxicity
from mixlake.operators.frames import aggregate, with_columns, project

TOKENIZER_FILE = "word_bpe_49k.json"


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def _build_span_report(
    scanned: DataFrame, base: Column, base_kinds: Sequence[str], kinds: Sequence[str]
) -> DataFrame:
    """Summarise each document: per-kind counts and a digest of the ``base`` spans, plus all spans and their count."""
    counts = [
        size("base") - size(array_remove("base.kind", kind)) for kind in base_kinds
    ]
    return scanned.withColumn("base", base).select(
        "doc_id",
        *(
            count.cast("bigint").alias(f"n_{kind}")
            for count, kind in zip(counts, base_kinds, strict=True)
        ),
        sha2(format_spans(col("base"), kinds), 256).alias("base_sha256"),
        format_spans(col("spans"), kinds).alias("spans"),
        size("spans").cast("bigint").alias("n_spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is retained after deduplication."""
    return near_duplicate_groups(_read_texts(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count and IDs, and maximum similarity."""
    docs = _read_texts(spark, data_dir)
    matches = find_benchmark_items(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    per_doc = aggregate(
        matches,
        ["doc_id"],
        items="sort_array(collect_list(item_id))",
        similarity="max(similarity)",
    )
    return project(
        docs.join(per_doc, "doc_id", "left"),
        "doc_id",
        contaminated="items IS NOT NULL",
        n_items="bigint(coalesce(array_size(items), 0))",
        similarity="coalesce(similarity, 0D)",
        items="coalesce(array_join(CAST(items AS array<string>), ','), '')",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document. Base spans match known patterns; entropy-based detection adds the rest."""
    pattern_spans = F.filter(
        "spans", lambda span: span["kind"].isin(*secrets.PATTERN_KINDS)
    )
    return _build_span_report(
        secrets.scan_secrets(_read_texts(spark, data_dir)),
        pattern_spans,
        secrets.PATTERN_KINDS,
        secrets.KINDS,
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document. Base spans pass strict validation; the classifier adds the rest."""
    docs = _read_texts(spark, data_dir)
    scanned = personal_data.scan_personal_data(
        docs, personal_data.fit_span_classifier(docs)
    )
    strict_spans = F.filter("spans", lambda span: span["strict"])
    return _build_span_report(
        scanned, strict_spans, personal_data.STRICT_KINDS, personal_data.KINDS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and ``kept`` flag, using a model trained without labelled data."""
    docs = _read_texts(spark, data_dir)
    return score_quality(docs, fit_quality_model(docs)).drop("text")


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each piece a sequence and offset. A checksum replaces the token IDs to avoid storing or shuffling them."""
    pieces = tokenize_pieces(docs, read_tokenizer(TOKENIZER_FILE))
    return pack_pieces(with_columns(pieces, ids_crc32="crc32(ids)").drop("ids"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for packing all documents into 2048-token sequences."""
    return build_packing_plan(_read_texts(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the labels of the 20% ``held_out`` split from training."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", _in_fold(0, 5))
    train_labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~_in_fold(0, 5))
        .select("doc_id", "toxic")
    )
    return score_toxicity(docs, fit_toxicity_model(docs, labels=train_labels)).drop(
        "text"
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's coverage by repeated 200-byte substrings, with a digest of the remaining bytes."""
    return project(
        remove_repeats(_read_texts(spark, data_dir)),
        "doc_id",
        "n_bytes",
        n_removed="n_bytes - length(kept)",
        n_spans="bigint(size(spans))",
        kept_sha256="sha2(kept, 256)",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose ID is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))
