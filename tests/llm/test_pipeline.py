"""Tests that every corpus pipeline stage is applied and that clean documents pass through unchanged."""

import gc
import zlib
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from mixlake.llm.queries import TOKENIZER_FILE
from mixlake.llm.tokens import read_tokenizer
from mixlake.session import get_shared_dir
from tests.comparing import collect_rows
from tests.llm.texts import generate_text, table


def write_dataset(spark, output_dir, rows, benchmark_item):
    docs = table(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(f"{output_dir}/documents.parquet")
    table(spark, [(0, benchmark_item)], "item_id").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_item = generate_text(30, 1000)
    clean = {seed: generate_text(60 + seed, seed) for seed in range(60)}
    # The junk texts are deliberately corrupted, and the email address is made up.
    junk = {
        100 + seed: generate_text(60, 100 + seed).replace(" ", "$$$ ")
        for seed in range(10)
    }
    other_rejects = {
        200: clean[1],
        201: clean[2] + " More.",
        202: f"{generate_text(50, 202)} {benchmark_item}",
        203: None,
        204: "",
    }
    pii_template = generate_text(50, 300) + " Ask {} soon."
    rows = [
        *clean.items(),
        *junk.items(),
        *other_rejects.items(),
        (3, clean[3]),
        (300, pii_template.format("jo@example.org")),
    ]
    write_dataset(spark, tmp_path, rows, benchmark_item)
    tokenizer = Tokenizer.from_str(read_tokenizer(TOKENIZER_FILE))
    expected = [
        (doc_id, zlib.crc32(np.array([*tokenizer.encode(text).ids, 0], "<u4")))
        for doc_id, text in {**clean, 300: pii_template.format("[EMAIL]")}.items()
    ]
    assert (
        sorted(
            collect_rows(
                corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids_crc32")
            )
        )
        == expected
    )


def test_drops_long_text_that_repeats_a_benchmark_item(spark, tmp_path):
    benchmark_item = generate_text(30, 1000)
    # The first text is constructed to match the benchmark item at each of its 45,000 word offsets.
    write_dataset(
        spark,
        tmp_path,
        [(1, " ".join([benchmark_item] * 1500)), (2, generate_text(60, 2))],
        benchmark_item,
    )
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert collect_rows(
        corpus_pipeline.keep_uncontaminated(spark, docs, str(tmp_path)).select("doc_id")
    ) == [(2,)]


def test_cleans_up_intermediate_results_and_preserves_input(
    spark, tmp_path, monkeypatch
):
    write_dataset(spark, tmp_path, [(1, "text")], "item")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("unchanged", lambda spark, docs, data_dir: docs)] * 3,
    )
    shared_dir = Path(get_shared_dir(spark))
    existing_paths = set(shared_dir.iterdir())
    result = corpus_pipeline.run(spark, str(tmp_path))
    gc.collect()
    assert len(set(shared_dir.iterdir()) - existing_paths) == 1
    assert (
        collect_rows(result)
        == collect_rows(spark.read.parquet(f"{tmp_path}/documents.parquet"))
        != []
    )


def test_stages_preserve_schema_of_empty_corpus(spark, tmp_path):
    write_dataset(spark, tmp_path, [], generate_text(30, 0))
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, str(tmp_path))
        assert result.dtypes == docs.dtypes and collect_rows(result) == []
