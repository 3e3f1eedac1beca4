"""Tests for the corpus pipeline stages on known good and bad documents. All texts and the credential are synthetic."""

import shutil
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import generate_text, table
from vitalspark.llm import jobs
from vitalspark.llm.__main__ import main
from vitalspark.llm.tables import store
from vitalspark.llm.vocabularies import resolve_vocabulary_path
from vitalspark.sources.results import Results

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ALPHABETS = {"north": "abcdef", "south": "mnopqr"}
BENCHMARK_ITEM = generate_text("item", 20, ALPHABETS["north"])
CLEAN_DOCS = {
    doc_id: generate_text(
        doc_id, 20_000 if doc_id == 3 else 200, [*ALPHABETS.values()][doc_id % 2]
    )
    for doc_id in range(12)
}
BAD_DOCS_BY_STAGE = {
    "language_id": {
        20: None,
        21: "",
        22: "1 2 3",
        23: "再確認 再確認",
        24: generate_text(0, 50, "stuvwxyz"),
    },
    "near_dedup": {
        30: CLEAN_DOCS[0],
        31: CLEAN_DOCS[2].upper() + " abc",
        None: generate_text("no id", 50, ALPHABETS["north"]),
    },
    "decontamination": {
        40: f"{generate_text(40, 900, ALPHABETS['north'])} {BENCHMARK_ITEM}"
    },
}
TEXT_WITH_SECRET = (
    f"{generate_text(50, 100, ALPHABETS['north'])} password = hunter2hunter2"
)
EXPECTED_DOCS = CLEAN_DOCS | {
    50: TEXT_WITH_SECRET.replace("hunter2hunter2", "[SECRET]")
}


@pytest.fixture(scope="module")
def folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, [*ALPHABETS][doc_id % 2], "crawl", len(text))
        for doc_id, text in (CLEAN_DOCS | {50: TEXT_WITH_SECRET}).items()
    ]
    rows += [
        rows[1],
        *(
            (doc_id, text, None, None, None)
            for bad_docs in BAD_DOCS_BY_STAGE.values()
            for doc_id, text in bad_docs.items()
        ),
    ]
    table(spark, rows, DOCUMENT_SCHEMA).write.parquet(f"{path}/documents.parquet")
    table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_removes_only_expected_documents(
    spark: SparkSession, folder: str
) -> None:
    docs_df = jobs.read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = store(stage(spark, docs_df, folder)).df
        assert output_df.dtypes == docs_df.dtypes
        removed_ids = {row.doc_id for row in docs_df.collect()} - {
            row.doc_id for row in output_df.collect()
        }
        assert removed_ids == set(BAD_DOCS_BY_STAGE.get(name, ()))
        docs_df = output_df
    expected = [
        (doc_id, text, len(text), "extra") for doc_id, text in EXPECTED_DOCS.items()
    ]
    assert (
        sorted(docs_df.select("doc_id", "text", "n_chars", "score").collect())
        == expected
    )


def test_packed_output_decodes_to_retained_documents(
    spark: SparkSession, folder: str
) -> None:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(jobs.TOKENIZER_FILE))
    tokens_by_doc = (
        corpus_pipeline.run(spark, folder)
        .toPandas()
        .sort_values("start")
        .groupby("doc_id")["ids"]
        .agg(b"".join)
    )
    assert {
        doc_id: tokenizer.decode(np.frombuffer(token_bytes, "<u4")[:-1].tolist())
        for doc_id, token_bytes in tokens_by_doc.items()
    } == EXPECTED_DOCS


def test_resume_reruns_only_stages_with_changed_input(
    spark: SparkSession, folder: str, tmp_path: Path, monkeypatch: pytest.MonkeyPatch
) -> None:
    def raise_interrupted(*_: object) -> None:
        raise InterruptedError

    corpus_dir = str(shutil.copytree(folder, tmp_path / "corpus"))
    output_dir = str(tmp_path / "stages")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(corpus_pipeline, "pack_documents", raise_interrupted)
        corpus_pipeline.run_resumable(spark, corpus_dir, output_dir)
    new_item = " ".join(CLEAN_DOCS[4].split()[50:80])
    table(spark, [(2, new_item)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet", "append"
    )

    packed_df = corpus_pipeline.run_resumable(spark, corpus_dir, output_dir)
    assert {row.doc_id for row in packed_df.collect()} == set(EXPECTED_DOCS) - {4}
    assert sorted(
        corpus_pipeline.run_resumable(spark, corpus_dir, output_dir).collect()
    ) == sorted(packed_df.collect())
    assert [
        Results(spark, output_dir).latest(name).number
        for name, _ in corpus_pipeline.STAGES
    ] == [1, 1, 2, 2, 1]


def test_language_filter_without_labels_keeps_texts_containing_letters(
    spark: SparkSession,
) -> None:
    docs_df = table(
        spark, [(1, "word", None, None, 4), (2, "42", None, None, 2)], DOCUMENT_SCHEMA
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs_df, "").collect()
    ] == [1]


def test_language_score_threshold_is_inclusive(spark: SparkSession) -> None:
    # The word is equally frequent in both languages, so its score is exactly 0.5.
    rows = [
        (1, "both", "north"),
        (2, "both", "south"),
        (2, "both zzz", None),
        (None, "both", None),
        (None, "", None),
    ]
    docs_df = table(
        spark, [(*row, None, None) for row in rows], DOCUMENT_SCHEMA
    ).withColumn("text_hash", F.lit("extra"))
    actual = (
        corpus_pipeline.keep_known_languages(spark, docs_df, "")
        .select("doc_id", "text")
        .collect()
    )
    assert Counter(actual) == Counter([(1, "both"), (2, "both"), (None, "both")])


def test_empty_input_returns_no_rows(spark: SparkSession, tmp_path: Path) -> None:
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "name", ["near_dedup", "decontamination", "secret_scan", "packing"]
)
def test_downstream_stages_handle_edge_case_rows_in_isolation(
    spark: SparkSession, folder: str, name: str
) -> None:
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [(1, None), (2, ""), (3, "a"), (3, "a"), (None, None)]
    ]
    id_counts = Counter(
        row.doc_id
        for row in stage(spark, table(spark, rows, DOCUMENT_SCHEMA), folder).collect()
    )
    assert id_counts == Counter(
        [1, 2, 3] if name in ("near_dedup", "packing") else [1, 2, 3, 3, None]
    )


def test_cli_writes_job_output(
    spark: SparkSession, folder: str, tmp_path: Path
) -> None:
    main(["benchmark_leaks", folder, str(tmp_path / "leaks")])
    assert spark.read.parquet(str(tmp_path / "leaks")).select(
        "doc_id", "item_id"
    ).collect() == [(40, 1)]
