"""From raw documents to packed training sequences: language, near duplicates, benchmark leaks, secrets, packing.

Each stage takes all that the one before kept. All but the last return the columns that they were given, whatever those
are called. Every stage reads texts of any length whole, and passes an empty table on as an empty table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.contamination import find_contamination
from vitalspark.llm.jobs import RANKS_FILE, TOKENIZER_FILE, read_table
from vitalspark.llm.language import WORD_PATTERN, fit_language_model
from vitalspark.llm.minhash import find_near_duplicates
from vitalspark.llm.packing import pack_documents
from vitalspark.llm.secrets import build_secret_scanner
from vitalspark.llm.tables import deduplicate_by_id, store
from vitalspark.llm.vocabularies import resolve_vocabulary_path
from vitalspark.sources.inputs import fingerprint_input
from vitalspark.sources.results import Results

MIN_LANGUAGE_SCORE = 0.5


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    return docs.join(
        store(excluded_df.select("doc_id").distinct()).hinted(), "doc_id", "anti"
    ).to(docs.schema)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not confidently classified as a labelled language.

    Rows are scored on text only, so duplicates get the same result and nulls in other columns have no effect. A score
    equal to the threshold passes. If there are no labelled documents to train on, every text with a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(WORD_PATTERN))
    low_confidence_df = model.identify(docs).filter(F.col("score") < MIN_LANGUAGE_SCORE)
    rejected_df = store(low_confidence_df.select("doc_id", "text_hash")).hinted()
    hash_matches = F.xxhash64(docs["text"]) == rejected_df["text_hash"]
    return docs.join(
        rejected_df,
        hash_matches & docs["doc_id"].eqNullSafe(rejected_df["doc_id"]),
        "anti",
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id in each near-duplicate cluster. Null and empty texts never count as near duplicates.

    Rows with a null doc_id are dropped. Rows that share a doc_id are deduplicated to one row with the greatest text.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    return _exclude_documents(docs, find_near_duplicates(docs).filter("NOT kept"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``, and all rows with the same doc_id.

    Null and empty texts never match, and rows with a null doc_id are kept.
    """
    return _exclude_documents(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for the modified texts.

    All rows are kept, including duplicates. Null and empty texts, and all other columns, are unchanged.
    """
    redacted = build_secret_scanner(
        spark, resolve_vocabulary_path(RANKS_FILE)
    ).redacted("text")
    n_chars = F.when(redacted != F.col("text"), F.length(redacted)).otherwise(
        F.col("n_chars")
    )
    return docs.withColumns({"text": redacted, "n_chars": n_chars})


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids with their CRC32 checksum and sequence positions. See ``pack_documents`` for edge cases."""
    return pack_documents(docs, resolve_vocabulary_path(TOKENIZER_FILE)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir)).df
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage by name in ``output_dir`` so that a later call can resume.

    A checkpoint is reused as long as its dependencies are unchanged: the upstream stage, its input files, and its
    threshold or vocabulary path. Changing the benchmark therefore reruns neither language ID nor deduplication.
    """
    stage_inputs = {
        "language_id": (
            fingerprint_input(spark, sf_dir, "documents.parquet"),
            MIN_LANGUAGE_SCORE,
        ),
        "decontamination": fingerprint_input(spark, sf_dir, "benchmark.parquet"),
        "secret_scan": resolve_vocabulary_path(RANKS_FILE),
        "packing": resolve_vocabulary_path(TOKENIZER_FILE),
    }
    results = Results(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    upstream = None
    for name, stage in STAGES:
        docs = results.reuse_or_build(
            name,
            (upstream, stage_inputs.get(name)),
            partial(stage, spark, docs, sf_dir),
        )
        upstream = results.latest(name)
    return docs
