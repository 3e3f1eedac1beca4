"""Jobs that run each corpus operator on a full table in a data directory and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.codebooks import fit_codebooks
from vitalspark.llm.contamination import find_contamination
from vitalspark.llm.embeddings import find_similar_vectors
from vitalspark.llm.language import fit_language_model
from vitalspark.llm.licenses import BASE_RULES, read_rules, scan_licenses
from vitalspark.llm.minhash import find_near_duplicates
from vitalspark.llm.packing import pack_documents
from vitalspark.llm.repeats import remove_repeats
from vitalspark.llm.revisits import resolve_revisits
from vitalspark.llm.search import top_inner_products
from vitalspark.llm.secrets import SECRET_FORMATS, build_secret_scanner
from vitalspark.llm.tables import store
from vitalspark.llm.templates import infer_templates, extract_articles
from vitalspark.llm.vectors import is_finite, quantize
from vitalspark.llm.vocabularies import resolve_vocabulary_path
from vitalspark.llm.whitening import fit_whitening
from vitalspark.operators.groups import skew_safe_left_join

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document chunk's position in the 1,024-token training sequences, with a checksum of its token ids."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"),
        resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    return extract_articles(pages, infer_templates(pages)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's link count at cosine similarity >= 0.95, its cluster, and whether it is kept."""
    return find_similar_vectors(read_table(spark, data_dir, "embeddings"))


def _load_quantized_vectors(
    spark: SparkSession, data_dir: str, scale: int, *extra_columns: str, offset: int = 0
) -> DataFrame:
    """Load the vec_id, quantized ``vector`` and extra columns of each finite embedding, materialized for reuse."""
    finite_embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_finite("embedding")
    )
    return store(
        finite_embeddings.select(
            "vec_id",
            quantize("embedding", scale, offset).alias("vector"),
            *extra_columns,
        )
    ).df


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each finite embedding as a four-byte code, with its reconstruction error and the total for its label.

    Errors are squared distances on a 1/1024 grid. Rows with a null label form their own group.
    """
    vectors = _load_quantized_vectors(spark, data_dir, 1024, "label")
    codebooks = fit_codebooks(vectors)
    encoded = store(
        vectors.select("vec_id", "label", F.inline(F.array(codebooks.encode("vector"))))
    ).df
    label_error = F.when(F.count("error") == F.count("*"), F.try_sum("error")).alias(
        "label_error"
    )
    return skew_safe_left_join(
        encoded, encoded.groupBy("label").agg(label_error), ["label"]
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, n_components: int = 16
) -> DataFrame:
    """Return each finite embedding's leading whitened components, one per row, with fit diagnostics.

    Vectors are quantized to a 1/64 grid and offset by one million steps. ``n`` is the number of distinct vectors.
    """
    vectors = _load_quantized_vectors(spark, data_dir, 64, offset=1_000_000)
    model = fit_whitening(vectors, n_components)
    whitened = vectors.select("vec_id", F.inline(F.array(model.apply("vector"))))
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.centre.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        F.lit(model.identity_error).alias("identity_error"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` matches by inner product, on a 1/256 grid, for each vec_id divisible by ``query_every``."""
    vectors = _load_quantized_vectors(spark, data_dir, 256)
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def revisited_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each "not modified" crawl record to its headers and payload, or report why it cannot be resolved."""
    return resolve_revisits(read_table(spark, data_dir, "crawl_records"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, with the matched item and the amount of overlap."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier spans of 100+ bytes, with a hash of the remaining content."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels, with the highest confidence as its score.

    Base rule matches are counted, and their labels listed, even when a more specific rule overrides them.
    ``resolved_labels`` includes only unsuppressed detections.
    """
    rules = read_rules()
    scanned = read_table(spark, data_dir, "documents").select(
        "doc_id", F.inline(F.array(scan_licenses("text", rules)))
    )
    base_matches = F.filter(
        "detections",
        lambda detection: detection.priority >= len(rules) - len(BASE_RULES),
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection.suppressed)

    def format_labels(detections: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(detections.label)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches.start).cast("long").alias("first_word"),
        F.array_max(base_matches.start).cast("long").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.concat(base_matches, unsuppressed)).alias("labels"),
        F.coalesce(
            F.array_max(F.concat(base_matches, unsuppressed).confidence), F.lit(0.0)
        ).alias("score"),
        format_labels(unsuppressed).alias("resolved_labels"),
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents")
    predictions = fit_language_model(docs.filter(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether it is kept."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def secret_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's secrets as ``kind:start:end`` spans, with counts and a hash of those in known formats."""
    scanner = build_secret_scanner(
        spark, resolve_vocabulary_path(RANKS_FILE, tokenizer_dir)
    )
    scanned = read_table(spark, data_dir, "documents").select(
        "doc_id", scanner.findings("text").alias("findings")
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return F.array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_FORMATS
        ),
        F.sha2(format_spans(filter_by_kind(*SECRET_FORMATS)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )
