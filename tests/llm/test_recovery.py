"""Tests that results are unchanged when tasks fail partway and are retried, as happens after executor loss."""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tests.support import get_shared_data_dir
from vitalspark.llm import jobs
from vitalspark.llm.codebooks import fit_codebooks
from vitalspark.llm.embeddings import find_similar_vectors
from vitalspark.llm.language import fit_language_model
from vitalspark.llm.minhash import find_near_duplicates
from vitalspark.llm.packing import pack_documents
from vitalspark.llm.repeats import remove_repeats
from vitalspark.llm.search import top_inner_products
from vitalspark.llm.tables import store
from vitalspark.llm.vectors import quantize
from vitalspark.llm.vocabularies import resolve_vocabulary_path
from vitalspark.llm.whitening import fit_whitening

OPERATORS = {
    "near duplicates": find_near_duplicates,
    "repeats": remove_repeats,
    "language": lambda docs_df: fit_language_model(docs_df).identify(docs_df),
    "packing": partial(
        pack_documents, tokenizer_path=resolve_vocabulary_path(jobs.TOKENIZER_FILE)
    ),
}
QUANTIZED_VECTOR_OPERATORS = {
    "codes": lambda vectors_df: vectors_df.select(
        "vec_id", fit_codebooks(vectors_df).encode("vector")
    ),
    "whitening": lambda vectors_df: vectors_df.select(
        "vec_id", fit_whitening(vectors_df, 2).apply("vector").deviation
    ),
    "search": lambda vectors_df: top_inner_products(vectors_df, vectors_df),
}


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, making every task that reads them fail at the end of its first attempt."""

    def inject_failure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("stopped on purpose")

    return df.mapInArrow(inject_failure, df.schema)


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_document_operators_recover_from_task_failures(
    spark: SparkSession, operator: Callable[[DataFrame], DataFrame]
) -> None:
    docs_df = store(
        jobs.read_table(spark, get_shared_data_dir("sf0.001"), "documents").repartition(
            3
        )
    ).df
    assert sorted(operator(fail_first_attempt(docs_df)).collect()) == sorted(
        operator(docs_df).collect()
    )


def test_find_similar_vectors_recovers_from_task_failures(spark: SparkSession) -> None:
    embeddings_df = jobs.read_table(
        spark, get_shared_data_dir("sf0.001"), "embeddings"
    ).select("vec_id", "embedding")
    scaled_df = embeddings_df.selectExpr(
        "-1 - vec_id", "transform(embedding, value -> 2 * value)"
    )
    vectors_df = store(embeddings_df.union(scaled_df).repartition(3)).df
    actual = find_similar_vectors(fail_first_attempt(vectors_df)).collect()
    assert len(actual) == vectors_df.count()
    assert all(
        (row.n_links, row.component_id) == (1, min(row.vec_id, -1 - row.vec_id))
        for row in actual
    )


@pytest.mark.parametrize(
    "operator", QUANTIZED_VECTOR_OPERATORS.values(), ids=QUANTIZED_VECTOR_OPERATORS
)
def test_quantized_vector_operators_recover_from_task_failures(
    spark: SparkSession, operator: Callable[[DataFrame], DataFrame]
) -> None:
    embeddings_df = jobs.read_table(spark, get_shared_data_dir("sf0.001"), "embeddings")
    vectors_df = store(
        embeddings_df.select(
            "vec_id", quantize("embedding", 256).alias("vector")
        ).repartition(2)
    ).df
    assert (
        sorted(operator(fail_first_attempt(vectors_df)).collect())
        == sorted(operator(vectors_df).collect())
        != []
    )
