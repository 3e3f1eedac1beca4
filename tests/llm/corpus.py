"""Small test corpora and reference implementations shared by the operator tests. All texts are synthetic."""

import math
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_shared_data_dir
from vitalspark import llm
from vitalspark.models.coefficients import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "id start length count word hash item position score kept n_rows _rows _salt row template host".split()
CONFLICTING_COLUMN_NAMES += (
    "part code error whitened cell block floor rank is_query".split()
)
EDGE_CASE_TEXTS = [None, "", " \t\n", "7", "\0", "İ ß 😀 é́ 再確認 x"]
# (vec_id, embedding, label) rows: typical vectors, a duplicate, zeros, quantization boundaries and invalid vectors.
EDGE_CASE_EMBEDDINGS = [
    *(
        (10 * i, [math.sin(i * dim**2 + 1) for dim in range(8)], i % 3 or None)
        for i in range(300)
    ),
    (-50, [math.sin(1)] * 8, 1),
    (-100, [0.0, -0.0] * 4, 1),
    (-150, [-1e-30, 1e-30, -0.5, 0.5] * 2, None),
    *(
        (-200 - 50 * i, [0.5] * 7 + [value], 2)
        for i, value in enumerate([None, math.nan, math.inf, -math.inf])
    ),
    (-400, None, 7),
]


def generate_text(
    seed: object, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate ``n_words`` random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose name collisions in operators."""
    df = create_small_dataframe(spark, list(rows), schema).repartition(3)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def create_vectors_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "vec_id long, vector array<long>")


def write_embeddings(data_dir: Path, rows: Sequence[tuple]) -> str:
    """Write the rows to ``embeddings.parquet`` in ``data_dir`` and return the directory path."""
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    )
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), data_dir / "embeddings.parquet"
    )
    return str(data_dir)


def load_quantized_embeddings(data_dir: str, scale: int) -> dict[int, list[int]]:
    """Load the finite embeddings in ``data_dir``, multiplied by ``scale`` and floored, ordered by ID."""
    embeddings = {
        row["vec_id"]: row["embedding"]
        for row in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    }
    finite_ids = (
        vec_id
        for vec_id in sorted(embeddings)
        if embeddings[vec_id] is not None
        and np.isfinite(np.array(embeddings[vec_id], float)).all()
    )
    return {
        vec_id: [math.floor(scale * value) for value in embeddings[vec_id]]
        for vec_id in finite_ids
    }


def evaluate_expression(
    spark: SparkSession, expression: Column, texts: Sequence[str | None]
) -> list:
    """Evaluate an expression on the ``text`` column and return the results in input order."""
    return [
        row[1]
        for row in sorted(
            create_documents_df(spark, enumerate(texts))
            .select("doc_id", expression)
            .collect()
        )
    ]


def with_edge_case_rows(texts: Sequence[str]) -> list[tuple]:
    """Number the texts and edge-case texts from -1, then append a duplicate row, duplicate IDs and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], start=-1))
    return [*rows, rows[0], (rows[1][0], ""), (rows[1][0], None), (None, texts[0])]


def deduplicate_by_id(rows: Iterable[Sequence]) -> dict[int, str]:
    """Return the lexicographically greatest text for each non-null ID, ordered by ID."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def compute_component_ids(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def run_sql(query_name: str, scale_factor: str = "sf0.001") -> pa.Table:
    """Run the named reference query from the subpackage's ``sql`` directory in DuckDB."""
    with duckdb.connect(config={"temp_directory": "", "threads": 2}) as conn:
        for view in ("documents", "embeddings"):
            conn.read_parquet(
                f"{get_shared_data_dir(scale_factor)}/{view}.parquet"
            ).create_view(view)
        return conn.sql(
            (Path(llm.__file__).parent / "sql" / f"{query_name}.sql").read_text()
        ).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
