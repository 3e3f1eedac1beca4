"""Compare every job that has an exact result with its SQL definition or brute-force implementation.

The edge-case dataset (``awkward``) runs twice: once unchunked, and once with limits low enough to force many chunks.
"""

from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests import brute_force
from tests.support import ResultFutures, assert_same_rows, run_definition
from vitalspark import definitions
from vitalspark.cli import discover_jobs

pytestmark = pytest.mark.runs_ahead

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in definitions.names()]
JOBS_WITH_BRUTE_FORCE = [name for name in JOBS if hasattr(brute_force, name)]
EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)
ITERATIVE_JOBS = {
    "mixed_trial_effects",
    "mixed_task_trauma",
    "mixed_label_session",
    "mixed_satterthwaite_tests",
    "mixed_term_tests",
    "mixed_marginal_means",
    "trial_contrasts",
    "pair_variance_components",
    "participant_intercepts",
    "model_comparison",
    "model_coefficients",
}


@pytest.mark.parametrize("case", ["shared", "awkward", "chunked", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(
    name: str, case: str, outcomes: ResultFutures, folders: dict[str, str]
) -> None:
    assert_same_rows(outcomes[name, case].result(), run_definition(name, folders[case]))


@pytest.mark.parametrize("case", ["shared", "awkward", "chunked"])
@pytest.mark.parametrize("name", JOBS_WITH_BRUTE_FORCE)
def test_job_matches_brute_force(
    name: str, case: str, outcomes: ResultFutures, folders: dict[str, str]
) -> None:
    expected = getattr(brute_force, name)(folders[case])
    assert_same_rows(
        outcomes[name, case].result(),
        expected,
        tolerance=1e-4 if name in ITERATIVE_JOBS else 1e-9,
    )


@pytest.mark.parametrize("case", ["empty"])
@pytest.mark.parametrize("name", JOBS_WITH_BRUTE_FORCE)
def test_job_handles_empty_input(name: str, case: str, outcomes: ResultFutures) -> None:
    n_variable_pairs = 36 if name == "baseline_correlation_tests" else 0
    assert outcomes[name, case].result().num_rows == n_variable_pairs


@pytest.mark.parametrize("case", ["empty"])
@pytest.mark.parametrize("name", EXPECTED_COLUMNS)
def test_job_output_matches_published_schema(
    name: str, case: str, outcomes: ResultFutures
) -> None:
    schema = from_arrow_schema(outcomes[name, case].result().schema)
    assert (
        ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)
        == EXPECTED_COLUMNS[name]
    )
