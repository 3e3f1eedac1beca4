"""Command-line interface: run one job on a study directory and save its result."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from vitalspark.jobs import (
    analysis,
    beats,
    ingest,
    markers,
    pulse,
    reports,
    segments,
    skin,
    workflow,
)
from vitalspark.session import build_session
from vitalspark.sources.results import Results
from vitalspark.streaming import jobs as streams
from vitalspark.study import Study

JOB_MODULES = (
    ingest,
    markers,
    pulse,
    beats,
    segments,
    reports,
    skin,
    analysis,
    workflow,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vitalspark", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument("data_dir", help="folder with the study's inputs")
        subparser.add_argument("output_dir", help="folder for the results")
        subparser.add_argument(
            "--study",
            type=Path,
            help="TOML file with the constants that differ from the defaults",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, write its result as Parquet under ``tables``, and print the output location."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("vitalspark").setLevel(logging.INFO)

    spark = build_session()
    job = discover_jobs()[args.job]
    study = Study.from_settings(
        tomllib.loads(args.study.read_text(encoding="utf-8")) if args.study else {}
    )
    optional_kwargs = {"study": study, "output_dir": args.output_dir}
    job_kwargs = {
        name: value
        for name, value in optional_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    result_df = job(spark, args.data_dir, **job_kwargs)
    print(
        Results(spark, f"{args.output_dir}/tables").publish(
            args.job, result_df.write.parquet
        )
    )
