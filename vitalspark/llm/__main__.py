"""Command-line interface that runs one corpus job on a data directory and writes the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from vitalspark.llm import jobs
from vitalspark.session import build_session

JOBS = (
    jobs.language_report,
    jobs.near_duplicates,
    jobs.repeated_passages,
    jobs.embedding_duplicates,
    jobs.embedding_codes,
    jobs.whitened_embeddings,
    jobs.nearest_embeddings,
    jobs.benchmark_leaks,
    jobs.license_report,
    jobs.secret_report,
    jobs.revisited_content,
    jobs.page_articles,
    jobs.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="vitalspark.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        job_parser.add_argument("data_dir", help="folder with the Parquet tables")
        job_parser.add_argument("output_dir", help="new folder for the result")
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
