"""Runs one corpus operator with its production settings and writes the result as Parquet."""

import argparse
from collections.abc import Sequence

from leadloom.llm import queries
from leadloom.session import build_session

JOBS = (
    queries.source_mixture,
    queries.archive_round_trip,
    queries.toxicity_scores,
    queries.nearest_embeddings,
    queries.page_main_texts,
    queries.quality_scores,
    queries.simhash_groups,
    queries.texts_without_boilerplate,
    queries.language_model_scores,
    queries.benchmark_contamination,
    queries.repeated_passage_removals,
    queries.spelling_variants,
    queries.repaired_conversations,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="leadloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.add_argument(
            "--tables", required=True, help="folder of the input Parquet tables"
        )
        command.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        command.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
