"""``python -m keyloom.llm NAME DATA OUTPUT``: run a predefined query and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from keyloom.llm import queries
from keyloom.session import build_session
from keyloom.workspace import scratch_scope

QUERY_FUNCTIONS = [
    queries.pii_sanitisation,
    queries.bpe_round_trip,
    queries.benchmark_decontamination,
    queries.line_dedup,
    queries.jaccard_join,
    queries.license_scan,
    queries.html_extraction,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.exact_dedup,
]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="keyloom.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in QUERY_FUNCTIONS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "data", help="folder with one NAME.parquet for each table"
        )
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.set_defaults(run=query)
    args = parser.parse_args(argv)
    with scratch_scope():
        args.run(spark or build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
