"""Run one of the training-data queries on a folder of tables, and store or show its result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from coldhaul.llm import queries
from coldhaul.session import build_session

QUERIES = (
    queries.document_languages,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.boilerplate_lines,
    queries.repeated_passages,
    queries.near_duplicates,
    queries.source_mix,
    queries.packed_sequences,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m coldhaul.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--data", required=True, help="folder with the <table>.parquet files"
        )
        subparser.add_argument("--target", help="new Parquet folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    result_df = args.query(
        spark or build_session(f"coldhaul-{args.query.__name__}"), args.data
    )
    if args.target:
        result_df.write.parquet(args.target)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
