"""Command-line interface for the corpus queries: ``python -m beatbook.llm --help``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from beatbook.llm import queries
from beatbook.session import build_session

COMMANDS = (
    queries.toxicity_scores,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.secret_spans,
    queries.quality_verdicts,
    queries.language_model_scores,
    queries.rendered_chats,
    queries.token_round_trip,
    queries.packed_sequences,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query on a directory of tables and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        "beatbook.llm", description="Corpus preparation on Spark."
    )
    parser.add_argument(
        "--master", help="a Spark master, unless spark-submit provides one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="the folder of the tables")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")

    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    options.query(spark, options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
