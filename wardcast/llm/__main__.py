"""Apply one of the training-data operators to a folder of Parquet tables."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wardcast.llm import queries
from wardcast.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.archived_pages,
        queries.page_texts,
        queries.quality_verdicts,
        queries.quality_scores,
        queries.language_model_scores,
        queries.near_duplicate_groups,
        queries.benchmark_contamination,
        queries.personal_data_spans,
        queries.source_mix,
        queries.formatted_conversations,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query selected on the command line and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="python -m wardcast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="query", metavar="query")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(query).splitlines()[0]
        )
        subparser.add_argument(
            "tables", help="folder that holds each table as NAME.parquet"
        )
        subparser.add_argument("output", help="new folder for the result as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    QUERIES[args.query](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
