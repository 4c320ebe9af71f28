"""Run a corpus query by name: ``python -m hirelens.llm QUERY --source FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from hirelens.llm import queries
from hirelens.session import build_session
from hirelens.sources import files

QUERIES = (
    queries.document_quality,
    queries.documents_without_boilerplate,
    queries.near_duplicate_components,
    queries.near_duplicate_counts,
    queries.benchmark_contamination,
    queries.packed_documents,
    queries.language_model_scores,
    queries.repeated_passages,
    queries.document_fingerprints,
    queries.page_articles,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in ``argv`` and write its result to a new folder as Parquet."""
    parser = argparse.ArgumentParser("hirelens.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--source",
            required=True,
            metavar="FOLDER",
            help="the folder that holds the tables",
        )
        subparser.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="a new folder for the result",
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"hirelens {args.query.__name__}")
    files.publish(spark, args.output, args.query(spark, args.source).write.parquet)


if __name__ == "__main__":
    main()
