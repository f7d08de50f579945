"""Run one ready-made corpus query and write its result to a new Parquet folder."""

import argparse
import inspect
from collections.abc import Sequence

from tagtide.llm import queries
from tagtide.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI, exposing each public function in ``queries`` as a subcommand."""
    parser = argparse.ArgumentParser(prog="tagtide.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=query.__doc__)
            subparser.add_argument(
                "dataset",
                help="folder with documents.parquet, pages.parquet or embeddings.parquet",
            )
            subparser.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(args.master), args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()
