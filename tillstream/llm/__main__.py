"""Run one corpus operator on a data set and write its result."""

import argparse
import inspect
from collections.abc import Sequence

from tillstream.llm import queries
from tillstream.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="python -m tillstream.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=query.__doc__)
            subparser.add_argument("data_dir", help="a folder with the corpus tables")
            subparser.add_argument(
                "output", help="a new folder for the result, as Parquet"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(start_session({}), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
