"""``python -m paystrata.llm``: run a query over a corpus and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from paystrata.llm import queries
from paystrata.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "paystrata.llm", description="Run a query over a corpus."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        summary = query.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=query.__doc__)
        subparser.add_argument("corpus", help="folder of the corpus's Parquet tables")
        subparser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(args.query), args.corpus).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
