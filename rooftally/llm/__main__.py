"""CLI: ``python -m rooftally.llm <query> --input-dir ... [--save-to ...]``."""

import argparse
import inspect
from collections.abc import Sequence

from rooftally.llm import queries
from rooftally.session import start_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(query).parameters) == ["spark", "input_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and save or preview its result."""
    parser = argparse.ArgumentParser(
        prog="rooftally.llm", description="Prepare training data for language models."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(query), description=inspect.getdoc(query)
        )
        subparser.add_argument(
            "--input-dir", required=True, help="folder of the tables"
        )
        subparser.add_argument(
            "--save-to",
            help="write the result to this new Parquet folder instead of previewing it",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless started through spark-submit"
        )
    options = parser.parse_args(argv)

    result_df = QUERIES[options.query](start_session(options.master), options.input_dir)
    if options.save_to:
        result_df.write.parquet(options.save_to)
    else:
        result_df.show(truncate=80)


if __name__ == "__main__":
    main()
