"""Run a predefined corpus query and write the full result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from ledgerlake.llm.queries import QUERIES
from ledgerlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="ledgerlake.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {inspect.getdoc(func)}" for name, func in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    options = parser.parse_args(argv)
    queries[options.name](build_session(options.name), options.data).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
