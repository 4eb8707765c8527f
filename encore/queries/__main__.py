"""Run a built-in query: ``python -m encore.queries season_renewal_rates --data ...``. Omit the name to list all."""

import argparse
from collections.abc import Sequence

from encore.queries.catalog import all_queries
from encore.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries = all_queries()
    parser = argparse.ArgumentParser(
        "encore.queries", description="Run a ready-made query, or list them all."
    )
    parser.add_argument(
        "name", nargs="?", choices=queries, metavar="name", help="the query to run"
    )
    parser.add_argument("--data", help="folder with one <table>.parquet per input")
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: show its first rows)",
    )
    args = parser.parse_args(argv)

    if args.name is None:
        for name, query in queries.items():
            print(f"{name:32}{query.__doc__}")
        return
    if args.data is None:
        parser.error("--data is needed to run a query")
    result_df = queries[args.name](build_session(), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
