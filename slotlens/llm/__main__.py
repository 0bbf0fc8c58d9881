"""The command line: run a ready-made corpus query and store its result."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from slotlens.llm import queries
from slotlens.session import build_session, get_local_settings
from slotlens.sources.stored import PublishedTable


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
    parser = ArgumentParser(prog="python -m slotlens.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data_dir", help="the folder that holds the corpus tables")
    parser.add_argument(
        "output",
        help="the result becomes the Parquet folder 'current' in this location",
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    args = parser.parse_args(argv)

    spark = build_session(
        settings=get_local_settings(args.cores) if args.cores else None
    )
    output_table = PublishedTable(spark, args.output)
    output_table.replace(queries_by_name[args.query](spark, args.data_dir))
    print(f"{output_table.row_count():,} rows in {output_table.paths()[0]}")


if __name__ == "__main__":
    main()
