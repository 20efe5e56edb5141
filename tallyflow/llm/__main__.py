"""Run a corpus operator on a directory of tables: ``python -m tallyflow.llm REPORT TABLES OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from tallyflow.llm import queries
from tallyflow.plans.workspace import transient_step
from tallyflow.session import get_session

REPORTS = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Write the requested report as Parquet and clean up its intermediate files."""
    parser = argparse.ArgumentParser(
        prog="tallyflow.llm",
        epilog="\n".join(f"{name}: {query.__doc__}" for name, query in REPORTS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "report", choices=REPORTS, metavar="report", help="one of those below"
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = get_session(f"tallyflow {args.report}")
    with transient_step(spark):
        REPORTS[args.report](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
