"""Run a built-in corpus report: `python -m tonegauge.llm NAME --data FOLDER --result FOLDER`."""

import argparse
import inspect
from collections.abc import Sequence

from tonegauge.llm import queries
from tonegauge.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    reports = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(
        prog="python -m tonegauge.llm",
        description="Apply a corpus operator to a whole table and store its report as Parquet.",
        epilog="\n".join(
            f"{name}: {inspect.getdoc(report).splitlines()[0]}"
            for name, report in reports.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=reports, metavar="NAME", help="one of the reports below"
    )
    parser.add_argument(
        "--data", required=True, metavar="PATH", help="folder with the Parquet tables"
    )
    parser.add_argument(
        "--result", required=True, metavar="PATH", help="new folder for the report"
    )
    args = parser.parse_args(argv)
    reports[args.name](build_session(), args.data).write.parquet(args.result)


if __name__ == "__main__":
    main()
