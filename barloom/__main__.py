"""Ingest a data directory from the command line: ``python -m barloom --data-dir data``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from barloom.jobs.ingest import ALL_FREQUENCIES, ingest_all
from barloom.schema import FREQUENCIES
from barloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="barloom", description="Build the bar store from CSV files."
    )
    parser.add_argument(
        "--data-dir",
        default="data",
        help="holds 15m/ and 1d/; the store goes to its kbars/",
    )
    parser.add_argument(
        "--freq", default=ALL_FREQUENCIES, choices=[*FREQUENCIES, ALL_FREQUENCIES]
    )
    parser.add_argument(
        "--overwrite",
        action="store_true",
        help="replace stored years instead of skipping",
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on a line that cannot be read"
    )
    options = vars(parser.parse_args(argv))
    for report in ingest_all(build_session("barloom-ingest"), **options).values():
        print(report)


if __name__ == "__main__":
    main()
