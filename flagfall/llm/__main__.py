"""Run one corpus job and write its result: ``python -m flagfall.llm <job> <tables> <output>``."""

import argparse
from collections.abc import Sequence

from flagfall.llm.queries import JOBS
from flagfall.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="flagfall.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("tables", help="folder of input tables")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(args.master), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
