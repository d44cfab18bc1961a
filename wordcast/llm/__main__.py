"""Run one of the training-data jobs: python -m wordcast.llm JOB --data FOLDER [--result FOLDER]."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from wordcast.llm.jobs import JOBS
from wordcast.session import open_session


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m wordcast.llm", description="Prepare text for model training."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = commands.add_parser(job.__name__, help=job.__doc__.replace("%", "%%"))
        command.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        command.add_argument(
            "--result",
            help="a new folder for the result as Parquet; without one, it is shown",
        )
        command.set_defaults(job=job)
    options = parser.parse_args(arguments)
    result = options.job(open_session(), options.data)
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show()


if __name__ == "__main__":
    main()
